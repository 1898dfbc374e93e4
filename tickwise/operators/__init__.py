"""DataFrame -> DataFrame operators over bar series, models and headlines.

Operators take ``by``, the columns naming one series (default ``symbol``), so
the same code serves per-symbol histories and per-request windows.
"""
