"""Preparation of text corpora for training language models.

Each module holds one operator over a documents table (``doc_id, text, lang,
source, n_chars``) with a general interface, and a query function of
``(spark, data_folder)`` that applies it to a whole stored table.  The rest of
the library does not use this package.
"""
