"""tickwise: market time-series and financial-news analytics on Spark.

Stored ticks and OHLCV bars of many symbols become technical indicators, model
features, trading signals, risk figures and regression forecasts; stored RSS
feeds become sentiment-scored headlines.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, windows
and aggregations, so Catalyst plans it and the work is spread by symbol.
"""

__version__ = "0.1.0"
