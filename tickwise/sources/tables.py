"""Reading the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "daily_bars", schemas.DAILY_BARS)


def intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "intraday_bars", schemas.INTRADAY_BARS)


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "ticks", schemas.TICKS)


def exchange_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades as the exchange's own tape reports them, in the columns of ``ticks``."""
    return read(spark, root, "exchange_trades", schemas.TICKS)


def feeds(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "feeds", schemas.FEEDS)


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "lexicon", schemas.LEXICON)


def watch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "watch_requests", schemas.WATCH_REQUESTS)


def wide_bars(spark: SparkSession, root: str) -> DataFrame:
    """Wide index bars; the column set grows with the indices, so it is not fixed."""
    return read(spark, root, "wide_bars")


def stream_path(root: str, name: str) -> str:
    """Path for a file stream over one stored table file.

    File streams watch folders; a one-alternative glob names exactly the file.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"
