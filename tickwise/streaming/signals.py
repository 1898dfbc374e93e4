"""Indicators and last-bar signals kept current as daily bars arrive on a stream.

Every micro-batch is cleaned like a batch ingest and upserted into the clean
bars table; each symbol the batch touches then has its indicators and signals
recomputed over its full stored history, and its rows in the signals table are
replaced.  Symbols the batch does not touch keep their rows.  No running state
is kept: a revised bar changes every later recurrence value, so the touched
series are recomputed from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.operators import indicators as ind
from tickwise.operators import signals
from tickwise.session import output_dir, use_utc
from tickwise.sources import bars as clean
from tickwise.sources import store, tables
from tickwise.streaming.common import file_stream, finish, start

SIGNAL_COLUMNS = ("symbol", "ts", "ordinal", "type", "indicator", "value", "confidence", "side")
SIGNAL_SCHEMA = ("symbol string, ts timestamp, ordinal int, type string, indicator string, value double, "
                 "confidence double, side string")
BUCKETS = 16


def _bucket(symbol) -> F.Column:
    return F.pmod(F.hash(symbol), F.lit(BUCKETS))


def merge_bar_batch(spark: SparkSession, batch: DataFrame, bars_path: str, signals_path: str,
                    quarantine_path: str) -> None:
    bad = clean.daily_quarantine(batch).withColumn(
        "part", F.date_format(F.coalesce(F.col("Date").cast("timestamp"), F.col("received_at")), "yyyy-MM"))
    store.append_distinct(spark, bad, quarantine_path, "part")
    versions = clean.daily_versions(batch).withColumn("part", F.date_format("ts", "yyyy-MM")).persist()
    store.upsert(spark, versions, bars_path, ["symbol", "ts"], clean.BAR_VERSION_ORDER, "part")
    touched = versions.select("symbol").distinct().withColumn("bucket", _bucket("symbol")).persist()
    history = (spark.read.parquet(bars_path).join(touched.select("symbol"), "symbol", "left_semi")
               .select("symbol", "ts", "open", "high", "low", "close", "volume"))
    latest = signals.latest_signals(ind.technical_indicators(history, keep_position=True))
    rows = latest.select(*SIGNAL_COLUMNS).withColumn("bucket", _bucket("symbol"))
    store.replace_groups(spark, rows, signals_path, ["symbol"], touched, "bucket")
    versions.unpersist()
    touched.unpersist()


def start_signals(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                  every: str | None = None) -> StreamingQuery:
    """Start merging the daily-bar files under ``source``: those there now, or with ``every``
    ("5 minutes") also new ones, looked for at that interval until the query is stopped."""
    use_utc(spark)
    stream = file_stream(spark, source, schemas.DAILY_BARS, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_bar_batch(spark, batch, f"{out}/bars", f"{out}/signals", f"{out}/quarantine")

    return start(stream, handle, f"{out}/_checkpoint", "signal_refresh", every)


def stream_signals_from(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Consume every daily-bar file available under ``source``; return the stored signals."""
    finish(start_signals(spark, source, out, max_files))
    table = store.read_table(spark, f"{out}/signals", SIGNAL_SCHEMA)
    if table is None:
        return spark.createDataFrame([], SIGNAL_SCHEMA)
    return table.select(*SIGNAL_COLUMNS)


def stream_signal_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Last-bar signals kept current from the stored daily bars consumed as a stream."""
    out = out or output_dir(spark, "stream-signals")
    return stream_signals_from(spark, tables.stream_path(root, "daily_bars"), out)
