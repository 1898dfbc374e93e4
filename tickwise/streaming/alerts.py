"""Alerts for users when a ticker they watch gets a new trading signal.

Bars are stored in buckets by symbol, so a batch reads only the buckets of its own symbols.
It recomputes their signals and replaces their alerts: a late or revised bar adds the alerts
that it causes and takes back those that it undoes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.functions.columns import clean_symbol, series_window
from tickwise.operators import indicators as ind
from tickwise.operators import signals
from tickwise.session import output_dir, use_utc
from tickwise.sources import bars as clean
from tickwise.sources import store, tables
from tickwise.streaming.common import file_stream, finish, start

ALERT_SCHEMA = "user_id bigint, symbol string, ts timestamp, indicator string, type string, value double, confidence double"
BUCKETS = 64


def new_signals(indicators: DataFrame) -> DataFrame:
    """The signals of every bar whose previous bar has none of the same indicator and type."""
    marked = signals.with_signal_columns(indicators)
    fresh = []
    for name in ("_rsi_s", "_macd_s", "_ma_s"):
        signal, before = F.col(name), F.lag(name).over(series_window())
        again = (before["type"] == signal["type"]) & (before["indicator"] == signal["indicator"])
        fresh.append(F.when(signal["type"].isNotNull() & ~F.coalesce(again, F.lit(False)), F.struct(
            *[signal[f].alias(f) for f in ("indicator", "type", "value", "confidence")])))
    return marked.select("symbol", "ts", F.array_compact(F.array(*fresh)).alias("_new")).select("symbol", "ts", F.inline("_new"))


def watches(requests: DataFrame) -> DataFrame:
    """Since when each user watches each symbol."""
    return requests.groupBy("user_id", clean_symbol("ticker").alias("symbol")).agg(F.min("requested_at").alias("since"))


def merge_bars(spark: SparkSession, batch: DataFrame, watched: DataFrame, bars_path: str, alerts_path: str) -> None:
    bucket = F.pmod(F.hash("symbol"), F.lit(BUCKETS)).alias("bucket")
    versions = clean.intraday_versions(batch).select("*", bucket).persist()
    store.upsert(spark, versions, bars_path, ["symbol", "ts"], clean.BAR_VERSION_ORDER, "bucket")
    touched = versions.select("symbol", "bucket").distinct().persist()
    stored = store.stored_partitions(spark.read.parquet(bars_path), touched, "bucket")
    history = stored.join(touched.select("symbol"), "symbol", "left_semi").select("symbol", "ts", "open", "high", "low", "close", "volume")
    alerts = (new_signals(ind.technical_indicators(history)).join(watched, "symbol").where("ts >= since")
              .select("user_id", "symbol", "ts", "indicator", "type", "value", "confidence", bucket))
    store.replace_groups(spark, alerts, alerts_path, ["symbol"], touched, "bucket")
    versions.unpersist()
    touched.unpersist()


def start_alerts(spark: SparkSession, source: str, requests: DataFrame, out: str, max_files: int | None = None,
                 every: str | None = None) -> StreamingQuery:
    """Start merging the 5-minute-bar files under ``source``: those there now, or with ``every``
    also new ones, looked for at that interval until the query is stopped."""
    use_utc(spark)
    watched = watches(requests)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_bars(spark, batch, watched, f"{out}/bars", f"{out}/alerts")

    return start(file_stream(spark, source, schemas.INTRADAY_BARS, max_files), handle, f"{out}/_checkpoint", "watch_alerts", every)


def stored_alerts(spark: SparkSession, out: str) -> DataFrame:
    found = store.read_table(spark, f"{out}/alerts", ALERT_SCHEMA)
    return spark.createDataFrame([], ALERT_SCHEMA) if found is None else found


def stream_watch_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Users' alerts, from the stored 5-minute bars consumed as a stream."""
    out = out or output_dir(spark, "watch-alerts")
    finish(start_alerts(spark, tables.stream_path(root, "intraday_bars"), tables.watch_requests(spark, root), out))
    return stored_alerts(spark, out)
