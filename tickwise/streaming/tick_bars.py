"""5-minute bars kept current from the trade feed read as a stream.

Every micro-batch: quarantine unusable trades, upsert the valid versions into an
hour-partitioned trades table (the latest ``received_at`` per (symbol, seq)
wins), then rebuild the 5-minute bars of every (symbol, hour) the batch touched
from the stored trades and replace them in the bars table.  Hour partitions
keep each rewrite to the hours a batch touches: the current one and the few
that late trades reach; a correction repeats the time of its trade and so stays
in its hour.  Repeats collapse,
corrections replace their trade and late trades update their day however late
they arrive; replaying a batch rebuilds the same bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.operators import resample
from tickwise.session import output_dir, use_utc
from tickwise.sources import bars as clean
from tickwise.sources import store, tables
from tickwise.streaming.common import file_stream, finish, start

BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "trades")


def _hour(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM-dd-HH")


def merge_trade_batch(spark: SparkSession, batch: DataFrame, trades_path: str, bars_path: str,
                      quarantine_path: str) -> None:
    store.append_distinct(spark, clean.tick_quarantine(batch).withColumn("hour", _hour("ts")),
                          quarantine_path, "hour")
    versions = clean.tick_versions(batch).withColumn("hour", _hour("ts")).persist()
    touched = versions.select("symbol", "hour").distinct().persist()
    store.upsert(spark, versions, trades_path, ["symbol", "seq"], clean.TICK_VERSION_ORDER, "hour")
    stored = store.read_table(spark, trades_path, versions.schema)
    trades = store.stored_partitions(stored, touched, "hour").join(touched, ["symbol", "hour"], "left_semi")
    bars = resample.trades_to_bars(trades, resample.INTERVAL_SECONDS["5m"])
    bars = bars.select(*BAR_COLUMNS).withColumn("hour", _hour("ts"))
    store.replace_groups(spark, bars, bars_path, ["symbol", "hour"], touched, "hour")
    versions.unpersist()
    touched.unpersist()


def start_tick_bars(spark: SparkSession, source: str, out: str, max_files: int | None = None,
                    every: str | None = None) -> StreamingQuery:
    """Start merging the trade files under ``source``: those there now, or with ``every``
    ("5 minutes") also new ones, looked for at that interval until the query is stopped."""
    use_utc(spark)
    stream = file_stream(spark, source, schemas.TICKS, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_trade_batch(spark, batch, f"{out}/trades", f"{out}/bars5m", f"{out}/quarantine")

    return start(stream, handle, f"{out}/_checkpoint", "tick_bars", every)


def stream_tick_bars_from(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Consume every trade file available under ``source``; return the stored bars."""
    finish(start_tick_bars(spark, source, out, max_files))
    return spark.read.parquet(f"{out}/bars5m").select(*BAR_COLUMNS)


def stream_tick_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """5-minute bars from the stored trade feed consumed as a stream."""
    out = out or output_dir(spark, "stream-tick-bars")
    return stream_tick_bars_from(spark, tables.stream_path(root, "ticks"), out)
