"""Streams consumed in two runs over arriving files, with a restart in
between, end equal to the batch jobs over the whole table."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.plans import daily, news as news_jobs
from tickwise.sources import tables
from tickwise.streaming import news as news_stream
from tickwise.streaming import signals as signal_stream
from tickwise.streaming import tick_bars

from .helpers import assert_frames_match


def _split_files(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per file."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, incoming):
    """Move the next files into the watched folder (a copy per file)."""
    for p in paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(incoming)


def test_signal_stream_equals_batch(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-signals-")
    raw = tables.daily_bars(spark, sf0001)
    paths = _split_files(spark, raw, "received_at", 3, f"{scratch}/parts")
    incoming, out = f"{scratch}/incoming", f"{scratch}/out"
    _stage(spark, paths[:2], incoming)
    signal_stream.stream_signals_from(spark, incoming, out, max_files=1)
    _stage(spark, paths[2:], incoming)
    got = signal_stream.stream_signals_from(spark, incoming, out, max_files=1).toPandas()
    want = daily.latest_trading_signals(spark, sf0001).toPandas()
    assert_frames_match(got, want)


def test_news_stream_keeps_latest_fetch(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-news-")
    raw = tables.feeds(spark, sf0001)
    paths = _split_files(spark, raw, "fetched_at", 2, f"{scratch}/parts")
    incoming, out = f"{scratch}/incoming", f"{scratch}/out"
    lexicon = tables.lexicon(spark, sf0001)
    # The later fetches arrive first; the older ones must change nothing.
    _stage(spark, paths[1:], incoming)
    news_stream.stream_news_from(spark, incoming, lexicon, out, max_files=1)
    _stage(spark, paths[:1], incoming)
    got = news_stream.stream_news_from(spark, incoming, lexicon, out, max_files=1).toPandas()
    digest = news_jobs.news_digest_df(spark, sf0001)
    latest = raw.groupBy("topic").agg(F.max("fetched_at").alias("fetched_at"))
    want = digest.join(latest, ["topic", "fetched_at"]).select(*news_stream.DIGEST_COLUMNS).toPandas()
    assert_frames_match(got, want)


def test_running_stream_takes_up_new_files(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="stream-every-")
    paths = _split_files(spark, tables.ticks(spark, sf0001), "received_at", 2, f"{scratch}/parts")
    incoming, out = f"{scratch}/incoming", f"{scratch}/out"
    _stage(spark, paths[:1], incoming)
    query = tick_bars.start_tick_bars(spark, incoming, out, every="1 second")
    try:
        query.processAllAvailable()
        first = spark.read.parquet(f"{out}/bars5m").count()
        _stage(spark, paths[1:], incoming)
        query.processAllAvailable()
        assert query.isActive and spark.read.parquet(f"{out}/bars5m").count() > first
    finally:
        query.stop()
