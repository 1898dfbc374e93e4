"""When each headline was on the news page, with every topic refreshed as often as its users chose.

The stream stores what every fetch would show, once for each fetch, whatever its order of
arrival.  Which fetches refreshed the page follows from the fetch times and the topic's
interval, so a late fetch only changes which of the stored ones count.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.operators import news
from tickwise.session import output_dir, use_utc
from tickwise.sources import store, tables
from tickwise.streaming.common import file_stream, finish, start

DEFAULT_SECONDS = 60
LEXICON_MAX_ROWS = 200_000
SHOWN_SCHEMA = "topic string, fetched_at timestamp, pos int, title string, link string, label string, score double, day date"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_fetches(spark: SparkSession, batch: DataFrame, lexicon: DataFrame, path: str) -> None:
    """Store the page of every new fetch of a batch; a fetch that shows nothing leaves one row
    without a position."""
    fetches = news.unique_fetches(batch)
    top = news.top_articles(news.articles(news.parse_fetches(fetches)), 15)
    pages = news.digest(top, news.sentiment_scores(top, lexicon)).select(*news.FETCH_KEY, "pos", "title", "link", "label", "score")
    rows = fetches.select(*news.FETCH_KEY).join(pages, list(news.FETCH_KEY), "left").withColumn("day", F.to_date("fetched_at"))
    known = store.read_table(spark, path, SHOWN_SCHEMA)
    if known is not None:
        seen = store.stored_partitions(known, fetches.select(F.to_date("fetched_at").alias("day")), "day")
        rows = rows.join(seen.select(*news.FETCH_KEY).distinct(), list(news.FETCH_KEY), "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(path)


def _refreshes(topic: pd.DataFrame) -> pd.DataFrame:
    times = np.sort(topic["fetched_at"].to_numpy())
    wait, at, chosen = np.timedelta64(int(topic["seconds"].iat[0]), "s"), 0, []
    while at < len(times):
        chosen.append(at)
        at = int(np.searchsorted(times, times[at] + wait, side="right"))
    return pd.DataFrame({"topic": topic["topic"].iat[0], "fetched_at": times[chosen]})


def shown_headlines(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """First and last time of each link on its topic's page, and the refreshes that showed it.

    The first fetch refreshes the page, and then each that comes more than the interval after
    the last refresh; the interval is the shortest one that a request has for the topic."""
    asked = requests.groupBy(F.col("news_topic").alias("topic")).agg(F.min("refresh_s").alias("seconds"))
    times = pages.select("topic", "fetched_at").distinct().join(asked, "topic", "left").fillna(DEFAULT_SECONDS, ["seconds"])
    refreshes = times.groupBy("topic").applyInPandas(_refreshes, "topic string, fetched_at timestamp")
    shown = pages.join(refreshes, list(news.FETCH_KEY), "left_semi").where("link is not null")
    first = F.min_by(F.struct("title", "label", "score"), F.struct("fetched_at", "pos"))
    return (shown.groupBy("topic", "link")
            .agg(F.min("fetched_at").alias("first_shown"), F.max("fetched_at").alias("last_shown"),
                 F.count_distinct("fetched_at").alias("n_refreshes"), first.alias("_first"))
            .select("topic", "link", "first_shown", "last_shown", "n_refreshes", "_first.*"))


def start_headlines(spark: SparkSession, source: str, lexicon: DataFrame, out: str, max_files: int | None = None,
                    every: str | None = None) -> StreamingQuery:
    """Start storing the pages of the feed files under ``source``: those there now, or with
    ``every`` also new ones, looked for at that interval until the query is stopped."""
    use_utc(spark)
    words = news.bounded_broadcast(lexicon, LEXICON_MAX_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_fetches(spark, batch, words, f"{out}/pages")

    return start(file_stream(spark, source, schemas.FEEDS, max_files), handle, f"{out}/_checkpoint", "fresh_headlines", every)


def stream_fresh_headlines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every headline's time on the news page, from the stored feeds consumed as a stream."""
    out = out or output_dir(spark, "fresh-headlines")
    finish(start_headlines(spark, tables.stream_path(root, "feeds"), tables.lexicon(spark, root), out))
    pages = spark.read.schema(SHOWN_SCHEMA).parquet(f"{out}/pages")
    return shown_headlines(pages, tables.watch_requests(spark, root))
