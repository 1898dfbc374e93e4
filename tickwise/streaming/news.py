"""Each topic's current scored headlines kept up to date from a feed stream.

Per micro-batch, the newest fetch of each topic in the batch replaces the
topic's stored articles only when it is newer than the stored fetch; a late,
older fetch changes nothing.  Articles are stored partitioned by topic and a
topic's partition is overwritten in one commit, so readers never see a mix of
two fetches.  Every replaced topic also stores one marker row (pos NULL) with
the fetch time, so a malformed or empty newest fetch leaves the topic with no
articles but still records that fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.operators import news
from tickwise.session import output_dir, shared_dir, use_utc
from tickwise.sources import store, tables
from tickwise.streaming.common import file_stream, finish, start

DIGEST_COLUMNS = ("topic", "fetched_at", "pos", "title", "link", "published", "source", "label",
                  "score")
LEXICON_MAX_ROWS = 200_000


def merge_feed_batch(spark: SparkSession, batch: DataFrame, lexicon: DataFrame, path: str) -> None:
    fetches = news.unique_fetches(batch)
    newest = fetches.groupBy("topic").agg(F.max("fetched_at").alias("fetched_at"))
    existing = store.read_table(spark, path, "topic string, fetched_at timestamp")
    if existing is not None:
        stored = existing.groupBy("topic").agg(F.max("fetched_at").alias("_stored"))
        newest = (newest.join(stored, "topic", "left")
                  .filter(F.col("_stored").isNull() | (F.col("fetched_at") > F.col("_stored")))
                  .drop("_stored"))
    chosen = fetches.join(newest, ["topic", "fetched_at"], "left_semi")
    top = news.top_articles(news.articles(news.parse_fetches(chosen)), 15)
    rows = news.digest(top, news.sentiment_scores(top, lexicon)).select(*DIGEST_COLUMNS)
    markers = newest.select("topic", "fetched_at", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("pos", "int"), ("title", "string"), ("link", "string"), ("published", "string"),
        ("source", "string"), ("label", "string"), ("score", "double"))])
    out = rows.unionByName(markers).withColumn("topic_part", F.col("topic"))
    shared_dir(spark)
    out = out.checkpoint(eager=True)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic_part").parquet(path))


def start_news(spark: SparkSession, source: str, lexicon: DataFrame, out: str,
               max_files: int | None = None, every: str | None = None) -> StreamingQuery:
    """Start merging the feed files under ``source``: those there now, or with ``every``
    ("30 seconds") also new ones, looked for at that interval until the query is stopped."""
    use_utc(spark)
    stream = file_stream(spark, source, schemas.FEEDS, max_files)
    lex = news.bounded_broadcast(lexicon, LEXICON_MAX_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_feed_batch(spark, batch, lex, f"{out}/articles")

    return start(stream, handle, f"{out}/_checkpoint", "news_refresh", every)


def stream_news_from(spark: SparkSession, source: str, lexicon: DataFrame, out: str,
                     max_files: int | None = None) -> DataFrame:
    """Consume every feed file available under ``source``; return each topic's
    current articles."""
    finish(start_news(spark, source, lexicon, out, max_files))
    return (spark.read.parquet(f"{out}/articles").filter(F.col("pos").isNotNull())
            .select(*DIGEST_COLUMNS))


def stream_news_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current scored headlines per topic from the stored feeds consumed as a stream."""
    out = out or output_dir(spark, "stream-news")
    return stream_news_from(spark, tables.stream_path(root, "feeds"), tables.lexicon(spark, root), out)
