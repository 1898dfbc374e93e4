"""News jobs: parse stored RSS fetches, keep the first fifteen items, score
and label headlines, report feed quality and daily mood, and match requests to
the headlines their users saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import news
from tickwise.session import output_dir, use_utc
from tickwise.sources import tables

# A sentiment lexicon is a dictionary of a few thousand entries at most.
LEXICON_MAX_ROWS = 200_000
TOP_N = 15


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return news.bounded_broadcast(tables.lexicon(spark, root), LEXICON_MAX_ROWS)


def parse_news_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per RSS item of every stored fetch."""
    use_utc(spark)
    return news.parse_news_feeds(tables.feeds(spark, root))


def top_articles(spark: SparkSession, root: str) -> DataFrame:
    """The first fifteen items of every fetch, in feed order."""
    return news.top_articles(parse_news_feeds(spark, root), TOP_N)


def _scored(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    top = top_articles(spark, root)
    return top, news.sentiment_scores(top, _lexicon(spark, root))


def headline_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Compound sentiment score of each shown headline."""
    return _scored(spark, root)[1]


def sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Positive / Negative / Neutral label of each shown headline."""
    scores = headline_sentiment(spark, root)
    return scores.withColumn("label", news.sentiment_label(F.col("score")))


def news_digest_of(spark: SparkSession, root: str, items: DataFrame) -> DataFrame:
    """Digest rows of parsed ``items``, scored with the stored lexicon."""
    top = news.top_articles(items, TOP_N)
    return news.digest(top, news.sentiment_scores(top, _lexicon(spark, root)))


def news_digest_df(spark: SparkSession, root: str) -> DataFrame:
    return news_digest_of(spark, root, parse_news_feeds(spark, root))


DIGEST_COLUMNS = ("topic", "fetched_at", "pos", "title", "link", "published", "source", "label",
                  "score")


def news_digest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the digest of every topic in one run and write it, by fetch day."""
    out = out or output_dir(spark, "news-digest")
    d = news_digest_df(spark, root).withColumn("day", F.to_date("fetched_at"))
    d.write.mode("overwrite").partitionBy("day").parquet(f"{out}/digest")
    return spark.read.parquet(f"{out}/digest").select(*DIGEST_COLUMNS)


def topic_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily mood per topic over distinct articles (by link), first sighting wins."""
    d = news_digest_df(spark, root).filter(F.col("link").isNotNull())
    d = d.withColumn("day", F.to_date("fetched_at"))
    first = (d.groupBy("topic", "day", "link")
             .agg(F.min_by(F.struct("label", "raw_score"), F.struct("fetched_at", "pos")).alias("a")))
    return first.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count_if(F.col("a.label") == "Positive").alias("n_positive"),
        F.count_if(F.col("a.label") == "Negative").alias("n_negative"),
        F.count_if(F.col("a.label") == "Neutral").alias("n_neutral"),
        F.avg("a.raw_score").alias("avg_score"))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: rows, fetches, repeats, malformed and empty bodies, items and
    items without a source."""
    use_utc(spark)
    return news.feed_quality(tables.feeds(spark, root))


def latest_fetch_at_or_before(requests: DataFrame, fetch_times: DataFrame) -> DataFrame:
    """As-of match: for each request (request_id, topic, t) the largest fetch
    time of its topic at or before t, or NULL.

    Done without pairing requests and fetches: each (topic, day) is one
    timeline, and a request with no earlier fetch that day takes the latest
    fetch of the topic's previous days from a small per-day table.  A busy
    topic spreads over its days instead of landing on one task.
    """
    day = F.to_date("t")
    f = fetch_times.select("topic", F.col("fetched_at").alias("t")).withColumn("day", day)
    r = requests.select("request_id", "topic", "t").withColumn("day", day)
    timeline = (f.select("topic", "day", "t", F.lit(0).alias("kind"),
                         F.lit(None).cast("bigint").alias("request_id"))
                .unionByName(r.select("topic", "day", "t", F.lit(1).alias("kind"), "request_id")))
    same_day = Window.partitionBy("topic", "day").orderBy("t", "kind") \
        .rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.withColumn("same_day", F.last(F.when(F.col("kind") == 0, F.col("t")),
                                                      ignorenulls=True).over(same_day))
    matched = timeline.filter(F.col("kind") == 1)

    daily_last = f.groupBy("topic", "day").agg(F.max("t").alias("last_t"))
    request_days = r.select("topic", "day").distinct().withColumn("last_t", F.lit(None).cast("timestamp"))
    days = daily_last.unionByName(request_days)
    before = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (days.groupBy("topic", "day").agg(F.max("last_t").alias("last_t"))
               .withColumn("prev_days", F.last("last_t", ignorenulls=True).over(before))
               .select("topic", "day", "prev_days"))
    out = matched.join(carried, ["topic", "day"], "left")
    return out.select("request_id", F.coalesce("same_day", "prev_days").alias("fetched_at"),
                      "topic")


def news_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """The scored headlines each dashboard request's user saw."""
    use_utc(spark)
    req = tables.watch_requests(spark, root).select(
        "request_id", F.col("news_topic").alias("topic"), F.col("requested_at").alias("t"))
    fetch_times = tables.feeds(spark, root).select(*news.FETCH_KEY).distinct()
    matched = latest_fetch_at_or_before(req, fetch_times).filter(F.col("fetched_at").isNotNull())
    d = news_digest_df(spark, root)
    return matched.join(d, ["topic", "fetched_at"]).select(
        "request_id", "pos", "title", "source", "label", "score")
