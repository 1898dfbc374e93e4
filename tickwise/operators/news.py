"""RSS feeds to scored headlines.

Parsing is Spark's ``from_xml`` on each stored body (JVM side); items become
rows with ``posexplode``.  Sentiment is a lexicon-and-rule compound score
computed with a broadcast join to the lexicon and windows over token position
within each headline, so one shuffle by headline serves the whole score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import series_window

FETCH_KEY = ("topic", "fetched_at")
ARTICLE_KEY = ("topic", "fetched_at", "pos")

ITEM_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, pubDate: string, "
    "source: struct<_VALUE: string, _url: string>>>>, _corrupt string"
)
XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt"}

# What may stand before the root element: white space, instructions, comments, a document type.
RSS_START = (r"(?s)^(?>\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)*+<rss[\s>]")

# Rule constants of the compound score (Hutto and Gilbert, ICWSM 2014).
CAPS_BOOST = 0.733
BOOSTER_STEP = 0.293
BOOSTER_DISTANCE_FACTOR = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
NORMALIZER = 15.0

LABEL_THRESHOLD = 0.3


def unique_fetches(feeds: DataFrame) -> DataFrame:
    """One row per (topic, fetched_at) with ``copies``, the number of stored rows.

    Repeated rows of a fetch are copies; the aggregation combines them map-side.
    """
    return feeds.groupBy(*FETCH_KEY).agg(F.first("xml").alias("xml"),
                                         F.count(F.lit(1)).alias("copies"))


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``items`` (array of item structs, NULL when the body is malformed)
    and ``malformed``."""
    body = F.regexp_replace("xml", "^[\\uFEFF\\s]+", "")
    parsed = fetches.withColumn("_p", F.from_xml(body, ITEM_SCHEMA, XML_OPTIONS))
    malformed = (F.col("_p._corrupt").isNotNull() | F.col("_p.channel").isNull() | ~body.rlike(RSS_START))
    return (parsed.withColumn("malformed", malformed)
            .withColumn("items", F.when(~F.col("malformed"), F.col("_p.channel.item")))
            .drop("_p"))


def articles(parsed: DataFrame) -> DataFrame:
    """One row per item: pos (0-based document order), title, link, pub_date, source."""
    rows = parsed.select(*FETCH_KEY, F.posexplode("items").alias("pos", "_it"))
    return rows.select(*FETCH_KEY, F.col("pos").cast("int").alias("pos"),
                       F.col("_it.title").alias("title"), F.col("_it.link").alias("link"),
                       F.col("_it.pubDate").alias("pub_date"),
                       F.coalesce(F.col("_it.source._VALUE"), F.lit("Unknown")).alias("source"))


def parse_news_feeds(feeds: DataFrame) -> DataFrame:
    return articles(parse_fetches(unique_fetches(feeds)))


def top_articles(items: DataFrame, n: int = 15, topics: Sequence[str] | None = None) -> DataFrame:
    """The first n items of every fetch in feed order (not by date)."""
    out = items.filter(F.col("pos") < n)
    if topics is not None:
        out = out.filter(F.col("topic").isin(list(topics)))
    return out


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def sentiment_scores(items: DataFrame, lexicon: DataFrame, key: Sequence[str] = ARTICLE_KEY,
                     text: str = "title") -> DataFrame:
    """Compound score in [-1, 1] of ``text`` per row of ``items``; no hits give 0.

    ``lexicon`` holds (token, valence, kind) with kind word, booster, dampener
    or negator; pass it through ``bounded_broadcast`` when its size is known.
    """
    key = list(key)
    t = F.coalesce(F.col(text), F.lit(""))
    base = items.select(*key, t.alias("_text"))
    stripped = F.regexp_replace("_text", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    words = F.filter(F.split(stripped, r"[\s\p{Z}]+"), lambda x: x != "")
    tokens = base.select(*key, "_text", F.posexplode_outer(words).alias("_p", "_raw"))
    tokens = tokens.withColumn(
        "_tok", F.regexp_replace("_raw", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    tokens = tokens.withColumn("token", F.lower("_tok"))
    lex = lexicon.select("token", "valence", "kind")
    hits = tokens.join(lex, "token", "left")

    w = series_window(key, "_p")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kind_back = [F.lag("kind", d).over(w) for d in (1, 2, 3)]
    staged = hits.withColumns({
        "_k1": kind_back[0], "_k2": kind_back[1], "_k3": kind_back[2],
        "_first_but": F.min(F.when(F.col("token") == "but", F.col("_p"))).over(whole),
    })
    v = F.col("valence")
    sign = F.signum(v)
    caps = (F.col("_tok") == F.upper("_tok")) & (F.col("_tok") != F.lower("_tok")) \
        & (F.col("_text") != F.upper("_text"))
    v1 = v + F.when(caps, sign * CAPS_BOOST).otherwise(0.0)
    for d, factor in zip((1, 2, 3), BOOSTER_DISTANCE_FACTOR):
        k = F.col(f"_k{d}")
        v1 = v1 + F.when(k == "booster", sign * BOOSTER_STEP * factor) \
            .when(k == "dampener", -sign * BOOSTER_STEP * factor).otherwise(0.0)
    for d in (1, 2, 3):
        v1 = v1 * F.when(F.col(f"_k{d}") == "negator", NEGATION_FACTOR).otherwise(1.0)
    but = F.col("_first_but")
    v1 = v1 * F.when(but.isNull(), 1.0).when(F.col("_p") < but, BEFORE_BUT) \
        .when(F.col("_p") > but, AFTER_BUT).otherwise(1.0)
    contrib = F.when((F.col("kind") == "word") & v.isNotNull(), v1)
    summed = staged.groupBy(*key).agg(F.sum(contrib).alias("_s"), F.first("_text").alias("_text"))

    s = F.coalesce(F.col("_s"), F.lit(0.0))
    excl = F.least(_count_char(F.col("_text"), "!"), F.lit(EXCLAMATION_MAX))
    qm = _count_char(F.col("_text"), "?")
    q_amp = F.when(qm > 3, QUESTION_MANY).when(qm > 1, qm * QUESTION_STEP).otherwise(0.0)
    amp = excl * EXCLAMATION_STEP + q_amp
    s2 = F.when(s != 0, s + F.signum(s) * amp).otherwise(s)
    score = F.round(s2 / F.sqrt(s2 * s2 + NORMALIZER), 4)
    return summed.select(*key, score.alias("score"))


def sentiment_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    return (F.when(score >= threshold, "Positive").when(score <= -threshold, "Negative")
            .otherwise("Neutral"))


def digest(top: DataFrame, scores: DataFrame) -> DataFrame:
    """The news page as rows: title, link, published, source, label, score (2 dp)."""
    joined = top.join(scores, list(ARTICLE_KEY), "left")
    return joined.select(*ARTICLE_KEY, "title", "link", F.col("pub_date").alias("published"),
                         "source", sentiment_label(F.col("score")).alias("label"),
                         F.round("score", 2).alias("score"), F.col("score").alias("raw_score"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows (checked)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def feed_quality(feeds: DataFrame) -> DataFrame:
    """Per topic: n_rows, n_fetches, n_repeated, n_malformed, n_empty, n_items and
    n_no_source, judged over distinct fetches as parsing judges them."""
    parsed = parse_fetches(unique_fetches(feeds))
    items = F.coalesce(F.col("items"), F.array())
    per_fetch = parsed.select(
        "topic", "copies", "malformed",
        (~F.col("malformed") & (F.size(items) == 0)).alias("empty"),
        F.size(items).alias("n_items"),
        F.size(F.filter(items, lambda it: it["source"].isNull())).alias("n_no_source"))
    return per_fetch.groupBy("topic").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_fetches"),
        (F.sum("copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_if("malformed").alias("n_malformed"), F.count_if("empty").alias("n_empty"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("n_no_source").cast("bigint").alias("n_no_source"))
