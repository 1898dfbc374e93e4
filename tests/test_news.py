"""RSS parsing, the fifteen-item limit and the headline score rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickwise.operators import news

# Lexicon with invented weights, made up for the test.
LEXICON = [("strong", 2.0, "word"), ("gain", 2.0, "word"), ("good", 2.0, "word"),
           ("steady", 1.0, "word"), ("weak", -2.0, "word"), ("loss", -2.0, "word"),
           ("crisis", -3.0, "word"), ("very", None, "booster"), ("not", None, "negator"),
           ("slightly", None, "dampener")]

PHRASES = [("posts strong gain", 0.7184, "Positive"), ("sinks into crisis", -0.6124, "Negative"),
           ("report due Monday", 0.0, "Neutral"), ("holds steady", 0.25, "Neutral"),
           ("outlook not good", -0.357, "Negative"), ("demand very weak", -0.5095, "Negative"),
           ("sales good but P&L shows loss", -0.4588, "Negative"),
           ("looks STRONG today!", 0.6155, "Positive")]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, kind string")


def test_phrase_scores(spark, lexicon):
    rows = [("T", datetime(2024, 1, 1), i, text) for i, (text, _, _) in enumerate(PHRASES)]
    items = spark.createDataFrame(rows, "topic string, fetched_at timestamp, pos int, title string")
    got = {r["pos"]: r for r in news.sentiment_scores(items, lexicon)
           .withColumn("label", news.sentiment_label(F.col("score"))).collect()}
    for i, (_, score, label) in enumerate(PHRASES):
        assert got[i]["score"] == pytest.approx(score, abs=1e-4)
        assert got[i]["label"] == label


def test_null_title_and_punctuation(spark, lexicon):
    rows = [("T", datetime(2024, 1, 1), 0, None), ("T", datetime(2024, 1, 1), 1, "weak??"),
            ("T", datetime(2024, 1, 1), 2, "good!!!!!!")]
    items = spark.createDataFrame(rows, "topic string, fetched_at timestamp, pos int, title string")
    got = {r["pos"]: r["score"] for r in news.sentiment_scores(items, lexicon).collect()}
    assert got[0] == 0.0
    s = -2 - 2 * 0.18
    assert got[1] == pytest.approx(s / (s * s + 15) ** 0.5, abs=1e-4)
    s = 2 + 4 * 0.292
    assert got[2] == pytest.approx(s / (s * s + 15) ** 0.5, abs=1e-4)


def _feed(items: int, with_source: bool = True) -> str:
    """An RSS body with numbered items, made up for the test."""
    body = "".join(
        f"<item><title>Item {i} &amp; more</title><link>l{i}</link><pubDate>d{i}</pubDate>"
        + (f'<source url="u">S{i}</source>' if with_source else "") + "</item>"
        for i in range(items))
    return f'﻿  <?xml version="1.0"?><rss version="2.0"><channel><title>x</title>{body}</channel></rss>'


def test_parse_and_limit(spark):
    rows = [("A", datetime(2024, 1, 1), _feed(0)), ("B", datetime(2024, 1, 1), _feed(15)),
            ("C", datetime(2024, 1, 1), _feed(16, with_source=False)),
            ("C", datetime(2024, 1, 1), _feed(16, with_source=False)),
            ("D", datetime(2024, 1, 1), '<rss version="2.0"><channel><item><title>cut'),
            ("E", datetime(2024, 1, 1), "<html><body>502</body></html>")]
    feeds = spark.createDataFrame(rows, "topic string, fetched_at timestamp, xml string")
    items = news.parse_news_feeds(feeds)
    top = news.top_articles(items, 15)
    counts = {r["topic"]: r["count"] for r in top.groupBy("topic").count().collect()}
    assert counts == {"B": 15, "C": 15}
    first = top.filter((F.col("topic") == "C") & (F.col("pos") == 0)).first()
    assert first["title"] == "Item 0 & more" and first["source"] == "Unknown"
    parsed = {r["topic"]: r for r in news.parse_fetches(news.unique_fetches(feeds)).collect()}
    assert parsed["D"]["malformed"] and parsed["E"]["malformed"]
    assert not parsed["A"]["malformed"] and parsed["C"]["copies"] == 2


def test_anything_allowed_before_the_root_element(spark):
    # Feed bodies made up for the test.
    rss = '<rss version="2.0"><channel><item><title>T</title></item></channel></rss>'
    before = ["", '<?xml version="1.0"?>\n<?xml-stylesheet type="text/xsl" href="a.xsl"?>\n', "<!-- two\nlines > -->\n\n<!-- b -->",
              "<?xml version='1.0'?><!DOCTYPE rss>\n"]
    rows = [("t", i, b + rss) for i, b in enumerate(before)] + [("t", 9, "<html>" + rss + "</html>")]
    got = news.parse_fetches(spark.createDataFrame(rows, "topic string, fetched_at int, xml string")).collect()
    assert {r.fetched_at: len(r["items"] or []) for r in got} == {0: 1, 1: 1, 2: 1, 3: 1, 9: 0}
