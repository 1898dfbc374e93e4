"""News jobs against brute-force evaluations in pandas on a stored data set."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from tickwise.operators import news
from tickwise.plans import news as jobs
from tickwise.sources import tables

from .helpers import assert_frames_match


def test_news_for_requests_is_an_as_of_match(spark, sf001):
    got = jobs.news_for_requests(spark, sf001).toPandas()
    req = tables.watch_requests(spark, sf001).select("request_id", "news_topic", "requested_at").toPandas()
    fetches = tables.feeds(spark, sf001).select("topic", "fetched_at").distinct().toPandas()
    digest = jobs.news_digest_df(spark, sf001).toPandas()
    rows = []
    for _, r in req.iterrows():
        seen = fetches[(fetches.topic == r.news_topic) & (fetches.fetched_at <= r.requested_at)]
        if seen.empty:
            continue
        last = seen.fetched_at.max()
        d = digest[(digest.topic == r.news_topic) & (digest.fetched_at == last)]
        for _, a in d.iterrows():
            rows.append((r.request_id, a.pos, a.title, a.source, a.label, a.score))
    want = pd.DataFrame(rows, columns=["request_id", "pos", "title", "source", "label", "score"])
    assert len(want) > 0
    assert_frames_match(got, want)


def test_topic_sentiment_daily_counts_each_link_once(spark, sf001):
    got = jobs.topic_sentiment_daily(spark, sf001).toPandas()
    d = jobs.news_digest_df(spark, sf001).filter(F.col("link").isNotNull()).toPandas()
    d["day"] = pd.to_datetime(d.fetched_at).dt.date
    first = d.sort_values(["fetched_at", "pos"]).groupby(["topic", "day", "link"], as_index=False).first()
    want = first.groupby(["topic", "day"]).agg(
        n_articles=("link", "size"), n_positive=("label", lambda s: (s == "Positive").sum()),
        n_negative=("label", lambda s: (s == "Negative").sum()),
        n_neutral=("label", lambda s: (s == "Neutral").sum()), avg_score=("raw_score", "mean")).reset_index()
    got["day"] = got["day"].astype(str)
    want["day"] = want["day"].astype(str)
    for c in ("n_articles", "n_positive", "n_negative", "n_neutral"):
        want[c] = want[c].astype("int64")
    assert_frames_match(got, want)


def test_feed_quality_report_counts(spark):
    # Feed bodies made up for the test: a good one (stored twice), an empty one, a cut-off one.
    ok = ('<rss version="2.0"><channel><item><title>a</title></item>'
          '<item><title>b</title><source url="u">S</source></item></channel></rss>')
    empty = '<rss version="2.0"><channel><title>x</title></channel></rss>'
    cut = '<rss version="2.0"><channel><item><title>a'
    t0, t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)
    rows = [("T", t0, ok), ("T", t0, ok), ("T", t1, empty), ("T", t2, cut)]
    feeds = spark.createDataFrame(rows, "topic string, fetched_at timestamp, xml string")
    row = news.feed_quality(feeds).first()
    assert (row["n_rows"], row["n_fetches"], row["n_repeated"]) == (4, 3, 1)
    assert (row["n_malformed"], row["n_empty"], row["n_items"], row["n_no_source"]) == (1, 1, 2, 1)
