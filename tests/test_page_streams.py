"""Headlines on the page and alerts of watched tickers: streams in several runs against plain
versions over the whole table."""

import pandas as pd
from pyspark.sql import functions as F

from tickwise.functions.columns import clean_symbol
from tickwise.plans import news as news_jobs
from tickwise.plans.ingest import intraday_indicators
from tickwise.sources import tables
from tickwise.streaming import alerts, headlines
from tickwise.streaming.common import finish

from .helpers import assert_frames_match


def arrive(spark, df, place, parts=3):
    """Write ``df`` as files in a mixed order, one after the other."""
    for k in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)) == k).coalesce(1).write.mode("append").parquet(place)
        yield


def test_headlines_follow_the_refresh_interval(spark, sf0001, tmp_path):
    requests, feeds = tables.watch_requests(spark, sf0001), tables.feeds(spark, sf0001)
    incoming, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for _ in arrive(spark, feeds.unionByName(feeds.limit(3)), incoming):
        finish(headlines.start_headlines(spark, incoming, tables.lexicon(spark, sf0001), out))
    got = headlines.shown_headlines(spark.read.schema(headlines.SHOWN_SCHEMA).parquet(f"{out}/pages"), requests).toPandas()

    waits = requests.groupBy("news_topic").agg(F.min("refresh_s")).toPandas().set_index("news_topic").iloc[:, 0].to_dict()
    digest = news_jobs.news_digest_df(spark, sf0001).toPandas()
    want = {}
    for topic, times in feeds.select("topic", "fetched_at").distinct().toPandas().groupby("topic").fetched_at:
        last = None
        for at in sorted(times):
            if last is not None and (at - last).total_seconds() <= waits.get(topic, 60):
                continue
            last = at
            page = digest[(digest.topic == topic) & (digest.fetched_at == at)].sort_values("pos")
            for row in page.dropna(subset="link").drop_duplicates("link").itertuples():
                new = [topic, row.link, at, at, 0, row.title, row.label, row.score]
                entry = want.setdefault((topic, row.link), new)
                entry[3], entry[4] = at, entry[4] + 1
    assert_frames_match(got, pd.DataFrame(list(want.values()), columns=got.columns))


def test_alerts_follow_new_signals(spark, sf0001, tmp_path):
    requests, bars = tables.watch_requests(spark, sf0001), tables.intraday_bars(spark, sf0001)
    # Everyone also watches from the start, so that there are alerts to compare.
    early = requests.withColumns({"requested_at": F.lit("2000-01-01").cast("timestamp"), "user_id": F.col("user_id") + 10 ** 9})
    requests = requests.unionByName(early)
    incoming, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for _ in arrive(spark, bars, incoming):
        finish(alerts.start_alerts(spark, incoming, requests, out))
    got = alerts.stored_alerts(spark, out).toPandas()

    rows = intraday_indicators(spark, sf0001).toPandas().sort_values(["symbol", "ts"])
    found = []
    for symbol, g in rows.groupby("symbol"):
        before, last = {}, None
        for r in g.itertuples():
            now = {}
            if r.rsi == r.rsi and not 30 <= r.rsi <= 70:
                kind = "Strong Sell" if r.rsi > 80 else "Sell" if r.rsi > 70 else "Strong Buy" if r.rsi < 20 else "Buy"
                now["RSI"] = (kind, r.rsi)
            if last is not None:
                gap, was = r.macd_hist - r.macd_signal, last.macd_hist - last.macd_signal
                if gap > 0 >= was or gap < 0 <= was:
                    now["MACD Crossover"] = ("Buy" if gap > 0 else "Sell", gap)
            if r.close > r.sma_20 > r.sma_50 or r.close < r.sma_20 < r.sma_50:
                up = r.close > r.sma_20
                now["Golden Cross" if up else "Death Cross"] = ("Buy" if up else "Sell", 100 * (r.sma_20 - r.sma_50) / r.sma_50)
            found += [(symbol, r.ts, name, value) for name, (kind, value) in now.items() if before.get(name, ("",))[0] != kind]
            before, last = now, r
    signals = pd.DataFrame(found, columns=["symbol", "ts", "name", "value"])
    users = requests.select("user_id", clean_symbol("ticker").alias("symbol"), "requested_at").toPandas()
    users = users.groupby(["user_id", "symbol"], as_index=False).requested_at.min()
    want = users.merge(signals, on="symbol").query("ts >= requested_at")
    assert len(got) == len(want) > 0 and not got.duplicated(["user_id", "symbol", "ts", "indicator"]).any()
    order = ["user_id", "symbol", "ts", "value"]
    assert_frames_match(got[order], want[order])
