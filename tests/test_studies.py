"""Studies of past data against brute-force evaluations in pandas."""

import pandas as pd
import pytest

from tickwise.plans import daily, news, studies

from .helpers import assert_frames_match


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_signal_backtest(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    bars = daily.daily_bar_frame(spark, root).toPandas().sort_values(["symbol", "ts"])
    bars["outcome"] = bars.groupby("symbol")["close"].shift(-5) / bars["close"] - 1
    known = bars.dropna(subset=["outcome"])[["symbol", "ts", "outcome"]]
    fired = pd.concat([job(spark, root).toPandas() for job in
                       (daily.rsi_signals, daily.macd_crossovers, daily.ma_trend_signals)]).merge(known, on=["symbol", "ts"])
    want = []
    for (indicator, kind), rows in fired.groupby(["indicator", "type"]):
        sign = 1 if "Buy" in kind else -1
        want.append((indicator, kind, rows.confidence.iloc[0], len(rows), (sign * rows.outcome > 0).mean(), rows.outcome.mean(),
                     (sign * known.outcome > 0).mean(), known.outcome.mean()))
    got = studies.signal_backtest(spark, root).toPandas()
    assert len(want) > 3
    assert_frames_match(got, pd.DataFrame(want, columns=got.columns))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_news_price_impact(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    returns = {s: g.sort_values("ts").reset_index(drop=True)
               for s, g in daily.bar_returns(spark, root).toPandas().groupby("symbol")}
    articles = news.news_digest_df(spark, root).toPandas().dropna(subset=["link"])
    articles = articles.sort_values(["fetched_at", "pos"]).drop_duplicates(["topic", "link"])
    found = {}
    for a in articles.itertuples():
        bars = returns.get(a.topic)
        later = [] if bars is None else bars.index[bars.ts >= a.fetched_at.normalize()]
        if len(later):
            found.setdefault((a.topic, later[0]), []).append(a.raw_score)
    want = [(s, returns[s].ts[i], len(scores), sum(scores) / len(scores), returns[s].returns[i],
             returns[s].returns.get(i + 1)) for (s, i), scores in found.items()]
    got = studies.news_price_impact(spark, root).toPandas()
    assert len(got) == len(want)
    if want:
        assert_frames_match(got, pd.DataFrame(want, columns=got.columns))
