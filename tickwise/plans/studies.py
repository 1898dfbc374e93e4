"""Studies of past data: what prices did after signals and headlines, and how the
signal rules behave on bars built from another feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import series_window, whole_series
from tickwise.operators import features as feat
from tickwise.operators import indicators as ind
from tickwise.operators import news, resample, signals
from tickwise.plans.daily import BAR_COLUMNS, daily_bar_frame, daily_indicators
from tickwise.plans.news import news_digest_of
from tickwise.session import use_utc
from tickwise.sources import bars as clean
from tickwise.sources import tables

HORIZON = 5


def rsi_signals_intraday(spark: SparkSession, root: str) -> DataFrame:
    """RSI overbought / oversold signals on hourly bars of the exchange's own trade tape."""
    use_utc(spark)
    trades = clean.clean_trades(tables.exchange_trades(spark, root))
    hourly = resample.trades_to_bars(trades, resample.INTERVAL_SECONDS["1h"]).select(*BAR_COLUMNS)
    return signals.signal_rows(ind.technical_indicators(hourly), signals.rsi_signal())


def backtest(indicators: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """How often, and how far, prices went the signalled way ``horizon`` bars later, per
    kind of signal, next to the same figures over all bars.

    A bar's outcome is its relative price change over the horizon; bars too close to
    their series' end have none and do not count.
    """
    later = F.lead("close", horizon).over(series_window())
    bars = signals.with_signal_columns(indicators).withColumn("outcome", later / F.col("close") - 1)
    # Every bar also counts under the empty kind, which gives the base figures in the same pass.
    kinds = [F.struct(F.col(f"{s}.indicator").alias("indicator"), F.col(f"{s}.type").alias("type"),
                      F.col(f"{s}.confidence").alias("confidence")) for s in ("_rsi_s", "_macd_s", "_ma_s")]
    fired = F.filter(F.array(*kinds), lambda k: k["type"].isNotNull())
    every = F.array(F.struct(F.lit(None).cast("string").alias("indicator"), F.lit(None).cast("string").alias("type"),
                             F.lit(None).cast("double").alias("confidence")))
    counted = (bars.where(F.col("outcome").isNotNull()).select("outcome", F.inline(F.concat(fired, every)))
               .groupBy("indicator", "type", "confidence")
               .agg(F.count(F.lit(1)).alias("n_signals"), F.avg((F.col("outcome") > 0).cast("double")).alias("rose"),
                    F.avg((F.col("outcome") < 0).cast("double")).alias("fell"), F.avg("outcome").alias("avg_return")))
    # One row per kind of signal is left, about ten in all.
    together = Window.partitionBy(F.lit(0))
    base = {f"base_{c}": F.max(F.when(F.col("type").isNull(), F.col(c))).over(together) for c in ("rose", "fell", "avg_return")}
    buys = F.col("type").contains("Buy")
    return (counted.withColumns(base).where(F.col("type").isNotNull())
            .select("indicator", "type", "confidence", "n_signals",
                    F.when(buys, F.col("rose")).otherwise(F.col("fell")).alias("hit_rate"), "avg_return",
                    F.when(buys, F.col("base_rose")).otherwise(F.col("base_fell")).alias("base_rate"),
                    F.col("base_avg_return").alias("base_return")))


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What prices did in the five bars after every past signal, by kind of signal."""
    return backtest(daily_indicators(spark, root))


def news_impact(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """Mood of the new articles of each symbol and bar, with that bar's return and the next one's.

    ``articles (topic, fetched_at, pos, link, raw_score)`` count once per topic and link, when
    first fetched, for the first bar dated that day or later; ``bars`` hold daily closes.
    """
    first = (articles.where(F.col("link").isNotNull()).groupBy("topic", "link")
             .agg(F.min(F.struct("fetched_at", "pos", "raw_score")).alias("a")))
    daily = (first.groupBy(F.col("topic").alias("symbol"), F.to_date("a.fetched_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("a.raw_score").alias("score")))
    priced = feat.add_returns(bars).select(
        "symbol", F.to_date("ts").alias("day"), "ts", F.col("returns").alias("bar_return"),
        F.lead("returns").over(series_window()).alias("next_return"))
    # From the last day backwards, the smallest bar time so far is the next bar of each day.
    backwards = whole_series().orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = priced.unionByName(daily, allowMissingColumns=True).withColumn("ts", F.min("ts").over(backwards))
    return (timeline.where(F.col("ts").isNotNull()).groupBy("symbol", "ts")
            .agg(F.sum("n").alias("n_articles"), (F.sum("score") / F.sum("n")).alias("avg_score"),
                 F.max("bar_return").alias("bar_return"), F.max("next_return").alias("next_return"))
            .where(F.col("n_articles") > 0))


def news_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether headlines move prices: the mood of each ticker's new headlines per trading
    day beside that day's return and the next one's."""
    bars = daily_bar_frame(spark, root)
    # Only topics that are tickers are parsed and scored.
    feeds = tables.feeds(spark, root).join(bars.select(F.col("symbol").alias("topic")).distinct(), "topic", "left_semi")
    return news_impact(news_digest_of(spark, root, news.parse_news_feeds(feeds)), bars)
