"""Symbols side by side: price sources, peers, what users watch, and how far risk figures hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import bucket_start, clean_symbol, series_window
from tickwise.operators import comovement, resample, risk
from tickwise.operators import features as feat
from tickwise.plans import daily
from tickwise.plans.dashboard import requests_with_symbol
from tickwise.plans.ingest import intraday_bar_frame
from tickwise.session import use_utc
from tickwise.sources import bars as clean
from tickwise.sources import tables

SESSION_SECONDS = (14 * 3600 + 1800, 21 * 3600)  # the regular session of a day, in UTC
LEAST_BASKET_DAYS = 29


def price_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether daily bars, 5-minute bars and the exchange's trades tell the same price, by
    symbol and day."""
    use_utc(spark)
    day, seconds = bucket_start("ts", 86400), F.pmod(F.unix_seconds("ts"), F.lit(86400))
    tape = tables.exchange_trades(spark, root).withColumn("symbol", clean_symbol("symbol"))
    trades = clean.clean_trades(tape).where((seconds >= SESSION_SECONDS[0]) & (seconds < SESSION_SECONDS[1]))
    # A day's trades are summed by price first, so a busy symbol sends prices, not trades.
    prices = trades.groupBy("symbol", day.alias("ts"), "price").agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("seq"))
    bars = daily.daily_bar_frame(spark, root).select("symbol", "ts", "low", "high", F.col("close").alias("daily_close"))
    outside = F.when((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")), F.col("n")).when(F.col("low").isNotNull(), 0)
    traded = prices.join(bars, ["symbol", "ts"], "left").groupBy("symbol", "ts").agg(
        F.max_by("price", "seq").alias("trade_close"), F.sum("n").alias("n_trades"), F.sum(outside).alias("n_outside"))
    five = resample.resample_bars(intraday_bar_frame(spark, root), ("1d",)).select("symbol", "ts", F.col("close").alias("intraday_close"))
    closes = [F.col(c) for c in ("daily_close", "intraday_close", "trade_close")]
    several = sum((c.isNotNull().cast("int") for c in closes), F.lit(0)) > 1
    gap = 100 * (F.greatest(*closes) - F.least(*closes)) / F.least(*closes)
    n_outside = F.when(F.col("daily_close").isNotNull(), F.coalesce("n_outside", F.lit(0)))
    return (traded.join(five, ["symbol", "ts"], "full").join(bars, ["symbol", "ts"], "left")
            .select("symbol", "ts", *closes, F.when(several, gap).alias("gap_pct"),
                    F.coalesce("n_trades", F.lit(0)).alias("n_trades"), n_outside.alias("n_outside")))


def correlated_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The five tickers whose daily returns follow each ticker's own most closely."""
    return comovement.closest_peers(feat.add_returns(daily.daily_bar_frame(spark, root)))


def watchlist_risk(spark: SparkSession, root: str) -> DataFrame:
    """Volatility and value at risk of what each user watches, as one equally weighted basket."""
    returns = feat.add_returns(daily.daily_bar_frame(spark, root)).select("symbol", "ts", "returns").persist()
    asked = requests_with_symbol(spark, root).select("user_id", "symbol").distinct()
    watched = asked.join(returns.select("symbol").distinct(), "symbol", "left_semi")
    # Users who watch the same symbols share a basket.
    users = watched.groupBy("user_id").agg(F.sort_array(F.collect_set("symbol")).alias("basket"))
    members = users.select("basket").distinct().select("basket", F.explode("basket").alias("symbol"))
    days = (members.join(returns, "symbol").groupBy("basket", "ts").agg(F.avg("returns").alias("returns"))
            .where("returns is not null"))
    placed = days.withColumn("_back", F.row_number().over(series_window(["basket"]).orderBy(F.desc("ts"))))
    figures = placed.groupBy("basket").agg(
        F.count(F.lit(1)).alias("n_days"), (100 * F.stddev_samp(F.when(F.col("_back") <= 20, F.col("returns")))).alias("volatility"),
        (100 * F.percentile("returns", F.lit(0.05))).alias("var_95")).where(F.col("n_days") >= LEAST_BASKET_DAYS)
    single = daily.value_at_risk(spark, root).select("symbol", F.col("var_95").alias("own_var"))
    own = members.join(single, "symbol").groupBy("basket").agg(F.avg("own_var").alias("avg_symbol_var"))
    return (users.join(figures, "basket").join(own, "basket", "left")
            .select("user_id", F.size("basket").cast("bigint").alias("n_symbols"), "n_days", "volatility",
                    risk.regime(F.col("volatility")).alias("regime"), "var_95", "avg_symbol_var"))


def value_at_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often losses exceeded the value at risk of the day before, for every look-back period."""
    return comovement.risk_backtest(daily.daily_bar_frame(spark, root))
