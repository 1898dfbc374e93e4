"""Trading signal rules: RSI thresholds, MACD histogram/signal crossovers and
moving-average trend state, and the last bar's combined verdict."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import BY, series_window

SIGNAL_FIELDS = ("type", "indicator", "value", "confidence")


def _signal(type_: Column, indicator: str, value: Column, confidence: Column) -> Column:
    return F.struct(type_.alias("type"), F.lit(indicator).alias("indicator"),
                    value.cast("double").alias("value"), confidence.cast("double").alias("confidence"))


def rsi_signal(rsi: str = "rsi") -> Column:
    """First match of > 80 Strong Sell, > 70 Sell, < 20 Strong Buy, < 30 Buy; else NULL."""
    r = F.col(rsi)
    type_ = (F.when(r > 80, "Strong Sell").when(r > 70, "Sell")
             .when(r < 20, "Strong Buy").when(r < 30, "Buy"))
    conf = F.when((r > 80) | (r < 20), 0.8).otherwise(0.6)
    return F.when(type_.isNotNull(), _signal(type_, "RSI", r, conf))


def crossover_signal(h: Column, s: Column, ph: Column, ps: Column) -> Column:
    """Buy when ``h`` is above ``s`` and was not on the bar before (``ph``, ``ps``); Sell when it
    is below and was not."""
    present = h.isNotNull() & s.isNotNull() & ph.isNotNull() & ps.isNotNull()
    type_ = F.when(present & (h > s) & (ph <= ps), "Buy").when(present & (h < s) & (ph >= ps), "Sell")
    return F.when(type_.isNotNull(), _signal(type_, "MACD Crossover", h - s, F.lit(0.7)))


def macd_signal(by: Sequence[str] = BY, basis: str = "macd_hist") -> Column:
    """Buy when ``basis`` moves above the signal line, Sell when it moves below.

    By default the histogram (not the MACD line) is compared with the signal
    line, which is the rule the signal tables use; ``basis="macd_line"`` gives
    the textbook crossover.
    """
    w = series_window(by)
    return crossover_signal(F.col(basis), F.col("macd_signal"), F.lag(basis).over(w), F.lag("macd_signal").over(w))


def ma_trend_signal() -> Column:
    """Golden Cross buy when close > sma_20 > sma_50; Death Cross sell when
    close < sma_20 < sma_50.  A state, so it fires on every bar of a trend."""
    c, s20, s50 = F.col("close"), F.col("sma_20"), F.col("sma_50")
    type_ = (F.when((s20 > s50) & (c > s20), "Buy").when((s20 < s50) & (c < s20), "Sell"))
    indicator = F.when(type_ == "Buy", "Golden Cross").otherwise("Death Cross")
    value = 100 * F.try_divide(s20 - s50, s50)
    return F.when(type_.isNotNull(), F.struct(type_.alias("type"), indicator.alias("indicator"),
                                              value.cast("double").alias("value"),
                                              F.lit(0.8).alias("confidence")))


def signal_rows(df: DataFrame, signal: Column, by: Sequence[str] = BY) -> DataFrame:
    """One row per bar where ``signal`` fires."""
    return (df.select(*by, "ts", signal.alias("_s")).filter(F.col("_s").isNotNull())
            .select(*by, "ts", *[F.col(f"_s.{f}").alias(f) for f in SIGNAL_FIELDS]))


def with_signal_columns(indicators: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Add the three signal structs of every bar (``_rsi_s``, ``_macd_s``, ``_ma_s``)."""
    return indicators.withColumns({
        "_rsi_s": rsi_signal(), "_macd_s": macd_signal(by), "_ma_s": ma_trend_signal()})


def latest_signals(indicators: DataFrame, by: Sequence[str] = BY, min_bars: int = 20) -> DataFrame:
    """The last bar's signals in RSI, MACD, trend order, numbered from 1, or one
    Neutral row.  Expects ``_i`` and ``_n`` from ``with_position``; the last bar
    is found by position, so no second shuffle is needed."""
    last = (with_signal_columns(indicators, by)
            .filter((F.col("_i") == F.col("_n") - 1) & (F.col("_n") >= min_bars)))
    neutral = F.struct(F.lit("Neutral").alias("type"), F.lit("None").alias("indicator"),
                       F.lit(None).cast("double").alias("value"),
                       F.lit(None).cast("double").alias("confidence"))
    fired = F.array_compact(F.array("_rsi_s", "_macd_s", "_ma_s"))
    chosen = F.when(F.size(fired) > 0, fired).otherwise(F.array(neutral))
    rows = last.select(*by, "ts", F.posexplode(chosen).alias("_pos", "_s"))
    side = (F.when(F.col("type") == "Neutral", "neutral")
            .when(F.col("type").contains("Buy"), "buy").otherwise("sell"))
    return (rows.select(*by, "ts", (F.col("_pos") + 1).cast("int").alias("ordinal"),
                        *[F.col(f"_s.{f}").alias(f) for f in SIGNAL_FIELDS])
            .withColumn("side", side))
