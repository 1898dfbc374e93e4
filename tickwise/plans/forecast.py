"""Forecast jobs over clean daily bars: horizon rows, clamped paths, the
sanity check, display table, summary, bands, chart line and the five-day
linear forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import forecast as fc
from tickwise.operators import indicators as ind
from tickwise.operators import models as m
from tickwise.plans.daily import daily_bar_frame, feature_matrix
from tickwise.plans.models import split_matrix

SEED = 42


def _positioned_bars(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_position(daily_bar_frame(spark, root))


def _last_bar_ts(spark: SparkSession, root: str) -> DataFrame:
    return daily_bar_frame(spark, root).groupBy("symbol").agg(F.max("ts").alias("last_ts"))


def horizon_features(spark: SparkSession, root: str) -> DataFrame:
    """Five future feature rows per symbol with Gaussian noise (sigma 0.01) after step 1."""
    return fc.horizon_features(feature_matrix(spark, root), _last_bar_ts(spark, root),
                               days=5, sigma=fc.ENSEMBLE_SIGMA, seed=SEED)


def stress_path(bars_with_position: DataFrame, steps: int = 10, min_bars: int = 40) -> DataFrame:
    """A raw path that exercises the clamp: raw_k is the close k bars before the
    last, scaled by 0.01 at k = 4 and by 100 from k = 6."""
    b = bars_with_position.filter((F.col("_n") >= min_bars) & (F.col("_i") >= F.col("_n") - 1 - steps))
    k = F.col("_n") - 1 - F.col("_i")
    cur = F.first(F.when(k == 0, F.col("close")), ignorenulls=True).over(Window.partitionBy("symbol"))
    last_ts = F.max("ts").over(Window.partitionBy("symbol"))
    scale = F.when(k == 4, 0.01).when(k >= 6, 100.0).otherwise(1.0)
    rows = b.select("symbol", k.cast("int").alias("step"), cur.alias("current"),
                    fc.add_days(last_ts, k).alias("date"), (F.col("close") * scale).alias("raw"))
    return rows.filter(F.col("step") >= 1)


def clamp_path(spark: SparkSession, root: str) -> DataFrame:
    """A ten-step path clamped to [0.5, 2] times the previous clamped price."""
    lo, hi = fc.ENSEMBLE_BOUNDS
    return fc.clamp_path(stress_path(_positioned_bars(spark, root)), lo, hi)


def sanity_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Prices outside [0.1, 10] x current replaced by a draw within 5% of current."""
    return fc.sanity_fallback(clamp_path(spark, root), seed=SEED).select(
        "symbol", "step", "current", "price", "fallback", "checked_price")


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Display table of a path: date, price, change, % change, as numbers and text."""
    return fc.forecast_table(clamp_path(spark, root))


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Next-step call, confidence and horizon mean of a path."""
    return fc.forecast_summary(clamp_path(spark, root))


def forecast_bands(spark: SparkSession, root: str) -> DataFrame:
    """Bands from the deviation of the last 20 closes, capped at 10% of the previous price."""
    dev = fc.recent_deviation(_positioned_bars(spark, root))
    return fc.forecast_bands(clamp_path(spark, root), dev)


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The last 30 closes followed by the forecast prices."""
    return fc.history_with_forecast(_positioned_bars(spark, root), clamp_path(spark, root))


def linear_forecast(spark: SparkSession, root: str, days: int = 5) -> DataFrame:
    """Five-day per-symbol linear forecast: noisy horizon rows (sigma 0.005),
    clamped to 20% per step, sanity-checked."""
    split = split_matrix(spark, root)
    coefficients = m.fit_linear(split.filter(F.col("split") == "train"))
    rows = fc.horizon_features(split.drop("split", "u"), _last_bar_ts(spark, root), days=days,
                               sigma=fc.SINGLE_MODEL_SIGMA, seed=SEED)
    scored = m.linear_predict(rows, coefficients, vector="features")
    current = (daily_bar_frame(spark, root).groupBy("symbol")
               .agg(F.max_by("close", "ts").alias("current")))
    path = scored.join(current, "symbol").select("symbol", "step", "date", "current",
                                                 F.col("prediction").alias("raw"))
    lo, hi = fc.SINGLE_MODEL_BOUNDS
    checked = fc.sanity_fallback(fc.clamp_path(path, lo, hi), seed=SEED)
    return checked.select("symbol", "step", "date", F.col("checked_price").alias("price"))
