"""Value at risk over any look-back period from stored monthly quantile sketches.

Quantiles don't add up, but sketches of them do.  The returns of every series and month are
kept as one small sketch; a period merges the sketches of its whole months with one of the days
it takes from its first month.  So a new day touches one month, and a new period reads no old bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import BY
from tickwise.operators.views import PERIOD_MONTHS, period_start
from tickwise.sources import store

PRECISION = 4096  # exact up to about as many returns; beyond, ranks are off by less than 0.1 %


def _month(ts) -> F.Column:
    return F.trunc(ts, "month")


def _sketched(returns: DataFrame, *key: str) -> DataFrame:
    return returns.where("returns is not null").groupBy(*key).agg(F.kll_sketch_agg_double("returns", F.lit(PRECISION)).alias("sketch"))


def monthly_sketches(returns: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One sketch of ``returns (by..., ts, returns)`` per series and month; null returns don't count."""
    return _sketched(returns.withColumn("month", _month("ts")), *by, "month")


def store_sketches(spark: SparkSession, returns: DataFrame, path: str, by: Sequence[str] = BY) -> None:
    """Replace the stored sketches of the series and months that ``returns`` holds, which must be
    whole months.  Others stay, and doing it again changes nothing."""
    sketches = monthly_sketches(returns, by)
    touched = returns.select(*by, _month("ts").alias("month")).distinct()
    store.replace_groups(spark, sketches, path, [*by, "month"], touched, "month")


def period_value_at_risk(sketches: DataFrame, returns: DataFrame, periods: Sequence[str] = tuple(PERIOD_MONTHS),
                         by: Sequence[str] = BY, level: float = 0.95) -> DataFrame:
    """``n_returns`` and ``var_95``, 100 x the (1 - level) quantile, of every series and period.

    A period ends at the last of the series' ``returns`` and holds those of all its bars.  Of
    ``returns``, only the months in which a period starts are read beyond their time.
    """
    ends = returns.groupBy(*by).agg(F.max("ts").alias("end"))
    spans = ends.select(*by, F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"), "end").select(
        *by, "period", period_start(F.col("end"), F.col("period")).alias("start")).withColumn("first_month", _month("start"))
    whole = sketches.join(spans, list(by)).where("month > first_month").select(*by, "period", "sketch")
    begun = returns.withColumn("first_month", _month("ts")).join(spans, [*by, "first_month"]).where("ts >= start")
    merged = whole.unionByName(_sketched(begun, *by, "period")).groupBy(*by, "period").agg(
        F.kll_merge_agg_double("sketch", F.lit(PRECISION)).alias("sketch"))
    return merged.select(*by, "period", F.kll_sketch_get_n_double("sketch").alias("n_returns"),
                         (100 * F.kll_sketch_get_quantile_double("sketch", F.lit(1 - level))).alias("var_95"))
