"""Can the models predict the next close?  A backtest of every symbol on its own history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import BY, series_window, whole_series
from tickwise.operators import features as feat
from tickwise.operators import models as m
from tickwise.operators import trees
from tickwise.plans.daily import daily_features

LEAST_ROWS = 51
TEST_SHARE = 0.2
#: Names in the report, in the order in which ties are decided.
FORECASTERS = {"naive": "naive", "linear": "linear_regression", "forest": "random_forest",
               "boosting": "gradient_boosting", "deep": "deep_boosting"}


def next_close_rows(features: DataFrame) -> DataFrame:
    """Complete feature rows labelled with the close of the symbol's next bar, the last fifth
    of each symbol marked "test".  Symbols need ``LEAST_ROWS`` such rows."""
    ahead = features.withColumn("label", F.lead("close").over(series_window(BY))).where("label is not null")
    rows = feat.complete_rows(ahead).withColumns({
        "_rows": F.count(F.lit(1)).over(whole_series(BY)), "_place": F.row_number().over(series_window(BY))})
    first_test = F.col("_rows") - F.ceil(F.col("_rows") * F.lit(TEST_SHARE))
    return (rows.where(F.col("_rows") >= LEAST_ROWS)
            .select(*BY, "ts", "close", "label", *feat.FEATURE_COLUMNS,
                    F.when(F.col("_place") > first_test, "test").otherwise("train").alias("split")))


def test_predictions(rows: DataFrame, rounds: int = 100) -> DataFrame:
    """What each forecaster says for the test rows: ``symbol, model, ts, label, prediction``."""
    test, columns = rows.where("split = 'test'"), [*BY, "model", "ts", "label", "prediction"]
    naive = test.withColumns({"model": F.lit("naive"), "prediction": F.col("close")})
    linear = m.linear_predict(test, m.fit_linear(rows.where("split = 'train'"))).withColumn("model", F.lit("linear_regression"))
    each = rows.withColumn("model", F.explode(F.array(*map(F.lit, trees.SETTINGS))))
    parts = [naive, linear, trees.holdout_predictions(each, trees=rounds)]
    return reduce(DataFrame.unionByName, [p.select(*columns) for p in parts])


def skill_report(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Root mean squared errors of all forecasters per symbol, and the best one."""
    e = F.col("label") - F.col("prediction")
    errors = predictions.groupBy(*BY).agg(*[
        F.sqrt(F.avg(F.when(F.col("model") == model, e * e))).alias(f"{name}_rmse") for name, model in FORECASTERS.items()])
    sizes = rows.groupBy(*BY).agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                  F.count_if(F.col("split") == "test").alias("n_test"))
    best = F.array_min(F.array(*[F.struct(F.col(f"{name}_rmse").alias("error"), F.lit(i).alias("order"), F.lit(name).alias("name"))
                                 for i, name in enumerate(FORECASTERS)]))["name"]
    return sizes.join(errors, list(BY)).select(*BY, "n_train", "n_test", *[f"{n}_rmse" for n in FORECASTERS], best.alias("best"))


def forecast_skill(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """Train every model on a symbol's past, test it on later bars, and compare it with
    repeating the last close."""
    rows = next_close_rows(daily_features(spark, root)).persist()
    return skill_report(rows, test_predictions(rows, rounds))
