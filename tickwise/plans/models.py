"""Model jobs over the daily feature matrix: split, per-symbol least squares,
pooled tree models, hold-out metrics, ensemble weights and predictions, and
bootstrap summaries.

The matrix is stored once per job because every fit reads it repeatedly.  Coefficients and
weights are saved under the job's output folder, tree models in the model store, where any
job that learns from the same rows finds them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators import models as m
from tickwise.plans.daily import daily_features
from tickwise.session import model_dir, output_dir
from tickwise.sources.model_store import pooled_models

SEED = 42
TREES = 100


def split_matrix(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """The stored feature matrix, split into training and hold-out rows."""
    place = output_dir(spark, "split-matrix")
    m.train_test_split(feat.feature_matrix(daily_features(spark, root)), seed=seed).write.parquet(place)
    return spark.read.parquet(place)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible shuffled 80/20 split of each symbol's feature rows."""
    return split_matrix(spark, root).select("symbol", "ts", "u", "split")


def _linear_test_predictions(split: DataFrame, coef_path: str | None = None) -> DataFrame:
    train = split.filter(F.col("split") == "train")
    coefficients = m.fit_linear(train)
    if coef_path:
        coefficients.write.mode("overwrite").parquet(coef_path)
        coefficients = split.sparkSession.read.parquet(coef_path)
    test = split.filter(F.col("split") == "test")
    return m.linear_predict(test, coefficients).select("symbol", "ts", "label", "prediction")


def linear_regression_fit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-symbol OLS fitted on train rows, coefficients stored, scored on test rows."""
    out = out or output_dir(spark, "linear-regression")
    return _linear_test_predictions(split_matrix(spark, root), f"{out}/coefficients")


def _tree_test_predictions(name: str, spark: SparkSession, root: str, store: str | None, trees: int) -> DataFrame:
    split = split_matrix(spark, root)
    model = pooled_models({name: (name, split.filter(F.col("split") == "train"))}, store or model_dir(spark), trees, SEED)[name]
    scored = m.tree_predict(model, split.filter(F.col("split") == "test"))
    return scored.select("symbol", "ts", "label", "prediction")


def random_forest_model(spark: SparkSession, root: str, store: str | None = None, trees: int = TREES) -> DataFrame:
    """100-tree random forest pooled over symbols, scored on hold-out rows."""
    return _tree_test_predictions("random_forest", spark, root, store, trees)


def gradient_boosting_model(spark: SparkSession, root: str, store: str | None = None, trees: int = TREES) -> DataFrame:
    """Boosted trees (100 rounds, depth 3, rate 0.1) pooled over symbols."""
    return _tree_test_predictions("gradient_boosting", spark, root, store, trees)


def deep_boosting_model(spark: SparkSession, root: str, store: str | None = None, trees: int = TREES) -> DataFrame:
    """Boosted trees (100 rounds, depth 6, rate 0.3) pooled over symbols."""
    return _tree_test_predictions("deep_boosting", spark, root, store, trees)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out MAE, RMSE and R^2 per symbol of the linear model."""
    preds = _linear_test_predictions(split_matrix(spark, root))
    return m.regression_metrics(preds)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def all_test_predictions(split: DataFrame, fitted: dict, out: str) -> DataFrame:
    """Hold-out predictions of the four models, tagged by model name; ``fitted`` holds the three
    tree models, fitted on the train rows."""
    test = split.filter(F.col("split") == "test")
    parts = [_linear_test_predictions(split, f"{out}/linear_regression").withColumn("model", F.lit("linear_regression"))]
    parts += [m.tree_predict(model, test).select("symbol", "ts", "label", "prediction").withColumn("model", F.lit(name))
              for name, model in fitted.items()]
    return _union(parts)


def ensemble_weights(spark: SparkSession, root: str, out: str | None = None, store: str | None = None,
                     trees: int = TREES) -> DataFrame:
    """Per-symbol inverse-MSE weights of the four models on hold-out rows."""
    out = out or output_dir(spark, "ensemble-weights")
    split = split_matrix(spark, root)
    train = split.filter(F.col("split") == "train")
    fitted = pooled_models({name: (name, train) for name in m.MODEL_NAMES[1:]}, store or model_dir(spark), trees, SEED)
    return m.ensemble_weights(all_test_predictions(split, fitted, out)).select("symbol", "model", "mse", "weight")


def ensemble_predict(spark: SparkSession, root: str, out: str | None = None, store: str | None = None,
                     trees: int = TREES) -> DataFrame:
    """Weighted ensemble of the four models refitted on all matrix rows.

    The hold-out fits (for the weights) and the refits on all rows are
    independent, so all six tree fits are submitted together.
    """
    out = out or output_dir(spark, "ensemble")
    split = split_matrix(spark, root)
    rows = split.drop("split", "u")
    train = split.filter(F.col("split") == "train")
    jobs = {(fit, name): (name, part) for name in m.MODEL_NAMES[1:] for fit, part in (("holdout", train), ("refit", rows))}
    fitted = pooled_models(jobs, store or model_dir(spark), trees, SEED)

    holdout = {name: fitted["holdout", name] for name in m.MODEL_NAMES[1:]}
    weights = m.ensemble_weights(all_test_predictions(split, holdout, f"{out}/holdout"))
    weights.write.mode("overwrite").parquet(f"{out}/weights")
    weights = spark.read.parquet(f"{out}/weights")

    coefficients = m.fit_linear(rows)
    coefficients.write.mode("overwrite").parquet(f"{out}/refit/linear_regression")
    coefficients = spark.read.parquet(f"{out}/refit/linear_regression")
    preds = [m.linear_predict(rows, coefficients).select("symbol", "ts", "label", "prediction")
             .withColumn("model", F.lit("linear_regression"))]
    preds += [m.tree_predict(fitted["refit", name], rows).select("symbol", "ts", "label", "prediction")
              .withColumn("model", F.lit(name)) for name in m.MODEL_NAMES[1:]]
    return m.ensemble_predict(_union(preds), weights).select("symbol", "ts", "label", "prediction")


def bootstrap_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap mean and spread at every hold-out position of the linear model."""
    preds = _linear_test_predictions(split_matrix(spark, root))
    return m.bootstrap_summary(preds, iterations=100, seed=SEED)
