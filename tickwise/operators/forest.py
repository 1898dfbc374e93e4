"""A random forest over all series that grows with the cluster.

Deep trees have about as many leaves as rows, so neither their growth level by level nor the
whole forest fits on one machine.  A shallow tree, fitted on all rows, first cuts them into
parts of some thousand similar rows.  Below its leaves every part grows its own bagged trees
in a task of its own, with all features at each split.  A few thousand rows are one part, and
then this is the plain method.  On more rows the trees share their first cuts, which so many
rows decide alike for any draw of them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import trees
from tickwise.operators.features import FEATURE_COLUMNS

LEAST_ROWS = 1500  # of a part


class PartedForestModel:
    """``first``, the tree whose leaves are the parts, and the ``forests`` of all parts as a table."""

    kind = "random_forest"

    def __init__(self, first: DecisionTreeRegressionModel, forests: DataFrame):
        self.first, self.forests = first.setLeafCol("part"), forests

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``prediction``, which never leaves the range of the learned labels."""
        keep = [c for c in rows.columns if c != "features"]
        parted = self.first.transform(rows).select(*keep, "part", F.lit(self.kind).alias("model"), F.array(
            *[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"))
        said = trees.predict_series(parted, self.forests.drop("low", "high"), ["part"], keep)
        bounds = self.forests.agg(F.min("low").alias("_low"), F.max("high").alias("_high"))
        inside = F.greatest("_low", F.least("_high", "prediction"))
        return said.crossJoin(F.broadcast(bounds)).select(*keep, inside.alias("prediction"))

    def save(self, path: str) -> None:
        self.first.write().save(f"{path}/first")
        self.forests.write.parquet(f"{path}/forests")
        self.forests = self.forests.sparkSession.read.parquet(f"{path}/forests")

    def write(self) -> PartedForestModel:
        return self

    @classmethod
    def load(cls, path: str) -> PartedForestModel:
        spark = SparkSession.active()
        return cls(DecisionTreeRegressionModel.load(f"{path}/first"), spark.read.parquet(f"{path}/forests"))


def fit_parts(rows: DataFrame, kind: str, least_rows: int, count: int, seed: int,
              learn: Callable | None = None) -> tuple[DecisionTreeRegressionModel, DataFrame]:
    """The tree that cuts ``rows`` into parts of ``least_rows`` or more, and the model of each part,
    fitted by ``learn`` (see ``trees.fit_series``)."""
    first = DecisionTreeRegressor(maxDepth=30, minInstancesPerNode=least_rows, seed=seed, labelCol="label",
                                  leafCol="part").fit(rows)
    # A digest of the row in place of its time, which rows of several series share.
    parted = first.transform(rows).select("part", F.lit(kind).alias("model"), "label", *FEATURE_COLUMNS,
                                          F.xxhash64("ts", "label", *FEATURE_COLUMNS).alias("ts"))
    bounds = rows.agg(F.min("label").cast("double").alias("low"), F.max("label").cast("double").alias("high"))
    return first, trees.fit_series(parted, ["part"], trees=count, seed=seed, learn=learn).crossJoin(F.broadcast(bounds))


class PartedForest(NamedTuple):
    """The estimator.  Forests are grown when the model is saved, and again for each use before that."""

    count: int
    seed: int
    least_rows: int = LEAST_ROWS

    def fit(self, rows: DataFrame) -> PartedForestModel:
        """Learn ``label`` from the feature columns, which ``features`` holds as a vector."""
        return PartedForestModel(*fit_parts(rows, PartedForestModel.kind, self.least_rows, self.count, self.seed))
