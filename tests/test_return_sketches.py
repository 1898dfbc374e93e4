"""Value at risk from merged monthly sketches, against the sorted returns of each period."""

import math
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tickwise.operators import features, return_sketches


def test_a_month_is_replaced_and_others_stay(spark, tmp_path):
    path, start = str(tmp_path / "sketches"), datetime(2024, 1, 30)
    days = [("A", start + timedelta(days=i), i / 100) for i in range(4)] + [("B", start, None)]
    returns = spark.createDataFrame(days, "symbol string, ts timestamp, returns double")
    return_sketches.store_sketches(spark, returns, path)
    revised = returns.where("ts >= '2024-02-01'").withColumn("returns", F.col("returns") - 1)
    for _ in range(2):
        return_sketches.store_sketches(spark, revised, path)
    rows = spark.read.parquet(path).select("symbol", F.col("month").cast("string").alias("month"), F.kll_sketch_get_n_double("sketch").alias("n"),
                                           F.kll_sketch_get_quantile_double("sketch", F.lit(0.0)).alias("least")).collect()
    assert sorted(map(tuple, rows)) == [("A", "2024-01-01", 2, 0.0), ("A", "2024-02-01", 2, np.float64(0.02) - 1)]
