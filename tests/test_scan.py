"""The blocked window scan against a sequential loop on long series."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators.scan import block_size, carry_terms, linear_recurrences


@pytest.mark.parametrize("r", [0.5, 0.8, 13 / 14, 0.995])
def test_scan_matches_loop(spark, r):
    rng = np.random.default_rng(3)
    rows, truth = [], {}
    for sym, n in (("A", 2600), ("B", 7), ("C", 1030)):
        c = rng.normal(size=n) * (1 + rng.integers(0, 3, size=n))
        c[rng.random(n) < 0.05] = np.nan  # missing inputs count as 0
        e, out = 0.0, []
        for x in c:
            e = r * e + (0.0 if np.isnan(x) else x)
            out.append(e)
        truth[sym] = np.array(out)
        rows += [(sym, i, None if np.isnan(c[i]) else float(c[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, _i int, c double").withColumn("ts", F.col("_i"))
    got = linear_recurrences(df, {"e": (F.col("c"), r)}).toPandas().sort_values(["symbol", "_i"])
    for sym, g in got.groupby("symbol"):
        want = truth[sym]
        scale = np.maximum(np.abs(want), 1.0)
        assert (np.abs(g.e.to_numpy() - want) / scale).max() < 1e-10


def test_block_parameters():
    assert block_size(0.8) == 512 and block_size(0.999) == 512
    assert carry_terms(0.8, 512) == 2
    assert carry_terms(0.995, 512) > 5
