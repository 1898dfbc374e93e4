"""Exact round trips and stated bounds of jobs without a plain-SQL statement."""

import tempfile

import numpy as np

from tickwise.operators import features as feat
from tickwise.plans import daily, forecast, ingest

from .helpers import assert_frames_match


def test_export_reads_back_exactly(spark, sf0001):
    out = tempfile.mkdtemp(prefix="export-")
    got = ingest.export_enriched_csv(spark, sf0001, out=out).toPandas()
    want = daily.daily_features(spark, sf0001).select(*got.columns).toPandas()
    assert_frames_match(got, want, rtol=1e-12, atol=1e-12)
    import os
    folders = [d for d in os.listdir(f"{out}/csv") if d.startswith("symbol=")]
    assert len(folders) == got.symbol.nunique()


def test_horizon_noise_bounds(spark, sf001):
    rows = forecast.horizon_features(spark, sf001).toPandas()
    base = rows[rows.step == 1].set_index("symbol")["features"]
    later = rows[rows.step > 1]
    noise = np.concatenate([np.asarray(f) - np.asarray(base[s]) for s, f in zip(later.symbol, later.features)])
    sigma = 0.01
    assert np.abs(noise).max() < 6 * sigma
    assert abs(noise.std(ddof=1) / sigma - 1) <= 0.1
    assert abs(noise.mean()) <= 0.1 * sigma
    assert all(len(f) == len(feat.FEATURE_COLUMNS) for f in rows.features)
