"""Trees of single series against a plain recursive fit, and the backtest of the forecasters."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from tickwise.operators import features as feat
from tickwise.plans import skill
from tickwise.plans.daily import daily_features


def plain_tree(x, y, w, depth, penalty):
    """The answers of the tree with the best cuts, for all rows."""
    total = (w * y).sum() / (w.sum() + penalty)
    best = ((w * y).sum() ** 2 / (w.sum() + penalty) + 1e-9, None)
    for f in range(x.shape[1] if depth else 0):
        values = np.unique(x[w > 0, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = w * (x[:, f] <= cut)
            gain = sum((p * y).sum() ** 2 / (p.sum() + penalty) for p in (low, w - low))
            if gain > best[0] + 1e-9:
                best = (gain, x[:, f] <= cut)
    if best[1] is None:
        return np.full(len(y), total)
    return np.where(best[1], plain_tree(x, y, w * best[1], depth - 1, penalty), plain_tree(x, y, w * ~best[1], depth - 1, penalty))


def test_skill_report_equals_plain_errors(spark, sf0001):
    features = daily_features(spark, sf0001).persist()
    report = skill.skill_report(rows := skill.next_close_rows(features), skill.test_predictions(rows, rounds=5)).toPandas()
    bars = features.select("symbol", "ts", "close", *feat.FEATURE_COLUMNS).toPandas().sort_values(["symbol", "ts"])
    bars["label"] = bars.groupby("symbol").close.shift(-1)
    seen = 0
    for symbol, g in bars.groupby("symbol"):
        g = g.dropna()
        n = len(g)
        if n <= 50:
            assert symbol not in set(report.symbol)
            continue
        seen += 1
        own, test = report[report.symbol == symbol].iloc[0], g.iloc[n - int(np.ceil(0.2 * n)):]
        train = g.iloc[:n - len(test)]
        assert (own.n_train, own.n_test) == (len(train), len(test))
        assert own.naive_rmse == pytest.approx(np.sqrt(((test.label - test.close) ** 2).mean()))
        x, z = train[list(feat.FEATURE_COLUMNS)].to_numpy(), test[list(feat.FEATURE_COLUMNS)].to_numpy()
        center, scale = x.mean(axis=0), np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
        beta = np.linalg.lstsq(np.c_[np.ones(len(x)), (x - center) / scale], train.label, rcond=1e-10)[0]
        said = np.c_[np.ones(len(z)), (z - center) / scale] @ beta
        assert own.linear_rmse == pytest.approx(np.sqrt(((test.label - said) ** 2).mean()), rel=1e-6)
        errors = own[[f"{name}_rmse" for name in skill.FORECASTERS]].astype(float)
        assert own.best == list(skill.FORECASTERS)[int(errors.argmin())]
    assert seen == len(report) > 0
