"""Boosted trees over all series that grow with the cluster.

A boosted tree needs the answers of the one before it, so a Spark job for each level of each tree
would spend most of its time on starting.  As in ``forest``, a shallow tree over all rows first
cuts them into parts of similar rows, and every part boosts its own trees in a task of its own.
Some ten thousand rows are one part, and then this is the plain method.  Features are binned, so
that a cut is chosen from sums per bin and no row is sorted.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from tickwise.operators import trees
from tickwise.operators.forest import PartedForestModel, fit_parts

LEAST_ROWS = 25_000  # of a part

# Grouped functions of this module run in Python workers; pickling the module
# by value ships them without installing the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cuts_of(column: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins`` - 1 cuts between neighbouring values, with about as many rows between any two."""
    values = np.unique(column)
    below = np.arange(len(values) - 1)
    if len(values) > bins:
        shares = np.quantile(column, np.arange(1, bins) / bins, method="inverted_cdf")
        below = np.intersect1d(np.searchsorted(values, shares), below)
    middle = (values[below] + values[below + 1]) / 2
    return np.where(middle < values[below + 1], middle, values[below])


def sums_by_bin(codes: np.ndarray, rest: np.ndarray, place: np.ndarray, places: int, width: int) -> np.ndarray:
    """Sum of ``rest`` and number of rows by place, feature and bin; rows at place -1 do not count."""
    rows = np.flatnonzero(place >= 0)
    first, rest, out = place[rows] * width, rest[rows], np.empty((2, places, len(codes), width))
    for f, code in enumerate(codes):
        key = first + code[rows]
        out[0, :, f] = np.bincount(key, rest, places * width).reshape(places, width)
        out[1, :, f] = np.bincount(key, minlength=places * width).reshape(places, width)
    return out


def grow(codes: np.ndarray, rest: np.ndarray, cuts: list[np.ndarray], depth: int, penalty: float) -> tuple[trees.Trees, np.ndarray]:
    """One tree and its answer for each row.  ``codes`` are the bins of each feature's values.

    The children of node i are 2i + 1 and 2i + 2."""
    size, width = 2 ** (depth + 1) - 1, max(map(len, cuts)) + 1
    feature, child, number, last_bin = np.zeros(size, int), np.zeros(size, int), np.zeros(size), np.zeros(size, int)
    number[0] = rest.sum() / (len(rest) + penalty)
    node, level, above = np.zeros(len(rest), int), np.zeros(1, int), None
    for _ in range(depth):
        # Right children have what their parents have and the left ones have not.
        summed = level if above is None else level[::2]
        place = np.full(size, -1)
        place[summed] = np.arange(len(summed))
        sums = sums_by_bin(codes, rest, place[node], len(summed), width)
        if above is not None:
            sums = np.stack([sums, above - sums], axis=2).reshape(2, len(level), len(codes), width)
        left = sums.cumsum(axis=3)
        every = left[..., -1:]
        right = every - left
        gain = sum(s ** 2 / np.maximum(n + penalty, 0.5) for s, n in (left, right))
        gain = np.where((left[1] > 0) & (right[1] > 0), gain, -1).reshape(len(level), -1)
        best, own = gain.argmax(axis=1), np.arange(len(level))
        whole = every[0, :, 0, 0] ** 2 / (every[1, :, 0, 0] + penalty)
        splits = gain[own, best] > whole * (1 + 1e-9) + 1e-300
        if not splits.any():
            break
        at, own, (f, b) = level[splits], own[splits], np.divmod(best[splits], width)
        for side, (s, n) in ((1, left), (2, right)):
            number[2 * at + side] = s[own, f, b] / (n[own, f, b] + penalty)
        feature[at], last_bin[at], child[at] = f, b, 2 * at + 1
        number[at] = [cuts[i][j] for i, j in zip(f, b, strict=True)]
        rows = np.flatnonzero(np.isin(node, at))
        here = node[rows]
        node[rows] = child[here] + (codes[feature[here], rows] > last_bin[here])
        level, above = np.stack([2 * at + 1, 2 * at + 2], axis=1).ravel(), sums[:, own]
    return trees.Trees(np.zeros(1, int), feature, child, number), number[node]


def boost(x: np.ndarray, y: np.ndarray, settings: trees.Settings, rounds: int, bins: int,
          first: float | None = None) -> tuple[float, float, trees.Trees]:
    """Base, rate and trees of a model, as ``trees.fit`` gives them.  ``first`` is the share of the
    first tree's answer that is used, by default the rate."""
    cuts = [cuts_of(column, bins) for column in x.T]
    codes = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, x.T, strict=True)]).astype(np.min_scalar_type(bins))
    base, grown = float(y.mean()), []
    rest, more = y - base, (first or settings.rate) / settings.rate
    for _ in range(rounds):
        tree, answer = grow(codes, rest, cuts, settings.depth, settings.penalty)
        grown.append(tree._replace(number=np.where(tree.child > 0, tree.number, more * tree.number)))
        rest, more = rest - settings.rate * more * answer, 1.0
    return base, settings.rate, trees.joined(grown)


class PartedBoostingModel(PartedForestModel):
    kind = "boosting"


class PartedBoosting(GBTRegressor):
    """MLlib's estimator with its settings, an L2 ``penalty`` on leaf values, and a fit in parts.
    As there, the first tree's answer is used in full.

    Trees are grown when the model is saved, and again for each use before that."""

    penalty = 0.0
    least_rows = LEAST_ROWS

    def _fit(self, rows: DataFrame) -> PartedBoostingModel:
        """Learn ``label`` from the feature columns, which ``features`` holds as a vector."""
        settings, bins = trees.Settings(self.getMaxDepth(), self.getStepSize(), self.penalty), self.getMaxBins()
        return PartedBoostingModel(*fit_parts(
            rows, PartedBoostingModel.kind, self.least_rows, self.getMaxIter(), self.getSeed(),
            lambda x, y, count, seed: boost(x, y, settings, count, bins, first=1.0)))
