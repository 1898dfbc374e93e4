"""Gradient-boosted trees for yes/no labels, with monotonic features.

Trees are fitted on a bounded sample that fits in memory, over histograms of
binned features, and flattened into arrays, so scoring walks all rows of a batch
down a tree at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """``roots`` are node numbers; a leaf is its own child, so walking on changes nothing."""

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, least_weight: float = 2.0, ridge: float = 1.0) -> Forest:
    """Fit labels ``y`` (0 or 1).  ``monotone`` has -1, 0 or 1 for each feature: the score
    may only fall with it, is free, or may only rise."""
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for column in x.T]
    code = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)], axis=1)
    score, nodes, roots = np.full(len(x), base), [], []

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], weight[rows]
        value = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        me = len(nodes)
        nodes.append([0, np.inf, me, me, rate * value])
        best = _best_split(code[rows], g, h, cuts, monotone, ridge, least_weight) if level < depth else None
        if best is None:
            score[rows] += rate * value
            return me
        f, cut, (left_value, right_value) = best
        middle = float(np.clip((left_value + right_value) / 2, low, high))
        below, above = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                        -1: ((middle, high), (low, middle))}[int(monotone[f])]
        goes_left = code[rows, f] <= cut
        left = grow(rows[goes_left], level + 1, *below)
        right = grow(rows[~goes_left], level + 1, *above)
        nodes[me] = [f, cuts[f][cut], left, right, 0.0]
        return me

    for _ in range(trees if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        roots.append(grow(np.arange(len(x)), 0, -np.inf, np.inf))
    columns = list(zip(*nodes, strict=True)) if nodes else [()] * 5
    kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
    return Forest(base, depth, np.array(roots, dtype=np.int64), *[np.array(c, dtype=k) for c, k in zip(columns, kinds, strict=True)])


def _best_split(code, g, h, cuts, monotone, ridge, least_weight):
    """The allowed split with the largest gain: feature, last bin on the left, and the
    values of both sides."""
    best, found = 1e-6, None
    for f, cut in enumerate(cuts):
        if not len(cut):
            continue
        gl = np.cumsum(np.bincount(code[:, f], weights=g, minlength=len(cut) + 1))
        hl = np.cumsum(np.bincount(code[:, f], weights=h, minlength=len(cut) + 1))
        gr, hr = gl[-1] - gl[:-1], hl[-1] - hl[:-1]
        left, right = gl[:-1] / (hl[:-1] + ridge), gr / (hr + ridge)
        gain = gl[:-1] * left + gr * right - gl[-1] ** 2 / (hl[-1] + ridge)
        fair = (hl[:-1] >= least_weight) & (hr >= least_weight) & ((right - left) * monotone[f] >= 0)
        gain = np.where(fair, gain, 0)
        at = int(gain.argmax())
        if gain[at] > best:
            best, found = gain[at], (f, at, (left[at], right[at]))
    return found
