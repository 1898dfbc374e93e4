"""Cutting stock by column generation: how to fill equal bins from a length histogram."""

from __future__ import annotations

import numpy as np


def fill_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that all items fit in nearly the fewest bins.

    ``demand[s]`` counts items of size ``s`` (1 to ``capacity``; entry 0 is unused).  A
    pattern counts its items by size.  The linear program over patterns is solved
    by the simplex method, and a knapsack finds each new column.  Whole uses of its
    patterns are kept, and the few items left over are placed first fit, largest first.
    """
    sizes = np.flatnonzero(demand[1:]) + 1
    if not len(sizes):
        return []
    wanted = demand[sizes].astype(float)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    use = inverse @ wanted
    while True:
        prices = inverse.sum(axis=0)
        pattern = _best_pattern(prices, sizes, capacity)
        worth = float(prices @ pattern)
        # No solution needs fewer than sum(use) / worth bins.
        if use.sum() * (1 - 1 / max(worth, 1)) < max(0.5, 3e-3 * use.sum()):
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
        use = np.maximum(inverse @ wanted, 0)
    whole = np.floor(use + 1e-9).astype(np.int64)
    plan, left = [], demand[sizes].astype(np.int64)
    for column, times in zip(columns.T.astype(np.int64), whole, strict=True):
        if times:
            plan.append((column, int(times)))
            left = left - column * times
    plan += [(p, 1) for p in _first_fit(np.maximum(left, 0), sizes, capacity)]
    full = []
    for column, times in plan:
        counts = np.zeros(capacity + 1, dtype=np.int64)
        counts[sizes] = column
        full.append((counts, times))
    return full


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable content of one bin: an unbounded knapsack."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        best[room] = best[room - 1]
        if fits:
            value = prices[:fits] + best[room - sizes[:fits]]
            k = int(value.argmax())
            if value[k] > best[room] + 1e-12:
                best[room], last[room] = value[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def _first_fit(left: np.ndarray, sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    bins: list[np.ndarray] = []
    rooms: list[int] = []
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[k])):
            at = next((i for i, room in enumerate(rooms) if room >= sizes[k]), len(rooms))
            if at == len(rooms):
                bins.append(np.zeros(len(sizes), dtype=np.int64))
                rooms.append(capacity)
            bins[at][k] += 1
            rooms[at] -= int(sizes[k])
    return bins
