"""Risk figures that need many returns side by side: peers that move together, and value at
risk over every past window."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import months_before
from tickwise.operators.views import PERIOD_MONTHS

BLOCK_SYMBOLS = 512
LEAST_DAYS = 29
PEERS = 5
LEAST_BARS = 30
LEVEL = 0.05

# Grouped functions of this module run in Python workers; pickling the module
# by value ships them without installing the package on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every row of ``x`` with every row of ``y`` over the columns where
    both have a value (NaN if either does not vary there), and the number of those columns."""
    x, y = (m - np.nan_to_num(np.nanmean(m, axis=1, keepdims=True)) for m in (x, y))  # small numbers keep the sums exact
    has_x, has_y = (~np.isnan(m) * 1.0 for m in (x, y))
    x0, y0 = np.nan_to_num(x), np.nan_to_num(y)
    n = has_x @ has_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sx, sy = x0 @ has_y.T, has_x @ y0.T
        squares_x, squares_y = (x0 ** 2) @ has_y.T, has_x @ (y0 ** 2).T
        vx, vy = squares_x - sx ** 2 / n, squares_y - sy ** 2 / n
        found = np.clip((x0 @ y0.T - sx * sy / n) / np.sqrt(vx * vy), -1, 1)
    # Where little variation is left of the sums, the values themselves tell whether there is any.
    for i, j in np.argwhere((n >= 2) & ((vx <= 1e-9 * squares_x) | (vy <= 1e-9 * squares_y))):
        both = (has_x[i] * has_y[j]) > 0
        if np.ptp(x[i, both]) == 0 or np.ptp(y[j, both]) == 0:
            found[i, j] = np.nan
    return found, n.astype(np.int64)


def _peers(cell: pd.DataFrame) -> pd.DataFrame:
    """The best peers of each symbol among those of another block (or its own)."""
    days, day = np.unique(cell["ts"].to_numpy(), return_inverse=True)
    names, row = np.unique(cell["symbol"].to_numpy(dtype=str), return_inverse=True)
    values = np.full((len(names), len(days)), np.nan)
    values[row, day] = cell["returns"]
    block = np.zeros(len(names), dtype=int)
    block[row] = cell["block"]
    i, j = int(cell["i"].iat[0]), int(cell["j"].iat[0])
    one, other = np.flatnonzero(block == i), np.flatnonzero(block == j)
    corr, n = correlations(values[one], values[other])
    if i == j:
        corr, n = (np.triu(m) + np.triu(m, 1).T for m in (corr, n))
    result = []
    for mine, theirs, c, m in [(one, other, corr, n), *([(other, one, corr.T, n.T)] if i != j else [])]:
        for k, symbol in enumerate(mine):
            fits = np.flatnonzero((m[k] >= LEAST_DAYS) & ~np.isnan(c[k]) & (theirs != symbol))
            best = fits[np.lexsort((theirs[fits], -np.round(c[k, fits], 9)))][:PEERS]
            result += [(names[symbol], names[theirs[b]], float(c[k, b]), int(m[k, b])) for b in best]
    return pd.DataFrame(result, columns=["symbol", "peer", "corr", "n_days"])


def closest_peers(returns: DataFrame) -> DataFrame:
    """For each symbol of ``returns (symbol, ts, returns)`` the five others whose returns follow
    its own most closely: ``symbol, rank, peer, corr, n_days``.

    Symbols are compared in blocks, and every pair of blocks by matrix products.  Only the best
    peers of each symbol leave a pair of blocks."""
    known = returns.where("returns is not null").select("symbol", "ts", "returns")
    blocks = known.agg(F.ceil(F.count_distinct("symbol") / BLOCK_SYMBOLS).cast("int").alias("n")).first()["n"] or 1
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    placed = known.withColumn("block", own).withColumn("_other", other).withColumns(
        {"i": F.least("block", "_other"), "j": F.greatest("block", "_other")}).drop("_other")
    found = placed.groupBy("i", "j").applyInPandas(_peers, "symbol string, peer string, corr double, n_days bigint")
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc(F.round("corr", 9)), "peer"))
    return found.withColumn("rank", rank).where(F.col("rank") <= PEERS).select("symbol", "rank", "peer", "corr", "n_days")


def window_risk(returns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each bar the value at risk of the window from bar ``first`` on, in percent; NaN if it
    has fewer than ``LEAST_BARS`` bars.  A window's first bar has no return."""
    result = np.full(len(returns), np.nan)
    for i in np.flatnonzero(np.arange(len(returns)) - first + 1 >= LEAST_BARS):
        window = returns[first[i] + 1:i + 1]
        place = LEVEL * (len(window) - 1)
        low = int(place)
        a, b = np.partition(window, [low, low + 1])[low:low + 2]
        result[i] = 100 * (a + (place - low) * (b - a))
    return result


def _backtest(bars: pd.DataFrame) -> pd.DataFrame:
    bars = bars.sort_values("ts", ignore_index=True)
    close, ts = bars["close"].to_numpy(), bars["ts"].to_numpy()
    returns = np.append(np.nan, close[1:] / close[:-1] - 1)
    rows = []
    for period in PERIOD_MONTHS:
        figure = window_risk(returns, np.searchsorted(ts, bars[f"from_{period}"].to_numpy(), side="left"))
        before = figure[:-1]
        tested = int((~np.isnan(before)).sum())
        if not np.isnan(figure[-1]):
            breaches = int((100 * returns[1:] < before - 1e-9).sum())
            rows.append((bars["symbol"].iat[0], period, figure[-1], tested, breaches, breaches / tested if tested else None))
    return pd.DataFrame(rows, columns=["symbol", "period", "var_95", "n_tested", "n_breaches", "breach_rate"])


def risk_backtest(bars: DataFrame) -> DataFrame:
    """Per symbol and look-back period the last bar's value at risk, and how many returns fell
    below the figure of the bar before them."""
    starts = [months_before("ts", m).alias(f"from_{p}") for p, m in PERIOD_MONTHS.items()]
    return bars.select("symbol", "ts", "close", *starts).groupBy("symbol").applyInPandas(
        _backtest, "symbol string, period string, var_95 double, n_tested bigint, n_breaches bigint, breach_rate double")
