"""The window-scan recurrences against a direct sequential evaluation in
pandas (compiled ``ewm``) on every symbol of a stored data set."""

import numpy as np
import pandas as pd
import pytest

from tickwise.operators import indicators as ind
from tickwise.plans import daily

COLUMNS = ("ema_20", "macd_line", "macd_signal", "macd_hist", "rsi", "atr", "adx")


def _ewm(x: np.ndarray, **kw) -> np.ndarray:
    return pd.Series(x, dtype="float64").ewm(adjust=False, **kw).mean().to_numpy()


def _wilder(x: np.ndarray, seed_row: int, seed: float, n: int = 14) -> np.ndarray:
    """s[seed_row] = seed, then s[i] = ((n - 1) s[i-1] + x[i]) / n; NaN before the seed."""
    out = np.full(len(x), np.nan)
    if len(x) > seed_row:
        out[seed_row:] = _ewm(np.concatenate([[seed], x[seed_row + 1:]]), alpha=1.0 / n)
    return out


def recursive_indicators(close: np.ndarray, high: np.ndarray, low: np.ndarray) -> dict:
    """The recursive indicators of one series sorted by time (NaN where undefined)."""
    n = len(close)
    idx = np.arange(n)
    out = {}
    e20 = _ewm(close, span=20)
    out["ema_20"] = np.where(idx >= 19, e20, np.nan)

    line = _ewm(close, span=12) - _ewm(close, span=26)
    signal = np.full(n, np.nan)
    if n > 25:
        signal[25:] = _ewm(line[25:], alpha=0.2)
    out["macd_line"] = np.where(idx >= 25, line, np.nan)
    out["macd_signal"] = np.where(idx >= 33, signal, np.nan)
    out["macd_hist"] = np.where(idx >= 33, line - signal, np.nan)

    delta = np.diff(close, prepend=close[:1]) if n else close
    gain = _ewm(np.maximum(delta, 0.0), alpha=1.0 / 14)
    loss = _ewm(np.maximum(-delta, 0.0), alpha=1.0 / 14)
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss))
    out["rsi"] = np.where(idx >= 13, rsi, np.nan)

    prev_close = np.concatenate([close[:1], close[:-1]])
    tr = np.maximum.reduce([high - low, np.abs(high - prev_close), np.abs(low - prev_close)])
    if n:
        tr[0] = high[0] - low[0]
    atr = np.zeros(n)
    if n >= 14:
        atr[13:] = _wilder(tr, 13, tr[:14].mean())[13:]
    out["atr"] = atr

    adx = np.zeros(n)
    if n >= 15:
        up = high - np.concatenate([high[:1], high[:-1]])
        down = np.concatenate([low[:1], low[:-1]]) - low
        plus_dm = np.where((up > down) & (up > 0), up, 0.0)
        minus_dm = np.where((down > up) & (down > 0), down, 0.0)
        s_tr = _wilder(tr, 14, tr[1:15].mean())
        s_plus = _wilder(plus_dm, 14, plus_dm[1:15].mean())
        s_minus = _wilder(minus_dm, 14, minus_dm[1:15].mean())
        with np.errstate(divide="ignore", invalid="ignore"):
            di_plus = 100.0 * s_plus / s_tr
            di_minus = 100.0 * s_minus / s_tr
            total = di_plus + di_minus
            dx = np.where(total == 0, 0.0, 100.0 * np.abs(di_plus - di_minus) / total)
        if n >= 28:
            adx[27:] = _wilder(dx, 27, dx[14:28].mean())[27:]
    out["adx"] = adx
    return out




@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_sequential(spark, data_dir, folder):
    bars = daily.daily_bar_frame(spark, f"{data_dir}/{folder}")
    got = (ind.technical_indicators(bars, gates=False)
           .select("symbol", "ts", "close", "high", "low", *COLUMNS).toPandas()
           .sort_values(["symbol", "ts"]))
    for _, g in got.groupby("symbol"):
        want = recursive_indicators(g["close"].to_numpy("float64"), g["high"].to_numpy("float64"),
                                    g["low"].to_numpy("float64"))
        for c in COLUMNS:
            a = g[c].to_numpy("float64")
            b = want[c]
            same = np.isclose(a, b, rtol=1e-9, atol=1e-9) | (np.isnan(a) & np.isnan(b))
            assert same.all(), (c, np.where(~same)[0][:5])
