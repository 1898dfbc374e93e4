"""Exponential recurrences: EMA 20, MACD (12, 26, 9), RSI 14, ATR 14, ADX 14.

Each depends on its own previous value.  All of them are first-order linear
recurrences with a constant ratio once their seeds are written in, so they run
as window expressions through ``scan.linear_recurrences`` in two stages: the
EMAs, RSI averages, ATR and the smoothed true range and directional movement
first; then the MACD signal line and the ADX, which smooth stage-one outputs.
Everything stays in the JVM on the series' one partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import BY, div, series_window, trailing
from tickwise.operators.scan import linear_recurrences

RECURSIVE_COLUMNS = ("ema_20", "macd_line", "macd_signal", "macd_hist", "rsi", "atr", "adx")
WILDER = 14


def _ema(x: str, span: int):
    """EMA seeded with the first value: c_0 = x_0, c_i = a x_i, r = 1 - a."""
    a = 2.0 / (span + 1)
    return F.when(F.col("_i") == 0, F.col(x)).otherwise(a * F.col(x)), 1.0 - a


def _wilder(x: str, seed_col: str, seed_row: int):
    """Wilder smoothing seeded with a mean at ``seed_row``; 0 before it."""
    i = F.col("_i")
    c = F.when(i == seed_row, F.col(seed_col)).when(i > seed_row, F.col(x) / WILDER).otherwise(0.0)
    return c, 1.0 - 1.0 / WILDER


def add_recursive_indicators(bars: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Append RECURSIVE_COLUMNS (and drop helpers); expects ``_i`` from ``with_position``."""
    w = series_window(by)
    w14 = trailing(by, WILDER)
    i = F.col("_i")
    high, low, close = F.col("high"), F.col("low"), F.col("close")
    prev_close, prev_high, prev_low = (F.lag(c).over(w) for c in ("close", "high", "low"))
    tr = F.when(i == 0, high - low).otherwise(
        F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)))
    delta = close - prev_close
    up, down = high - prev_high, prev_low - low
    # Prices are smoothed as distances from the series' first close, so a flat series gives exact zeros.
    df = bars.withColumns({
        "_base": F.first("close").over(w),
        "_moved": delta != 0,
        "_tr": tr,
        "_gain": F.when(i == 0, 0.0).otherwise(F.greatest(delta, F.lit(0.0))),
        "_loss": F.when(i == 0, 0.0).otherwise(F.greatest(-delta, F.lit(0.0))),
        "_pdm": F.when((up > down) & (up > 0), up).otherwise(0.0),
        "_mdm": F.when((down > up) & (down > 0), down).otherwise(0.0),
    })
    df = df.withColumns({
        "_tr_seed": F.avg("_tr").over(w14),
        "_pdm_seed": F.avg("_pdm").over(w14),
        "_mdm_seed": F.avg("_mdm").over(w14),
    })
    df = df.withColumn("_rise", F.col("close") - F.col("_base"))
    a = 1.0 / WILDER
    df = linear_recurrences(df, {
        "_e12": _ema("_rise", 12), "_e26": _ema("_rise", 26), "_e20": _ema("_rise", 20),
        "_g": (a * F.col("_gain"), 1.0 - a), "_l": (a * F.col("_loss"), 1.0 - a),
        "_atr": _wilder("_tr", "_tr_seed", 13),
        "_str": _wilder("_tr", "_tr_seed", 14),
        "_spdm": _wilder("_pdm", "_pdm_seed", 14),
        "_smdm": _wilder("_mdm", "_mdm_seed", 14),
    }, by)

    # On a bar without range all smoothed values shrink alike, so their ratios stay as they were.
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    di_plus = 100 * div("_spdm", "_str")
    di_minus = 100 * div("_smdm", "_str")
    total = di_plus + di_minus
    dx = F.when(total == 0, F.lit(0.0)).otherwise(100 * F.abs(di_plus - di_minus) / total)
    df = df.withColumns({
        "_line": F.col("_e12") - F.col("_e26"),
        "_dx": F.when(i >= 14, F.coalesce(F.last(F.when((i == 14) | (F.col("_tr") > 0), dx), ignorenulls=True).over(so_far), F.lit(0.0))),
    })
    df = df.withColumn("_dx_seed", F.avg("_dx").over(w14))
    df = linear_recurrences(df, {
        "_signal": (F.when(i == 25, F.col("_line")).when(i > 25, 0.2 * F.col("_line")).otherwise(0.0), 0.8),
        "_adx": _wilder("_dx", "_dx_seed", 27),
    }, by)

    rsi = F.when(F.col("_l") == 0, F.lit(100.0)).otherwise(100 - 100 / (1 + F.col("_g") / F.col("_l")))
    rsi = F.coalesce(F.last(F.when(F.col("_moved"), rsi), ignorenulls=True).over(so_far), F.lit(100.0))
    outputs = {
        "ema_20": F.when(i >= 19, F.col("_e20") + F.col("_base")),
        "macd_line": F.when(i >= 25, F.col("_line")),
        "macd_signal": F.when(i >= 33, F.col("_signal")),
        "macd_hist": F.when(i >= 33, F.col("_line") - F.col("_signal")),
        "rsi": F.when(i >= 13, rsi),
        "atr": F.col("_atr"),
        "adx": F.col("_adx"),
    }
    keep = [c for c in bars.columns if c not in outputs]
    return df.select(*keep, *[v.alias(k) for k, v in outputs.items()])
