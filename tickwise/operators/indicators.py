"""Technical indicators over bar series.

Windows count rows, not time: gaps in a series are not filled.  Rolling
indicators are Spark window aggregates over ``rowsBetween``; the exponential
ones come from one grouped recurrence pass (``recurrence``).  All 18 dashboard
columns take one shuffle by series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import BY, div, series_window, trailing, whole_series
from tickwise.operators.recurrence import add_recursive_indicators

INDICATOR_COLUMNS = ("sma_20", "sma_50", "ema_20", "macd_hist", "macd_signal", "rsi", "stoch_k",
                     "williams_r", "atr", "bb_upper", "bb_lower", "bb_middle", "obv", "mfi",
                     "vwap", "adx", "cci", "roc")
ADVANCED = ("adx", "cci", "roc")


def with_position(bars: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Add ``_i`` (0-based row in the series) and ``_n`` (rows in the series)."""
    return bars.withColumns({
        "_i": F.row_number().over(series_window(by)) - 1,
        "_n": F.count(F.lit(1)).over(whole_series(by)),
    })


def from_row(k: int, value):
    return F.when(F.col("_i") >= k, value)


def sma(n: int, by: Sequence[str] = BY, c: str = "close"):
    return from_row(n - 1, F.avg(c).over(trailing(by, n)))


def add_rolling_indicators(bars: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """SMA 20/50, Bollinger 20/2, %K and %R 14, OBV, MFI 14, rolling VWAP 14,
    CCI 20 and ROC 12.  Expects ``_i`` from ``with_position``."""
    w = series_window(by)
    w14, w20 = trailing(by, 14), trailing(by, 20)
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    layer1 = bars.withColumns({
        "_tp": tp,
        "_prev_close": F.lag("close").over(w),
        "_prev_tp": F.lag(tp).over(w),
        "sma_20": sma(20, by),
        "sma_50": sma(50, by),
        "bb_middle": sma(20, by),
        "_sd20": F.stddev_pop("close").over(w20),
        "_hh": F.max("high").over(w14),
        "_ll": F.min("low").over(w14),
        "_pv14": F.sum(tp * F.col("volume")).over(w14),
        "_v14": F.sum("volume").over(w14),
        "_tp_mean": F.avg(tp).over(w20),
        "_tp_flat": F.max(tp).over(w20) == F.min(tp).over(w20),
        "_tp_list": F.collect_list(tp).over(w20),
        "_close_12": F.lag("close", 12).over(w),
    })
    flow = F.col("_tp") * F.col("volume")
    layer2 = layer1.withColumns({
        "_obv_step": F.when(F.col("close") < F.col("_prev_close"), -F.col("volume"))
                      .otherwise(F.col("volume")).cast("double"),
        "_pos_flow": F.when(F.col("_tp") > F.col("_prev_tp"), flow).otherwise(F.lit(0.0)),
        "_neg_flow": F.when(F.col("_tp") < F.col("_prev_tp"), flow).otherwise(F.lit(0.0)),
        "_mad": F.aggregate("_tp_list", F.lit(0.0),
                            lambda acc, x: acc + F.abs(x - F.col("_tp_mean")))
                / F.size("_tp_list"),
    })
    pos = F.sum("_pos_flow").over(w14)
    neg = F.sum("_neg_flow").over(w14)
    range14 = F.col("_hh") - F.col("_ll")
    layer3 = layer2.withColumns({
        "obv": F.sum("_obv_step").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_p14": pos,
        "_n14": neg,
        "bb_upper": from_row(19, F.col("bb_middle") + 2 * F.col("_sd20")),
        "bb_lower": from_row(19, F.col("bb_middle") - 2 * F.col("_sd20")),
        "stoch_k": from_row(13, 100 * div(F.col("close") - F.col("_ll"), range14)),
        "williams_r": from_row(13, -100 * div(F.col("_hh") - F.col("close"), range14)),
        "vwap": from_row(13, div("_pv14", "_v14")),
        "cci": from_row(19, F.when(~F.col("_tp_flat"), div(F.col("_tp") - F.col("_tp_mean"), 0.015 * F.col("_mad")))),
        "roc": from_row(12, 100 * div(F.col("close") - F.col("_close_12"), "_close_12")),
    })
    total = F.col("_p14") + F.col("_n14")
    return layer3.withColumn(
        "mfi", from_row(13, F.when(total == 0, F.lit(None).cast("double"))
                        .when(F.col("_n14") == 0, F.lit(100.0))
                        .otherwise(100 * F.col("_p14") / total))
    ).drop("_tp", "_prev_close", "_prev_tp", "_sd20", "_hh", "_ll", "_pv14", "_v14",
           "_tp_mean", "_tp_flat", "_tp_list", "_close_12", "_obv_step", "_pos_flow", "_neg_flow", "_mad",
           "_p14", "_n14")


def apply_gates(df: DataFrame) -> DataFrame:
    """Series under 20 bars get no indicators; under 50, no ADX, CCI or ROC."""
    short = F.col("_n") < 20
    no_advanced = F.col("_n") < 50
    return df.withColumns({
        c: F.when(~(short | (no_advanced if c in ADVANCED else F.lit(False))), F.col(c))
        for c in INDICATOR_COLUMNS + ("macd_line",) if c in df.columns
    })


def technical_indicators(bars: DataFrame, by: Sequence[str] = BY, gates: bool = True,
                         keep_position: bool = False) -> DataFrame:
    """Bars plus the 18 dashboard indicator columns (and ``macd_line``).

    One shuffle by series serves every window and the recurrence pass.
    """
    df = add_rolling_indicators(with_position(bars, by), by)
    df = add_recursive_indicators(df, by)
    if gates:
        df = apply_gates(df)
    if not keep_position:
        df = df.drop("_i", "_n")
    return df
