"""Last-bar figures of several look-back periods from one scan of each series.

A request treats its look-back period as the whole history, so its indicators start at the
period's first bar.  All periods end at the same bar, though, and the longer ones contain the
shorter ones.  So every recurrence runs once, over the whole series, and is corrected per
period.  With ``e_i = r e_(i-1) + c_i``, a run that starts anew at row s with the value x
differs from the full one at row i by ``r^(i-s) (x - e_s)``.  The correction needs the state of
the series at a few rows only: where the period and its delayed seeds start, and its end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import BY, months_before, series_window, trailing, whole_series
from tickwise.operators import features, indicators, risk
from tickwise.operators.scan import linear_recurrences
from tickwise.operators.views import PERIOD_MONTHS

FAST, SLOW, SIGNAL, WILDER = 1 - 2 / 13, 1 - 2 / 27, 1 - 2 / 10, 1 - 1 / 14  # what a value keeps per bar
RANGE_SEED, SIGNAL_SEED = 13, 25  # rows of a history at which the true range and the signal line are seeded
SIGNAL_FROM = 33  # the first row with a MACD histogram
STATE = ("_i", "_rise", "_fast", "_slow", "_gain", "_loss", "_range", "_signal", "_tr", "_spread", "_tr_sum", "_ups", "_downs")
LAST = ("ts", "close", "change_pct", "volume", "_spread", "sma_20", "sma_50", "volatility_20")


def _states(bars: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bars with the running state of their series, none of it started anew."""
    w = series_window(by)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    before, spread = F.lag("close").over(w), F.col("high") - F.col("low")
    df = indicators.with_position(bars, by).withColumns({
        "_end": F.max("ts").over(whole_series(by)),
        "_step": F.coalesce(F.col("close") - before, F.lit(0.0)),
        "_rise": F.col("close") - F.first("close").over(w),
        "_spread": spread,
        "_tr": F.greatest(spread, F.abs(F.col("high") - before), F.abs(F.col("low") - before)),
        "sma_20": F.avg("close").over(trailing(by, 20)),
        "sma_50": F.avg("close").over(trailing(by, 50)),
    })
    df = features.add_volatility(features.add_returns(risk.add_change(df, by), by), by, windows=(20,))
    df = df.withColumns({
        "_tr_sum": F.sum("_tr").over(trailing(by, 14)),
        "_ups": F.count_if(F.col("_step") > 0).over(so_far),
        "_downs": F.count_if(F.col("_step") < 0).over(so_far),
    })
    up, down = F.greatest("_step", F.lit(0.0)), F.greatest(-F.col("_step"), F.lit(0.0))
    df = linear_recurrences(df, {
        "_fast": ((1 - FAST) * F.col("_rise"), FAST), "_slow": ((1 - SLOW) * F.col("_rise"), SLOW),
        "_gain": ((1 - WILDER) * up, WILDER), "_loss": ((1 - WILDER) * down, WILDER),
        "_range": ((1 - WILDER) * F.col("_tr"), WILDER)}, by)
    return linear_recurrences(df, {"_signal": ((1 - SIGNAL) * (F.col("_fast") - F.col("_slow")), SIGNAL)}, by)


def _power(ratio: float, rows: Column) -> Column:
    return F.pow(F.lit(ratio), rows.cast("double"))


def _macd(at: str) -> tuple[Column, Column]:
    """MACD histogram and signal line of the period at the row whose state is ``at``."""
    i, start = F.col(f"{at}._i"), F.col("start._i")
    fast, slow = (F.col("start._rise") - F.col(f"start.{name}") for name in ("_fast", "_slow"))

    def line(state: str) -> Column:
        since = F.col(f"{state}._i") - start
        return (F.col(f"{state}._fast") + _power(FAST, since) * fast) - (F.col(f"{state}._slow") + _power(SLOW, since) * slow)

    since = i - start - SIGNAL_SEED
    faded = _power(SIGNAL, since)

    def smoothed(ratio: float, gap: Column) -> Column:
        """What the signal line has taken up of a correction that fades by ``ratio`` a bar."""
        return (1 - SIGNAL) * ratio ** (SIGNAL_SEED + 1) / (ratio - SIGNAL) * (_power(ratio, since) - faded) * gap

    signal = (F.col(f"{at}._signal") - faded * F.col("signal_seed._signal") + faded * line("signal_seed")
              + smoothed(FAST, fast) - smoothed(SLOW, slow))
    # Prices that stood still all along give exact zeros, which rounding must not turn into a signal.
    moved = (F.col("last._ups") > F.col("start._ups")) | (F.col("last._downs") > F.col("start._downs"))
    there = i - start >= SIGNAL_FROM
    return (F.when(there, F.when(moved, line(at) - signal).otherwise(0.0)), F.when(there, F.when(moved, signal).otherwise(0.0)))


def _rsi() -> Column:
    since = F.col("last._i") - F.col("start._i")
    gain, loss = (F.col(f"last.{name}") - _power(WILDER, since) * F.col(f"start.{name}") for name in ("_gain", "_loss"))
    return (F.when(F.col("last._downs") == F.col("start._downs"), 100.0)
            .when(F.col("last._ups") == F.col("start._ups"), 0.0).otherwise(100 - 100 / (1 + gain / loss)))


def _atr() -> Column:
    faded = _power(WILDER, F.col("last._i") - F.col("range_seed._i"))
    # The first bar of a history has no previous close to measure its range from.
    seed = (F.col("range_seed._tr_sum") - F.col("start._tr") + F.col("start._spread")) / 14
    return F.col("last._range") + faded * (seed - F.col("range_seed._range"))


def last_bar_figures(bars: DataFrame, by: Sequence[str] = BY, periods: Sequence[str] = tuple(PERIOD_MONTHS)) -> DataFrame:
    """One row per series and look-back period, seen from the series' last bar: ``n_bars``,
    ``last_ts``, close, change, volume and range of that bar, and the period's moving averages,
    RSI, ATR, MACD histogram and signal line (``previous_`` for the bar before), volatility and
    value at risk.

    Figures are those of a history that starts with the period; one that needs more bars than
    the period has is null.  Series need prices in every bar.
    """
    df = _states(bars, by)
    starts = {p: F.count_if(F.col("ts") < months_before(F.col("_end"), PERIOD_MONTHS[p])).over(whole_series(by)) for p in periods}
    df = df.withColumns({f"_start_{p}": start for p, start in starts.items()})
    state, i = F.struct(*STATE), F.col("_i")

    def at(row: Column) -> Column:
        return F.max(F.when(i == row, state))

    of_period = [F.struct(
        F.lit(p).alias("period"), at(F.col(f"_start_{p}")).alias("start"),
        at(F.col(f"_start_{p}") + RANGE_SEED).alias("range_seed"), at(F.col(f"_start_{p}") + SIGNAL_SEED).alias("signal_seed"),
        (100 * F.percentile(F.when(i > F.col(f"_start_{p}"), F.col("returns")), F.lit(0.05))).alias("var_95")) for p in periods]
    marked = df.groupBy(*by).agg(
        at(F.col("_n") - 1).alias("last"), at(F.col("_n") - 2).alias("previous"),
        F.max(F.when(i == F.col("_n") - 1, F.struct(*LAST))).alias("bar"), F.array(*of_period).alias("periods"))
    rows = marked.select(*by, "last", "previous", "bar", F.inline("periods"))
    n = F.col("last._i") - F.col("start._i") + 1
    (hist, signal), (previous_hist, previous_signal) = _macd("last"), _macd("previous")
    return rows.select(
        *by, "period", n.cast("bigint").alias("n_bars"), F.col("bar.ts").alias("last_ts"), "bar.close",
        F.when(n > 1, F.col("bar.change_pct")).otherwise(0.0).alias("change_pct"), "bar.volume", F.col("bar._spread").alias("day_range"),
        *[F.when(n >= k, F.col(f"bar.sma_{k}")).alias(f"sma_{k}") for k in (20, 50)],
        F.when(n >= 14, _rsi()).alias("rsi"), F.when(n >= 14, _atr()).alias("atr"),
        hist.alias("macd_hist"), signal.alias("macd_signal"),
        previous_hist.alias("previous_macd_hist"), previous_signal.alias("previous_macd_signal"),
        F.when(n > 20, F.col("bar.volatility_20")).alias("volatility_20"), "var_95")
