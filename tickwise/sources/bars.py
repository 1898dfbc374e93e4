"""Cleaning vendor bars and trades: validate, quarantine, keep the latest revision.

Vendor rows arrive repeated, revised and late.  Cleaning gives one row per
(symbol, bar start) from the valid row with the latest ``received_at`` (ties
keep the larger close); invalid rows carry a reason and go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import clean_symbol, day_start
from tickwise.sources.store import latest_by_key

PRICES = ("Open", "High", "Low", "Close")


def bar_problem(time_col: str) -> Column:
    """Reason a vendor bar is unusable, or NULL when it is valid."""
    o, h, lo, c, v = (F.col(x) for x in ("Open", "High", "Low", "Close", "Volume"))
    any_null = F.lit(False)
    any_nonpos = F.lit(False)
    for p in PRICES:
        any_null = any_null | F.col(p).isNull()
        any_nonpos = any_nonpos | (F.col(p) <= 0)
    return (F.when(F.col(time_col).isNull(), "missing time")
            .when(F.coalesce(F.col("symbol"), F.lit("")) == "", "empty symbol")
            .when(any_null, "missing price")
            .when(any_nonpos, "non-positive price")
            .when(lo > F.least(o, c), "low above open or close")
            .when(h < F.greatest(o, c), "high below open or close")
            .when(v.isNull(), "missing volume")
            .when(v < 0, "negative volume"))


def _checked(raw: DataFrame, time_col: str) -> DataFrame:
    return (raw.withColumn("symbol", clean_symbol("symbol"))
            .withColumn("reason", bar_problem(time_col)))


def daily_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid vendor daily bars with the reason they were refused."""
    return _checked(raw, "Date").filter(F.col("reason").isNotNull())


def intraday_quarantine(raw: DataFrame) -> DataFrame:
    return _checked(raw, "Datetime").filter(F.col("reason").isNotNull())


def daily_versions(raw: DataFrame) -> DataFrame:
    """Valid daily bar versions in clean-bar columns, still with ``received_at``."""
    return (_checked(raw, "Date").filter(F.col("reason").isNull())
            .select("symbol", day_start("Date").alias("ts"),
                    F.col("Open").alias("open"), F.col("High").alias("high"),
                    F.col("Low").alias("low"), F.col("Close").alias("close"),
                    F.col("Volume").alias("volume"), F.col("Dividends").alias("dividends"),
                    F.col("Stock_Splits").alias("stock_splits"), "received_at"))


def intraday_versions(raw: DataFrame) -> DataFrame:
    return (_checked(raw, "Datetime").filter(F.col("reason").isNull())
            .select("symbol", F.col("Datetime").alias("ts"),
                    F.col("Open").alias("open"), F.col("High").alias("high"),
                    F.col("Low").alias("low"), F.col("Close").alias("close"),
                    F.col("Volume").alias("volume"), "received_at"))


BAR_VERSION_ORDER = ("received_at", "close", "high", "low", "open", "volume")


def latest_bars(versions: DataFrame) -> DataFrame:
    """One row per (symbol, ts): the latest delivery wins, ties keep the larger close."""
    return latest_by_key(versions, ["symbol", "ts"], BAR_VERSION_ORDER)


def clean_daily(raw: DataFrame) -> DataFrame:
    """Clean daily bars: symbol, ts, open, high, low, close, volume, dividends, stock_splits."""
    return latest_bars(daily_versions(raw)).drop("received_at")


def clean_intraday(raw: DataFrame) -> DataFrame:
    """Clean 5-minute bars: symbol, ts, open, high, low, close, volume."""
    return latest_bars(intraday_versions(raw)).drop("received_at")


def tick_problem() -> Column:
    return (F.when(F.col("price").isNull(), "missing price")
            .when(F.col("price") <= 0, "non-positive price")
            .when(F.col("size").isNull(), "missing size")
            .when(F.col("size") <= 0, "non-positive size"))


def tick_quarantine(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", tick_problem()).filter(F.col("reason").isNotNull())


TICK_VERSION_ORDER = ("received_at", "price", "ts", "size", "venue")


def tick_versions(raw: DataFrame) -> DataFrame:
    return raw.filter(tick_problem().isNull()).select(
        "symbol", "seq", "ts", "price", "size", "venue", "received_at")


def clean_trades(raw: DataFrame) -> DataFrame:
    """One row per trade (symbol, seq): a correction replaces the original;
    ties keep the larger price.  The grouping key is per trade, so no symbol's
    volume concentrates on one task, and repeats collapse map-side."""
    latest = latest_by_key(tick_versions(raw), ["symbol", "seq"], TICK_VERSION_ORDER)
    return latest.select("symbol", "ts", "seq", "price", "size", "venue")


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Vendor bars in the library's bar columns.

    The bar time comes from ``Datetime`` when the source has it, else from
    ``Date`` (as 00:00 UTC); ``Open``..``Volume`` become lower case and other
    vendor columns pass through.  Sources lacking an OHLCV column keep it
    absent so that request validation can report it.
    """
    names = {c.lower(): c for c in raw.columns}
    if "datetime" in names:
        ts = F.col(names["datetime"]).cast("timestamp")
    elif "date" in names:
        ts = day_start(names["date"])
    else:
        raise ValueError("bars need a Date or Datetime column")
    fields = [F.col(names[f]).alias(f) for f in ("open", "high", "low", "close", "volume") if f in names]
    used = {names.get(f) for f in ("symbol", "date", "datetime", "open", "high", "low", "close", "volume")}
    extra = [F.col(c) for c in raw.columns if c not in used]
    return raw.select(clean_symbol(names.get("symbol", "symbol")).alias("symbol"), ts.alias("ts"),
                      *fields, *extra)
