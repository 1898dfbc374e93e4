"""Wide index bars (one column per field and ticker) to long bars."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import day_start

FIELDS = ("Open", "High", "Low", "Close", "Volume")
_FIELD_COLUMN = re.compile(r"^(Open|High|Low|Close|Volume)_(.+)$")


def wide_tickers(columns) -> list[str]:
    """Tickers found in column names FIELD_TICKER, upper case, in first-seen order."""
    seen: list[str] = []
    for c in columns:
        m = _FIELD_COLUMN.match(c)
        if m and m.group(2).upper() not in seen:
            seen.append(m.group(2).upper())
    return seen


def normalize_wide_bars(wide: DataFrame, date_col: str = "Date") -> DataFrame:
    """One row per (day, ticker) with a close: symbol, ts, open, high, low, close, volume.

    The tickers come from the schema, so a newly added index needs no change.
    Stacking is a row-local ``inline`` of one struct per ticker: no shuffle.
    """
    by_ticker: dict[str, dict[str, str]] = {}
    for c in wide.columns:
        m = _FIELD_COLUMN.match(c)
        if m:
            by_ticker.setdefault(m.group(2).upper(), {})[m.group(1)] = c

    def cell(ticker: str, field: str, kind: str):
        name = by_ticker[ticker].get(field)
        return (F.col(name) if name else F.lit(None)).cast(kind).alias(field.lower())

    entries = [F.struct(F.lit(t).alias("symbol"), cell(t, "Open", "double"), cell(t, "High", "double"),
                        cell(t, "Low", "double"), cell(t, "Close", "double"),
                        cell(t, "Volume", "bigint"))
               for t in wide_tickers(wide.columns)]
    long = wide.select(day_start(date_col).alias("ts"), F.inline(F.array(*entries)))
    return (long.filter(F.col("close").isNotNull())
            .select("symbol", "ts", "open", "high", "low", "close", "volume"))
