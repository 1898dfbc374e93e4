"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

BY = ("symbol",)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a, b) -> Column:
    """Division that gives NULL on a zero divisor instead of failing under ANSI."""
    return F.try_divide(col(a), col(b))


def series_window(by: Sequence[str] = BY, order: str = "ts") -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*by).orderBy(order)


def trailing(by: Sequence[str], n: int, order: str = "ts") -> WindowSpec:
    """The current row and the n - 1 rows before it (rows, not time)."""
    return series_window(by, order).rowsBetween(-(n - 1), 0)


def whole_series(by: Sequence[str] = BY) -> WindowSpec:
    return Window.partitionBy(*by)


def uniform(*parts) -> Column:
    """Reproducible uniform number in (0, 1) from a text key.

    u = (v + 0.5) / 2^32 where v is the first 8 hex digits of md5(key) read as an
    unsigned integer.  Unlike ``rand(seed)`` it does not depend on partitioning.
    """
    key = F.concat_ws("|", *[p.cast("string") if isinstance(p, Column) else F.lit(str(p))
                             for p in parts])
    v = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (v + F.lit(0.5)) / F.lit(4294967296.0)


def gaussian(*parts) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(*parts, "a")
    u2 = uniform(*parts, "b")
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(6.283185307179586) * u2)


def day_start(date_col) -> Column:
    """A date as a timestamp at 00:00 UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(col(date_col)).cast("bigint") * 86400)


def months_before(ts, months) -> Column:
    """ts minus a number of calendar months: same day of month (or the month's
    last day) and the same time of day."""
    m = months if isinstance(months, Column) else F.lit(int(months))
    return col(ts) - F.make_interval(F.lit(0), m)


def bucket_start(ts, seconds: int | Column) -> Column:
    """Start of the fixed-width bucket holding ts, aligned to 00:00 UTC."""
    s = seconds if isinstance(seconds, Column) else F.lit(int(seconds))
    epoch = F.unix_micros(col(ts))
    width = s.cast("bigint") * 1_000_000
    return F.timestamp_micros(epoch - F.pmod(epoch, width))


def clean_symbol(c) -> Column:
    """Ticker as typed or delivered, trimmed of surrounding white space, upper case."""
    return F.upper(F.regexp_replace(col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def money(c) -> Column:
    """'$1.23' with two decimals, half away from zero, no thousands separators."""
    return F.concat(F.lit("$"), fixed2(c))


def signed_money(c) -> Column:
    """'$+1.23' / '$-0.40'."""
    return F.concat(F.lit("$"), sign_text(c), fixed2(F.abs(col(c))))


def signed_pct(c) -> Column:
    """'+1.23%' / '-0.40%'."""
    return F.concat(sign_text(c), fixed2(F.abs(col(c))), F.lit("%"))


def sign_text(c) -> Column:
    r = F.round(col(c), 2)
    return F.when(r < 0, F.lit("-")).otherwise(F.lit("+"))


def fixed2(c) -> Column:
    """Two-decimal text of a number rounded half away from zero."""
    r = F.round(col(c), 2)
    cents = F.round(F.abs(r) * 100).cast("bigint")
    body = F.concat((cents / 100).cast("bigint").cast("string"), F.lit("."),
                    F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0"))
    return F.when(r < 0, F.concat(F.lit("-"), body)).otherwise(body)
