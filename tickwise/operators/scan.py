"""First-order linear recurrences as Spark window expressions.

``e_i = r * e_(i-1) + c_i`` (with e_(-1) = 0) covers every exponential
smoothing of the dashboard: an EMA seeded at the first value uses
c_0 = x_0 and c_i = a * x_i with r = 1 - a; Wilder smoothing seeded with a
mean at row s uses c_s = the mean, c_i = x_i / n after it and 0 before.

No window frame expresses the recurrence directly, and the closed form
``r^i * sum(c_j r^-j)`` overflows on long series.  So each series is cut into
blocks of B rows (Blelloch-style scan):

1. within a block, ``L_i = r^k * sum_{j<=i in block} c_j r^-k_j`` (k is the
   offset in the block; B keeps ``r^-k`` far from overflow);
2. at a block's last row the true value is ``E_b = sum_m R^m L_end(b-m)``
   with R = r^B; block ends are exactly B rows apart, so ``L_end(b-m)`` is a
   lag by m*B rows, and terms with R^m below 1e-18 are dropped (they are below
   double rounding);
3. every row adds the previous block's carry: ``e_i = L_i + r^(k+1) E_(b-1)``,
   with ``E_(b-1)`` the last block-end value before the row.

All steps are window aggregates over the series' one partitioning, computed in
the JVM and spilled like any other window; no series is gathered into memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import BY


def block_size(r: float) -> int:
    """Rows per block: at most 512, and r^-(B-1) stays below 1e100."""
    if r <= 0:
        return 512
    return max(2, min(512, int(100 * math.log(10) / -math.log(r)) + 1))


def carry_terms(r: float, b: int) -> int:
    """Blocks whose carry still reaches above 1e-18 of the current value."""
    big_r = r ** b
    if big_r <= 0:
        return 1
    return max(1, math.ceil(18 * math.log(10) / -math.log(big_r)) + 1)


def linear_recurrences(df: DataFrame, specs: dict[str, tuple[Column, float]], by: Sequence[str] = BY,
                       index: str = "_i", order: str = "ts") -> DataFrame:
    """Add one column per ``name: (c, r)`` with e_i = r e_(i-1) + c_i over each
    series in ``order``; ``index`` is the 0-based row number in that order.
    A NULL c counts as 0."""
    by = list(by)
    w = Window.partitionBy(*by).orderBy(order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    i = F.col(index)
    tmp: list[str] = []

    def t(name: str) -> str:
        tmp.append(name)
        return name

    local = {}
    for name, (c, r) in specs.items():
        b = block_size(r)
        k = F.pmod(i, F.lit(b))
        blk = Window.partitionBy(*by, (i / b).cast("bigint")).orderBy(order)
        scaled = F.coalesce(c, F.lit(0.0)) * F.pow(F.lit(r), -k.cast("double"))
        local[t(f"_{name}_L")] = F.pow(F.lit(r), k.cast("double")) * F.sum(scaled).over(
            blk.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumns(local)

    ends = {}
    for name, (c, r) in specs.items():
        b = block_size(r)
        big_r = r ** b
        lval = F.col(f"_{name}_L")
        total = lval
        for m in range(1, carry_terms(r, b)):
            total = total + F.lit(big_r ** m) * F.coalesce(F.lag(lval, m * b).over(w), F.lit(0.0))
        ends[t(f"_{name}_E")] = F.when(F.pmod(i, F.lit(b)) == b - 1, total)
    df = df.withColumns(ends)

    out = {}
    for name, (c, r) in specs.items():
        b = block_size(r)
        k = F.pmod(i, F.lit(b))
        prev = F.coalesce(F.last(f"_{name}_E", ignorenulls=True).over(before), F.lit(0.0))
        out[name] = F.col(f"_{name}_L") + F.pow(F.lit(r), (k + 1).cast("double")) * prev
    keep = [c for c in df.columns if c not in tmp and c not in out]
    return df.select(*keep, *[v.alias(k) for k, v in out.items()])
