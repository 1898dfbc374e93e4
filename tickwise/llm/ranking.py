"""Row numbers over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_ROWS = 20_000
LEAST_CELLS = 256


def with_rank(df: DataFrame, by: list[str], spread: Column, order: list[Column | str], rows: int) -> DataFrame:
    """Add ``rank`` (from 0) and ``group_rows`` within ``by``, in ``order``.

    ``spread`` lies in [0, 1), never falls along ``order`` and is about evenly
    spread over a group.  It cuts every group into cells: a count per cell gives
    the rank at which a cell begins, and only the rows of a cell are sorted
    together.  ``by`` columns must not be null; ``rows`` is the number of rows.
    """
    cells = max(LEAST_CELLS, rows // CELL_ROWS)
    df = df.withColumn("_cell", F.least(F.floor(spread * cells), F.lit(cells - 1)).cast("int"))
    counts = df.groupBy(*by, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    along = Window.partitionBy(*by).orderBy("_cell")
    starts = counts.select(
        *by, "_cell",
        F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*by)).alias("group_rows"))
    within = Window.partitionBy(*by, "_cell").orderBy(*order)
    return (df.withColumn("_place", F.row_number().over(within) - 1).join(starts, [*by, "_cell"])
            .withColumn("rank", F.col("_start") + F.col("_place")).drop("_cell", "_start", "_place"))
