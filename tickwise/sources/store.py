"""Keyed parquet tables updated in place by dynamic partition overwrite.

An upsert reads only the partitions its batch touches, keeps the newest
version of every key, checkpoints the merged rows (so the plan no longer reads
the files it is about to replace) and overwrites just those partitions.  A first
load replaces nothing and is written straight away.
Re-running a batch, or a batch of older versions, leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.session import shared_dir


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple.

    ``max_by`` is a declarative aggregate, so Spark combines it map-side before
    the shuffle; a hot key costs one partial row per task, not all its rows.
    """
    values = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values if c not in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*[F.col(c) for c in values]), ranked).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None while that path does not exist.

    With a ``schema``, a table that no row was written to yet is an empty frame.
    Any other failure to read is raised, so that no caller takes it for a new table.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_partitions(existing: DataFrame, touched: DataFrame, partition_col: str) -> DataFrame:
    """The stored rows of the partitions named in ``touched``.

    Their values (a few days, months or buckets) become literals in the filter, so the
    scan lists and reads those folders only.
    """
    values = [r[0] for r in touched.select(partition_col).distinct().collect()]
    part = F.col(partition_col)
    chosen = part.isin([v for v in values if v is not None])
    return existing.where(chosen | part.isNull() if None in values else chosen)


def write_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions that ``rows`` are in.  Rows are rebalanced first: small
    partitions get one file, large ones several of the advised size."""
    (rows.hint("rebalance", F.col(partition_col)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def upsert(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
           order: Sequence[str], partition_col: str) -> None:
    """Merge ``batch`` into the table at ``path``; the largest ``order`` wins per key.

    All versions of a key must lie in one partition.
    """
    shared_dir(spark)
    existing = read_table(spark, path, batch.schema)
    if existing is None:
        merged = latest_by_key(batch, keys, order)
    else:
        old = stored_partitions(existing, batch, partition_col).select(*batch.columns)
        merged = latest_by_key(old.unionByName(batch), keys, order).checkpoint(eager=True)
    write_partitions(merged, path, partition_col)


def replace_groups(spark: SparkSession, rows: DataFrame, path: str, group_cols: Sequence[str],
                   touched: DataFrame, partition_col: str) -> None:
    """Replace every stored row of the touched groups by ``rows``.

    Groups not in ``touched`` keep their rows.  ``touched`` holds the group
    columns and the partition column of each replaced group.
    """
    shared_dir(spark)
    existing = read_table(spark, path, rows.schema)
    if existing is not None:
        kept = (stored_partitions(existing, touched, partition_col)
                .join(touched.select(*group_cols).distinct(), list(group_cols), "left_anti")
                .select(*rows.columns))
        rows = kept.unionByName(rows).checkpoint(eager=True)
    write_partitions(rows, path, partition_col)


def append_distinct(spark: SparkSession, rows: DataFrame, path: str, partition_col: str) -> None:
    """Add rows not already stored (whole-row identity), e.g. a quarantine log."""
    shared_dir(spark)
    existing = read_table(spark, path, rows.schema)
    if existing is None:
        merged = rows.dropDuplicates()
    else:
        old = stored_partitions(existing, rows, partition_col).select(*rows.columns)
        merged = old.unionByName(rows).dropDuplicates().checkpoint(eager=True)
    write_partitions(merged, path, partition_col)
