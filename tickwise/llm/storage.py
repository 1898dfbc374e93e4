"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwise.session import output_dir, shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as a table whose size Spark knows when it plans joins."""
    place = output_dir(df.sparkSession, "corpus")
    df.write.parquet(place)
    return df.sparkSession.read.parquet(place)


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
