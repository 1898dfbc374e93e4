"""Keyed tables: a batch reads only the partitions it touches, and an unreadable table is no new one."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tickwise.sources import store

SCHEMA = "symbol string, ts int, price double, version int, day string"


def _days(spark, first, last, version):
    return spark.createDataFrame([(s, d, float(d), version, f"d{d}") for s in "ABC" for d in range(first, last)], SCHEMA)


def test_upsert_reads_and_rewrites_touched_partitions_only(spark):
    path = f"{tempfile.mkdtemp(prefix='store-')}/bars"
    keys, order = ["symbol", "ts"], ["version"]
    store.upsert(spark, _days(spark, 0, 5, 1), path, keys, order, "day")
    files = {d: os.listdir(f"{path}/{d}") for d in os.listdir(path) if d.startswith("day=")}
    assert len(files) == 5 and all(sum(f.endswith(".parquet") for f in found) == 1 for found in files.values())

    batch = _days(spark, 4, 6, 2)
    old = store.stored_partitions(spark.read.parquet(path), batch, "day")
    assert old.count() == 3
    plan = old._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "d4" in plan.split("PartitionFilters: [")[1].split("]")[0]

    store.upsert(spark, batch, path, keys, order, "day")
    store.upsert(spark, _days(spark, 4, 5, 0), path, keys, order, "day")
    got = {(r.symbol, r.ts): r.version for r in spark.read.parquet(path).collect()}
    assert got == {(s, d): 1 if d < 4 else 2 for s in "ABC" for d in range(6)}
    assert {d: os.listdir(f"{path}/{d}") for d in files if d != "day=d4"} == {d: f for d, f in files.items() if d != "day=d4"}


def test_only_a_missing_path_is_a_new_table(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    assert store.read_table(spark, f"{folder}/none") is None
    with pytest.raises(AnalysisException):
        store.read_table(spark, folder)
    assert store.read_table(spark, folder, SCHEMA).count() == 0
