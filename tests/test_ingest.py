"""Upserts of the clean bars table: reruns, older and later revisions."""

import tempfile
from datetime import date, datetime

from pyspark.sql import functions as F

from tickwise.plans import ingest
from tickwise.sources import tables

from .helpers import assert_frames_match

SCHEMA = ("symbol string, Date date, Open double, High double, Low double, Close double, "
          "Volume bigint, Dividends double, Stock_Splits double, received_at timestamp")


def test_rerun_and_revisions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    raw = tables.daily_bars(spark, sf0001)
    table, quarantine = f"{out}/clean", f"{out}/quarantine"
    first = ingest.ingest_daily_bars(spark, raw, table, quarantine).toPandas()
    again = ingest.ingest_daily_bars(spark, raw, table, quarantine).toPandas()
    assert_frames_match(again, first)
    n_quarantined = spark.read.parquet(quarantine).count()

    one = first.sort_values(["symbol", "ts"]).iloc[-1]
    day = one.ts.date()
    older = spark.createDataFrame(
        [(one.symbol, day, 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0, datetime(1999, 1, 1))], SCHEMA)
    after_old = ingest.ingest_daily_bars(spark, raw.unionByName(older), table, quarantine).toPandas()
    assert_frames_match(after_old, first)

    later = spark.createDataFrame(
        [(one.symbol, day, 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0, datetime(2100, 1, 1))], SCHEMA)
    after_new = ingest.ingest_daily_bars(spark, later, table, quarantine)
    row = after_new.filter((F.col("symbol") == one.symbol) & (F.col("ts") == one.ts)).first()
    assert row["close"] == 1.5 and after_new.count() == len(first)
    assert spark.read.parquet(quarantine).count() == n_quarantined


def test_quarantine_holds_every_invalid_row(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    raw = tables.daily_bars(spark, sf0001)
    ingest.ingest_daily_bars(spark, raw, f"{out}/clean", f"{out}/quarantine")
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter(F.col("reason").isNull()).count() == 0
    bad_prices = raw.filter(F.col("Close").isNull() | (F.col("Close") <= 0) | (F.col("High") < F.col("Low")))
    assert q.count() >= bad_prices.dropDuplicates().count()


def test_symbol_spellings_merge(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    rows = [(" abc1", date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0, datetime(2024, 1, 2, 22)),
            ("ABC1 ", date(2024, 1, 2), 1.0, 2.0, 0.5, 1.6, 10, 0.0, 0.0, datetime(2024, 1, 3, 22))]
    got = ingest.ingest_daily_bars(spark, spark.createDataFrame(rows, SCHEMA), f"{out}/c", f"{out}/q").collect()
    assert len(got) == 1 and got[0]["symbol"] == "ABC1" and got[0]["close"] == 1.6
