"""Vendor bar normalisation, cleaning rules and the period scan."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tickwise.plans import daily
from tickwise.sources import bars as clean


def test_normalize_bars_prefers_datetime(spark):
    raw = spark.createDataFrame(
        [(" aaa1", date(2024, 1, 2), datetime(2024, 1, 2, 14, 35), 1.0, 2.0, 0.5, 1.5, 10, "x")],
        "symbol string, Date date, Datetime timestamp, Open double, High double, Low double, "
        "Close double, Volume bigint, note string")
    row = clean.normalize_bars(raw).first()
    assert row["symbol"] == "AAA1" and row["ts"] == datetime(2024, 1, 2, 14, 35)
    assert row["note"] == "x" and row["close"] == 1.5
    daily_only = clean.normalize_bars(raw.drop("Datetime")).first()
    assert daily_only["ts"] == datetime(2024, 1, 2)


def test_cleaning_rules(spark):
    schema = ("symbol string, Date date, Open double, High double, Low double, Close double, "
              "Volume bigint, Dividends double, Stock_Splits double, received_at timestamp")
    rows = [
        ("abc1 ", date(2024, 1, 2), 10.0, 11.0, 9.0, 10.5, 100, 0.0, 0.0, datetime(2024, 1, 2, 22)),
        ("ABC1", date(2024, 1, 2), 10.0, 11.0, 9.0, 10.7, 100, 0.0, 0.0, datetime(2024, 1, 3, 22)),
        ("ABC1", date(2024, 1, 3), 10.0, 9.0, 9.5, 10.0, 100, 0.0, 0.0, datetime(2024, 1, 3, 22)),
        ("ABC1", date(2024, 1, 4), None, None, None, None, None, 0.0, 0.0, datetime(2024, 1, 4, 22)),
        ("", date(2024, 1, 4), 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, datetime(2024, 1, 4, 22)),
    ]
    raw = spark.createDataFrame(rows, schema)
    good = clean.clean_daily(raw).collect()
    assert len(good) == 1 and good[0]["close"] == 10.7 and good[0]["symbol"] == "ABC1"
    reasons = sorted(r["reason"] for r in clean.daily_quarantine(raw).collect())
    assert reasons == ["empty symbol", "high below open or close", "missing price"]


def test_scan_with_as_of_pushes_date_filter(spark, sf001):
    df = daily.scan_daily_bars(spark, sf001, symbols=["bvm5 "], period="1mo", as_of="2024-06-30")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "Date" in plan
    got = df.agg(F.min("ts"), F.max("ts"), F.countDistinct("symbol")).first()
    assert got[0] >= datetime(2024, 5, 30) and got[1] <= datetime(2024, 6, 30) and got[2] == 1


def test_scan_without_as_of_matches_period_job(spark, sf001):
    from .helpers import assert_frames_match
    got = daily.scan_daily_bars(spark, sf001, period="6mo").toPandas()
    want = (daily.scan_bars_period(spark, sf001).filter(F.col("period") == "6mo").drop("period").toPandas())
    assert_frames_match(got, want)
