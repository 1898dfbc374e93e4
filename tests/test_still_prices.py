"""Indicators of series whose price does not move."""

from datetime import datetime, timedelta

from tests.helpers import BAR_SCHEMA, golden_bars
from tickwise.operators.indicators import technical_indicators


def indicators(spark, closes):
    """Rows of a series made up for the test, with a range of 1 around each moving close."""
    rows = [("FLT1", datetime(2020, 1, 1) + timedelta(hours=i), c, c + d, c - d, c, 100)
            for i, (c, d) in enumerate(closes)]
    return technical_indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("ts").collect()


def moving(n):
    return [(row[5], 0.5) for row in golden_bars(n)]


def test_flat_series_has_no_macd_and_no_cci(spark):
    rows = indicators(spark, [(10.1, 0.0)] * 90)
    assert {r.macd_hist for r in rows[33:]} == {0.0}
    assert all(r.cci is None for r in rows)
    assert {r.adx for r in rows[27:]} == {0.0}


def test_flat_start_still_gets_an_adx(spark):
    rows = indicators(spark, [(10.1, 0.0)] * 20 + moving(80))
    assert all(r.adx is not None for r in rows[27:]) and rows[-1].adx > 0


def test_long_halt_keeps_rsi_and_adx(spark):
    start = moving(300)
    rows = indicators(spark, start + [(start[-1][0], 0.0)] * 3000)
    assert abs(rows[-1].rsi - rows[299].rsi) < 1e-9 and rows[-1].rsi < 100
    assert rows[-1].adx is not None
