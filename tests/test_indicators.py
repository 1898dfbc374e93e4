"""Indicator and feature values on a closed-form series, warm-up rows, gates and laws."""

import math

import pytest
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators import indicators as ind
from tickwise.operators import signals

from .helpers import BAR_SCHEMA, golden_bars, isclose

# Values at row 119 of the closed-form series, with the first non-NULL row.
GOLDEN = {
    "sma_20": (19, 124.5125), "bb_middle": (19, 124.5125), "sma_50": (49, 123.9675),
    "ema_20": (19, 126.979538), "macd_hist": (33, 1.325946), "macd_signal": (33, 2.252011),
    "rsi": (13, 81.223283), "stoch_k": (13, 95.652174), "williams_r": (13, -4.347826),
    "atr": (0, 2.291137), "bb_upper": (19, 137.492509), "bb_lower": (19, 111.532491),
    "obv": (0, 76200.0), "mfi": (13, 56.584086), "vwap": (13, 127.592035), "adx": (0, 28.843733),
    "cci": (19, 133.490612), "roc": (12, 12.642487), "returns": (1, 0.021617),
    "volume_price_trend": (1, 21.616541), "rsi_norm": (32, 1.406483),
    "macd_hist_norm": (52, 0.846747), "atr_norm": (19, 1.314096), "mfi_norm": (32, -0.088741),
    "williams_r_norm": (32, 0.622429), "stoch_k_norm": (32, 0.622429),
    "sma_ratio": (49, 1.004396), "volatility_5": (5, 0.011464), "volatility_20": (20, 0.010781),
}


@pytest.fixture(scope="module")
def golden(spark):
    bars = spark.createDataFrame(golden_bars(), BAR_SCHEMA)
    df = feat.add_features(ind.technical_indicators(bars, keep_position=True))
    return df.orderBy("ts").toPandas()


@pytest.mark.parametrize("column", sorted(GOLDEN))
def test_golden_values(golden, column):
    first, value = GOLDEN[column]
    series = golden[column]
    assert isclose(series.iloc[119], value, 1e-6)
    non_null = series.notna().to_numpy().nonzero()[0]
    assert non_null[0] == first


def test_zero_before_seed(golden):
    assert (golden["atr"].iloc[:13] == 0).all()
    assert (golden["adx"].iloc[:27] == 0).all()


def test_feature_matrix_rows(spark, golden):
    bars = spark.createDataFrame(golden_bars(), BAR_SCHEMA)
    f = feat.add_features(ind.technical_indicators(bars, keep_position=True))
    assert feat.feature_matrix(f).count() == 68


@pytest.mark.parametrize("n, rows", [(71, 0), (72, 20)])
def test_matrix_gate(spark, n, rows):
    bars = spark.createDataFrame(golden_bars(n), BAR_SCHEMA)
    f = feat.add_features(ind.technical_indicators(bars, keep_position=True))
    assert feat.feature_matrix(f).count() == rows


@pytest.mark.parametrize("n", [19, 20, 49, 50])
def test_history_gates(spark, n):
    bars = spark.createDataFrame(golden_bars(n), BAR_SCHEMA)
    last = ind.technical_indicators(bars).orderBy(F.desc("ts")).first()
    assert (last["rsi"] is None) == (n < 20)
    assert (last["adx"] is None) == (n < 50)
    assert (last["cci"] is None) == (n < 50)


def test_laws_and_symbol_independence(spark, sf001):
    from tickwise.plans import daily
    df = daily.technical_indicators(spark, sf001).toPandas()
    assert ((df.rsi.dropna() >= 0) & (df.rsi.dropna() <= 100)).all()
    assert ((df.stoch_k.dropna() >= 0) & (df.stoch_k.dropna() <= 100 + 1e-9)).all()
    both = df.dropna(subset=["stoch_k", "williams_r"])
    assert ((both.williams_r - (both.stoch_k - 100)).abs() < 1e-9).all()
    bands = df.dropna(subset=["bb_upper"])
    assert ((bands.bb_lower <= bands.bb_middle + 1e-9) & (bands.bb_middle <= bands.bb_upper + 1e-9)).all()
    one = df.symbol.iloc[0]
    alone = daily.technical_indicators(spark, sf001).filter(F.col("symbol") == one).toPandas()
    bars = daily.daily_bar_frame(spark, sf001).filter(F.col("symbol") == one)
    solo = ind.technical_indicators(bars).select("symbol", "ts", "rsi", "adx").toPandas()
    merged = alone.merge(solo, on=["symbol", "ts"], suffixes=("", "_solo"))
    assert ((merged.rsi - merged.rsi_solo).abs().fillna(0) < 1e-12).all()


def test_constant_price(spark):
    rows = [("FLAT", r[1], 100.0, 100.0, 100.0, 100.0, 1000) for r in golden_bars(60)]
    df = ind.technical_indicators(spark.createDataFrame(rows, BAR_SCHEMA)).orderBy("ts").toPandas()
    assert (df.rsi.dropna() == 100).all()
    assert df.stoch_k.isna().all() and df.cci.isna().all()


@pytest.mark.parametrize("rsi, expected", [(80.0, "Sell"), (70.0, None), (30.0, None), (20.0, "Buy"),
                                           (85.0, "Strong Sell"), (10.0, "Strong Buy")])
def test_rsi_thresholds(spark, rsi, expected):
    df = spark.createDataFrame([(rsi,)], "rsi double")
    got = df.select(signals.rsi_signal().alias("s")).first()["s"]
    assert (got["type"] if got else None) == expected


def test_latest_signal_on_golden(spark):
    bars = spark.createDataFrame(golden_bars(), BAR_SCHEMA)
    rows = signals.latest_signals(ind.technical_indicators(bars, keep_position=True)).orderBy("ordinal").collect()
    assert [r["type"] for r in rows] == ["Strong Sell", "Buy"]
    assert rows[1]["indicator"] == "Golden Cross"
    assert not math.isnan(rows[0]["value"])


def test_label_lead(spark):
    bars = spark.createDataFrame(golden_bars(), BAR_SCHEMA)
    f = feat.add_features(ind.technical_indicators(bars, keep_position=True))
    same = feat.feature_matrix(f).orderBy("ts").toPandas()
    ahead = feat.feature_matrix(f, label_lead=1).orderBy("ts").toPandas()
    assert len(ahead) == len(same) - 1
    assert (ahead.label.to_numpy() == same.label.to_numpy()[1:]).all()


def test_zero_volume_and_zero_low(spark):
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], 0 if i < 14 else r[6]) for i, r in enumerate(golden_bars(30))]
    df = ind.technical_indicators(spark.createDataFrame(rows, BAR_SCHEMA), gates=False).orderBy("ts").toPandas()
    assert df.vwap.iloc[13] is None or df.vwap.isna().iloc[13]
    assert not df.vwap.isna().iloc[27]
    zero_low = spark.createDataFrame([("Z", golden_bars(1)[0][1], 1.0, 2.0, 0.0, 1.5, 10)], BAR_SCHEMA)
    assert feat.add_bar_shape(zero_low).first()["high_low_ratio"] is None
