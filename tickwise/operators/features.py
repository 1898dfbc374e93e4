"""Model features of bar series: returns, bar shape, lags, indicator z-scores,
moving-average ratio and rolling volatility, and the labelled feature matrix.

The label of a row is that same bar's close, which the features nearly
determine (``close_lag_1 * (1 + returns)``), so fitted models reproduce the
last known close rather than forecast the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import BY, div, series_window, trailing, whole_series

LAGS = (1, 2, 3, 5, 10)
ZSCORE_INPUTS = ("rsi", "macd_hist", "atr", "mfi", "williams_r", "stoch_k")
FEATURE_COLUMNS = (
    ["returns", "log_returns", "price_change", "high_low_ratio", "volume_price_trend"]
    + [f"{c}_lag_{k}" for k in LAGS for c in ("close", "volume", "returns")]
    + [f"{c}_norm" for c in ZSCORE_INPUTS]
    + ["sma_ratio", "volatility_5", "volatility_20"]
)


def add_returns(bars: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """returns = close / prev_close - 1 and log_returns = ln(close / prev_close);
    NULL on the first bar.  Also the per-bar volume price trend."""
    prev = F.lag("close").over(series_window(by))
    ratio = div("close", prev)
    return bars.withColumns({
        "returns": ratio - 1,
        "log_returns": F.ln(ratio),
        "volume_price_trend": div(F.col("close") - prev, prev) * F.col("volume"),
    })


def add_bar_shape(bars: DataFrame) -> DataFrame:
    return bars.withColumns({
        "price_change": F.col("close") - F.col("open"),
        "high_low_ratio": div("high", "low"),
    })


def add_lags(df: DataFrame, by: Sequence[str] = BY, lags: Sequence[int] = LAGS) -> DataFrame:
    """Close, volume and returns k rows earlier, as doubles.  Needs ``returns``."""
    w = series_window(by)
    cols = {}
    for c in ("close", "volume", "returns"):
        for k in lags:
            cols[f"{c}_lag_{k}"] = F.lag(F.col(c).cast("double"), k).over(w)
    return df.withColumns(cols)


def add_zscores(df: DataFrame, by: Sequence[str] = BY, n: int = 20,
                inputs: Sequence[str] = ZSCORE_INPUTS) -> DataFrame:
    """x_norm = (x - mean) / sample sd over the last n rows, current included;
    NULL unless all n rows hold x, and NULL when sd is 0."""
    w = trailing(by, n)
    return df.withColumns({
        f"{x}_norm": F.when((F.count(x).over(w) == n) & (F.max(x).over(w) > F.min(x).over(w)),
                            div(F.col(x) - F.avg(x).over(w), F.stddev_samp(x).over(w)))
        for x in inputs
    })


def add_volatility(df: DataFrame, by: Sequence[str] = BY, windows: Sequence[int] = (5, 20)) -> DataFrame:
    """Sample deviation of simple returns over n rows, not annualised; NULL
    while the window holds a NULL return."""
    return df.withColumns({
        f"volatility_{n}": F.when(F.count("returns").over(trailing(by, n)) == n,
                                  F.stddev_samp("returns").over(trailing(by, n)))
        for n in windows
    })


def add_sma_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("sma_ratio", div("sma_20", "sma_50"))


def add_features(indicators: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """All 29 feature columns on top of a ``technical_indicators`` frame."""
    df = add_bar_shape(add_returns(indicators, by))
    df = add_lags(df, by)
    df = add_zscores(df, by)
    df = add_volatility(df, by)
    return add_sma_ratio(df)


def is_complete() -> F.Column:
    """Whether a row has all features."""
    cond = F.lit(True)
    for c in FEATURE_COLUMNS:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def complete_rows(features: DataFrame) -> DataFrame:
    return features.filter(is_complete())


def feature_matrix(features: DataFrame, by: Sequence[str] = BY, min_bars: int = 30,
                   min_rows: int = 20, label_lead: int = 0) -> DataFrame:
    """Rows whose 29 features are all present, labelled with the bar's close,
    for series of at least ``min_bars`` bars and ``min_rows`` complete rows.

    ``label_lead=0`` (the default) labels a row with its own close;
    ``label_lead=k`` labels it with the close k bars later (rows without one
    drop), which turns the fit into a forecast of the next closes.
    Expects ``_n`` (bars per series) from ``with_position``.
    """
    if label_lead:
        features = features.withColumn(
            "close", F.lead("close", label_lead).over(series_window(by))).filter(F.col("close").isNotNull())
    rows = complete_rows(features.filter(F.col("_n") >= min_bars))
    counted = rows.withColumn("_rows", F.count(F.lit(1)).over(whole_series(by)))
    return (counted.filter(F.col("_rows") >= min_rows)
            .select(*by, "ts", F.col("close").alias("label"), *FEATURE_COLUMNS))
