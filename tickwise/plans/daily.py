"""Jobs over clean daily bars: indicators, features, signals and risk per symbol.

Every job reads ``daily_bars`` with its declared schema, cleans it (latest
valid revision per symbol and day), and computes over each symbol's whole
history.  Series windows partition by symbol once; the last bar of a series is
found by its position, not by a second aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators import indicators as ind
from tickwise.functions.columns import whole_series
from tickwise.operators import return_sketches, risk, signals, views
from tickwise.session import output_dir, use_utc
from tickwise.sources import bars as clean
from tickwise.sources import tables

BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume")


def clean_daily_bars_df(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily bars of a data folder (not written)."""
    use_utc(spark)
    return clean.clean_daily(tables.daily_bars(spark, root))


def daily_bar_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily OHLCV bars, hash-partitioned by symbol.

    Partitioning the valid versions by symbol before keeping the latest one
    lets the de-duplication, every series window and the recurrence pass share
    one shuffle; only the OHLCV columns are read.
    """
    use_utc(spark)
    versions = clean.daily_versions(tables.daily_bars(spark, root)).drop("dividends", "stock_splits")
    return clean.latest_bars(versions.repartition("symbol")).select(*BAR_COLUMNS)


def scan_daily_bars(spark: SparkSession, root: str, symbols=None, period: str = "6mo",
                    as_of=None) -> DataFrame:
    """Clean daily bars of the given symbols over a look-back period.

    With ``as_of`` (a date) the window is [as_of - period, as_of] for every
    symbol and its bounds are literals on the stored ``Date`` column, so the
    parquet scan skips row groups outside it.  Without it each symbol's window
    ends at its own last bar.
    """
    use_utc(spark)
    raw = tables.daily_bars(spark, root)
    if as_of is not None:
        end = F.lit(as_of).cast("date")
        start = F.add_months(end, -views.PERIOD_MONTHS[period])
        raw = raw.filter((F.col("Date") >= start) & (F.col("Date") <= end))
    versions = clean.daily_versions(raw).drop("dividends", "stock_splits")
    if symbols is not None:
        versions = versions.filter(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    bars = clean.latest_bars(versions.repartition("symbol")).select(*BAR_COLUMNS)
    if as_of is None:
        bars = views.scan_periods(bars, [period]).drop("period")
    return bars


def daily_indicators(spark: SparkSession, root: str, gates: bool = True) -> DataFrame:
    """Clean daily bars with the 18 indicators, ``_i`` and ``_n``."""
    return ind.technical_indicators(daily_bar_frame(spark, root), gates=gates, keep_position=True)


def daily_features(spark: SparkSession, root: str) -> DataFrame:
    return feat.add_features(daily_indicators(spark, root))


def _per_bar(df: DataFrame, *cols: str) -> DataFrame:
    return df.select("symbol", "ts", *cols)


# ---- single indicators (no history gates) -------------------------------------------

def sma_20_50(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar simple moving averages of close."""
    bars = ind.with_position(daily_bar_frame(spark, root))
    return bars.select("symbol", "ts", ind.sma(20).alias("sma_20"), ind.sma(50).alias("sma_50"))


def ema_20(spark: SparkSession, root: str) -> DataFrame:
    """20-bar exponential moving average seeded at the first close, shown from row 19."""
    return _per_bar(daily_indicators(spark, root, gates=False), "ema_20")


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD line (EMA 12 - EMA 26), its 9-bar signal line and the histogram."""
    return _per_bar(daily_indicators(spark, root, gates=False),
                    "macd_line", "macd_signal", "macd_hist")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """14-bar RSI with exponential smoothing of gains and losses."""
    return _per_bar(daily_indicators(spark, root, gates=False), "rsi")


def _rolling(spark: SparkSession, root: str) -> DataFrame:
    return ind.add_rolling_indicators(ind.with_position(daily_bar_frame(spark, root)))


def stoch_k(spark: SparkSession, root: str) -> DataFrame:
    """Unsmoothed 14-bar stochastic %K."""
    return _per_bar(_rolling(spark, root), "stoch_k")


def williams_r(spark: SparkSession, root: str) -> DataFrame:
    """14-bar Williams %R."""
    return _per_bar(_rolling(spark, root), "williams_r")


def atr_14(spark: SparkSession, root: str) -> DataFrame:
    """14-bar average true range with Wilder smoothing; 0 before row 13."""
    return _per_bar(daily_indicators(spark, root, gates=False), "atr")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-bar Bollinger bands at two population standard deviations."""
    return _per_bar(_rolling(spark, root), "bb_middle", "bb_upper", "bb_lower")


def on_balance_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running on-balance volume from each symbol's first bar."""
    return _per_bar(_rolling(spark, root), "obv")


def money_flow_index(spark: SparkSession, root: str) -> DataFrame:
    """14-bar money flow index."""
    return _per_bar(_rolling(spark, root), "mfi")


def rolling_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 14-bar volume-weighted average price, no session reset."""
    return _per_bar(_rolling(spark, root), "vwap")


def adx_14(spark: SparkSession, root: str) -> DataFrame:
    """14-bar average directional index with Wilder smoothing; 0 before row 27."""
    return _per_bar(daily_indicators(spark, root, gates=False), "adx")


def cci_20(spark: SparkSession, root: str) -> DataFrame:
    """20-bar commodity channel index."""
    return _per_bar(_rolling(spark, root), "cci")


def roc_12(spark: SparkSession, root: str) -> DataFrame:
    """12-bar rate of change of close, in percent."""
    return _per_bar(_rolling(spark, root), "roc")


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """All 18 dashboard indicators with the 20- and 50-bar history gates."""
    return _per_bar(daily_indicators(spark, root), "close", *ind.INDICATOR_COLUMNS)


# ---- features ---------------------------------------------------------------------------

def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple and log returns against the previous bar."""
    return _per_bar(feat.add_returns(daily_bar_frame(spark, root)), "returns", "log_returns")


def bar_shape(spark: SparkSession, root: str) -> DataFrame:
    """close - open and high / low of each bar."""
    return _per_bar(feat.add_bar_shape(daily_bar_frame(spark, root)), "price_change", "high_low_ratio")


def volume_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Relative close change times volume, per bar (not accumulated)."""
    return _per_bar(feat.add_returns(daily_bar_frame(spark, root)), "volume_price_trend")


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Close, volume and returns of 1, 2, 3, 5 and 10 bars earlier."""
    df = feat.add_lags(feat.add_returns(daily_bar_frame(spark, root)))
    cols = [f"{c}_lag_{k}" for c in ("close", "volume", "returns") for k in feat.LAGS]
    return _per_bar(df, *cols)


def indicator_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 20-bar z-scores of RSI, MACD histogram, ATR, MFI, %R and %K."""
    df = feat.add_zscores(daily_indicators(spark, root))
    return _per_bar(df, *[f"{c}_norm" for c in feat.ZSCORE_INPUTS])


def sma_ratio(spark: SparkSession, root: str) -> DataFrame:
    """sma_20 / sma_50."""
    bars = ind.with_position(daily_bar_frame(spark, root))
    df = bars.select("symbol", "ts", ind.sma(20).alias("sma_20"), ind.sma(50).alias("sma_50"))
    return _per_bar(feat.add_sma_ratio(df), "sma_ratio")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """5- and 20-bar sample deviation of simple returns."""
    df = feat.add_volatility(feat.add_returns(daily_bar_frame(spark, root)))
    return _per_bar(df, "volatility_5", "volatility_20")


def feature_matrix(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 29-feature training matrix labelled with the same bar's close, written as a table."""
    place = f"{out or output_dir(spark, 'feature-matrix')}/matrix"
    feat.feature_matrix(daily_features(spark, root)).write.parquet(place)
    return spark.read.parquet(place)


def history_gates(spark: SparkSession, root: str) -> DataFrame:
    """What each symbol's history is long enough for."""
    usable = (F.col("_n") >= 30) & feat.is_complete()
    return views.history_gates(daily_features(spark, root).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count_if(usable).alias("n_complete")))


# ---- signals ------------------------------------------------------------------------------

def rsi_signals(spark: SparkSession, root: str) -> DataFrame:
    """RSI overbought / oversold signals on every bar where one fires."""
    return signals.signal_rows(daily_indicators(spark, root), signals.rsi_signal())


def macd_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Bars where the MACD histogram crosses its signal line."""
    return signals.signal_rows(daily_indicators(spark, root), signals.macd_signal())


def ma_trend_signals(spark: SparkSession, root: str) -> DataFrame:
    """Golden Cross / Death Cross trend state on every bar."""
    return signals.signal_rows(daily_indicators(spark, root), signals.ma_trend_signal())


def latest_trading_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last-bar signals, or one Neutral row."""
    return signals.latest_signals(daily_indicators(spark, root))


# ---- quote and risk -----------------------------------------------------------------------

def latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Last close, change, volume, day range and ATR per symbol."""
    last = risk.last_bar(risk.add_change(daily_indicators(spark, root)))
    return last.select("symbol", F.col("ts").alias("last_ts"), F.col("close").alias("last_close"),
                       "change", "change_pct", "volume",
                       (F.col("high") - F.col("low")).alias("day_range"), "atr")


def volatility_regime(spark: SparkSession, root: str) -> DataFrame:
    """Current 20-bar volatility in percent and its regime, symbols of 30+ bars."""
    bars = ind.with_position(daily_bar_frame(spark, root))
    last = risk.last_bar(feat.add_volatility(feat.add_returns(bars))).filter(F.col("_n") >= 30)
    vol = 100 * F.col("volatility_20")
    return last.select("symbol", vol.alias("volatility"), risk.regime(vol).alias("regime"))


def _var(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    bars = ind.with_position(daily_bar_frame(spark, root))
    returns = feat.add_returns(bars).filter(F.col("_n") >= 30)
    return risk.value_at_risk(returns, exact=exact)


def value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Historical one-bar 95% VaR: 5th percentile of simple returns, in percent."""
    return _var(spark, root, exact=True)


def value_at_risk_approx(spark: SparkSession, root: str) -> DataFrame:
    """95% VaR from a mergeable quantile sketch, for screening at scale."""
    return _var(spark, root, exact=False)


def value_at_risk_periods(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """95% VaR of every symbol over each look-back period, from monthly sketches of its returns
    that are stored under ``out`` and can be merged again for any other period."""
    path = f"{out or output_dir(spark, 'return-sketches')}/sketches"
    returns = feat.add_returns(daily_bar_frame(spark, root)).select("symbol", "ts", "returns")
    return_sketches.store_sketches(spark, returns, path)
    return return_sketches.period_value_at_risk(spark.read.parquet(path), returns)


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Closing prices of each symbol in 50 equal-width bins."""
    return risk.price_histogram(daily_bar_frame(spark, root))


def indicator_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of close, volume, RSI, MACD histogram and ATR per symbol."""
    df = daily_indicators(spark, root).filter(F.col("_n") >= 20)
    return risk.correlation_matrix(df)


def trend_screen(enriched: DataFrame, min_bars: int = 50) -> DataFrame:
    """Last close, change, moving-average trend, volatility regime and VaR per series.

    ``enriched`` holds bars with sma_20, sma_50, returns, volatility_20, ``_i``, ``_n``.
    The VaR is a percentile over each series' window, so the whole screen is
    one pass over one partitioning.
    """
    enriched = enriched.withColumn(
        "var_95", 100 * F.percentile("returns", F.lit(0.05)).over(whole_series(("symbol",))))
    last = risk.last_bar(risk.add_change(enriched)).filter(F.col("_n") >= min_bars)
    c, s20, s50 = F.col("close"), F.col("sma_20"), F.col("sma_50")
    trend = (F.when((c > s20) & (s20 > s50), "Golden Cross")
             .when((c < s20) & (s20 < s50), "Death Cross").otherwise("None"))
    vol = 100 * F.col("volatility_20")
    return last.select("symbol", F.col("ts").alias("last_ts"), F.col("close").alias("last_close"),
                       "change_pct", "sma_20", "sma_50", trend.alias("trend"),
                       vol.alias("volatility"), risk.regime(vol).alias("regime"), "var_95")


def screen_frame(bars: DataFrame) -> DataFrame:
    b = ind.with_position(bars)
    b = b.withColumns({"sma_20": ind.sma(20), "sma_50": ind.sma(50)})
    return feat.add_volatility(feat.add_returns(b))


def trend_risk_screen(spark: SparkSession, root: str) -> DataFrame:
    """Which symbols are trending now, and how risky they are (50+ bars)."""
    return trend_screen(screen_frame(daily_bar_frame(spark, root)))


# ---- views ------------------------------------------------------------------------------

def scan_bars_period(spark: SparkSession, root: str) -> DataFrame:
    """Bars of every look-back period (1mo to 5y) ending at each symbol's last bar."""
    df = views.scan_periods(daily_bar_frame(spark, root))
    return df.select("period", *BAR_COLUMNS)


def display_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Enriched bars cut to every display range, after the indicators."""
    df = views.display_ranges(daily_indicators(spark, root).drop("_i", "_n"))
    return df.select("display_range", "symbol", "ts", "close", "sma_20", "rsi")


def bar_direction(spark: SparkSession, root: str) -> DataFrame:
    """Candle colour of each bar."""
    return _per_bar(views.bar_direction(daily_bar_frame(spark, root)), "direction")
