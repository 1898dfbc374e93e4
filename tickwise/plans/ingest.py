"""Ingest jobs: clean vendor bars and trades into keyed tables, build bars from
trades, normalise wide index bars and export enriched histories as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as feat
from tickwise.operators import indicators as ind
from tickwise.operators import resample, wide
from tickwise.session import output_dir, use_utc
from tickwise.sources import bars as clean
from tickwise.sources import store, tables

DAILY_CLEAN_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume", "dividends",
                       "stock_splits")
BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "volume")


def month_part(ts_col) -> F.Column:
    return F.date_format(ts_col, "yyyy-MM")


def ingest_daily_bars(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Quarantine invalid rows and upsert the latest valid revision of each
    (symbol, day) into the clean table at ``table``; return the stored table."""
    use_utc(spark)
    bad = clean.daily_quarantine(raw).withColumn(
        "part", month_part(F.coalesce(F.col("Date").cast("timestamp"), F.col("received_at"))))
    store.append_distinct(spark, bad, quarantine, "part")
    versions = clean.daily_versions(raw).withColumn("part", month_part("ts"))
    store.upsert(spark, versions, table, ["symbol", "ts"], clean.BAR_VERSION_ORDER, "part")
    return spark.read.parquet(table).select(*DAILY_CLEAN_COLUMNS)


def ingest_intraday_bars(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    use_utc(spark)
    bad = clean.intraday_quarantine(raw).withColumn(
        "part", month_part(F.coalesce(F.col("Datetime"), F.col("received_at"))))
    store.append_distinct(spark, bad, quarantine, "part")
    versions = clean.intraday_versions(raw).withColumn("part", month_part("ts"))
    store.upsert(spark, versions, table, ["symbol", "ts"], clean.BAR_VERSION_ORDER, "part")
    return spark.read.parquet(table).select(*BAR_COLUMNS)


def ingest_ticks(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Quarantine unusable trades and upsert one row per (symbol, seq) into a
    day-partitioned trades table; a correction replaces its trade."""
    use_utc(spark)
    bad = tables_day(clean.tick_quarantine(raw), "ts")
    store.append_distinct(spark, bad, quarantine, "day")
    versions = tables_day(clean.tick_versions(raw), "ts")
    store.upsert(spark, versions, table, ["symbol", "seq"], clean.TICK_VERSION_ORDER, "day")
    return spark.read.parquet(table).select("symbol", "ts", "seq", "price", "size", "venue")


def tables_day(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("day", F.date_format(ts_col, "yyyy-MM-dd"))


# ---- jobs of (spark, data folder) -----------------------------------------------------

def clean_daily_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest vendor daily bars into a clean, keyed bars table and a quarantine."""
    out = out or output_dir(spark, "daily-bars")
    return ingest_daily_bars(spark, tables.daily_bars(spark, root), f"{out}/clean", f"{out}/quarantine")


def clean_intraday_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest vendor 5-minute bars into a clean, keyed bars table and a quarantine."""
    out = out or output_dir(spark, "intraday-bars")
    return ingest_intraday_bars(spark, tables.intraday_bars(spark, root), f"{out}/clean",
                                f"{out}/quarantine")


def clean_ticks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the trade feed, drop repeats, apply corrections, store one row per trade."""
    out = out or output_dir(spark, "trades")
    return ingest_ticks(spark, tables.ticks(spark, root), f"{out}/trades", f"{out}/quarantine")


def clean_trades_df(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return clean.clean_trades(tables.ticks(spark, root))


def ticks_to_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """OHLCV bars at 5m, 15m, 30m, 1h and 1d from clean trades, written as a table."""
    out = out or output_dir(spark, "trade-bars")
    bars = resample.trade_bars_all_intervals(clean_trades_df(spark, root))
    bars.write.mode("overwrite").partitionBy("interval").parquet(f"{out}/bars")
    return spark.read.parquet(f"{out}/bars").select(
        "symbol", "interval", "ts", "open", "high", "low", "close", "volume", "trades")


def resample_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean 5-minute bars rolled up to 15m, 30m, 1h and 1d."""
    use_utc(spark)
    return resample.resample_bars(clean.clean_intraday(tables.intraday_bars(spark, root)))


def tick_bar_indicators(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly bars from the trade feed and the 18 indicators on them, both written."""
    out = out or output_dir(spark, "hourly")
    hourly = resample.trades_to_bars(clean_trades_df(spark, root), resample.INTERVAL_SECONDS["1h"])
    hourly.select(*BAR_COLUMNS, "trades").write.mode("overwrite").parquet(f"{out}/bars")
    bars = spark.read.parquet(f"{out}/bars").select(*BAR_COLUMNS)
    enriched = ind.technical_indicators(bars).select("symbol", "ts", "close", *ind.INDICATOR_COLUMNS)
    enriched.write.mode("overwrite").parquet(f"{out}/indicators")
    return spark.read.parquet(f"{out}/indicators")


def intraday_bar_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean 5-minute bars, hash-partitioned by symbol so that de-duplication
    and the series windows share one shuffle."""
    use_utc(spark)
    versions = clean.intraday_versions(tables.intraday_bars(spark, root))
    return clean.latest_bars(versions.repartition("symbol")).select(*BAR_COLUMNS)


def intraday_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The 18 indicators over each symbol's whole 5-minute history."""
    bars = intraday_bar_frame(spark, root)
    return ind.technical_indicators(bars).select("symbol", "ts", "close", *ind.INDICATOR_COLUMNS)


def intraday_latest_signals(spark: SparkSession, root: str) -> DataFrame:
    """Current signals of every intraday symbol from its last 5-minute bar."""
    from tickwise.operators import signals
    bars = intraday_bar_frame(spark, root)
    return signals.latest_signals(ind.technical_indicators(bars, keep_position=True))


def intraday_trend_screen(spark: SparkSession, root: str) -> DataFrame:
    """Trend and risk screen of every intraday symbol over its 5-minute bars:
    last close, moving-average trend, volatility regime and one-bar VaR, for
    symbols with at least 50 bars.  Same rules as the daily screen."""
    from tickwise.plans.daily import screen_frame, trend_screen
    return trend_screen(screen_frame(intraday_bar_frame(spark, root)))


def normalize_wide_bars(spark: SparkSession, root: str) -> DataFrame:
    """Wide index bars as long bars, one row per index and day."""
    use_utc(spark)
    return wide.normalize_wide_bars(tables.wide_bars(spark, root))


def index_trend_screen(spark: SparkSession, root: str) -> DataFrame:
    """Trend and risk screen of the market indices delivered in wide form."""
    from tickwise.plans.daily import screen_frame, trend_screen
    bars = normalize_wide_bars(spark, root).dropna(subset=["open", "high", "low", "close", "volume"])
    return trend_screen(screen_frame(bars))


def export_enriched(enriched: DataFrame, path: str) -> None:
    """Each symbol's whole enriched history as CSV with a header, one folder per
    symbol, rows in time order.  Repartitioning by symbol gives each symbol one
    task and one file; sorting within partitions keeps the time order."""
    (enriched.repartition("symbol").sortWithinPartitions("symbol", "ts")
     .write.mode("overwrite").partitionBy("symbol").option("header", True).csv(path))


def export_enriched_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write bars, the 18 indicators and the 29 features per symbol as CSV; read back."""
    from tickwise.plans.daily import daily_features
    out = out or output_dir(spark, "export")
    f = daily_features(spark, root)
    cols = list(BAR_COLUMNS[1:]) + list(ind.INDICATOR_COLUMNS) + list(feat.FEATURE_COLUMNS)
    export_enriched(f.select("symbol", *cols), f"{out}/csv")
    schema = ", ".join(
        ["ts timestamp"] + [f"{c} {'bigint' if c == 'volume' else 'double'}" for c in cols[1:]]
        + ["symbol string"])
    back = spark.read.schema(schema).option("header", True).csv(f"{out}/csv")
    return back.select("symbol", "ts", "open", "high", "low", "close", "volume", "sma_20", "rsi",
                       "macd_hist", "atr", "returns", "volatility_20")
