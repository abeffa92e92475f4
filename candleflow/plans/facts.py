"""Jobs over the warehouse facts: clean series, indicators, analytics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.timeparts import year_month
from candleflow.operators import analytics, indicators, warehouse
from candleflow.operators.correlation import return_correlation as correlate
from candleflow.session import use_utc
from candleflow.sources.tables import read_table

DEFAULT_NOW = 1_767_225_600  # 2026-01-01 00:00:00 UTC


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    use_utc(spark)
    return (
        read_table(spark, tables_dir, "fact_candles"),
        read_table(spark, tables_dir, "dim_symbols"),
        read_table(spark, tables_dir, "dim_resolutions"),
    )


def fact_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean candle per symbol, resolution and time from the warehouse facts."""
    return warehouse.fact_series(*_star(spark, tables_dir))


def _one_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_series(spark, tables_dir).where(F.col("resolution") == "1min")


def sma(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Simple moving average of close over the last ``n`` candles of each series."""
    return indicators.sma(fact_series(spark, tables_dir), n).select(
        "symbol", "resolution", "timestamp", "close", "sma"
    )


def ema(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Exponential moving average of close, seeded by each series' first close."""
    return indicators.ema(fact_series(spark, tables_dir), n).select(
        "symbol", "resolution", "timestamp", "close", "ema"
    )


def rsi(spark: SparkSession, tables_dir: str, n: int = 14) -> DataFrame:
    """Wilder's relative strength index of close per series."""
    return indicators.rsi(fact_series(spark, tables_dir), n).select(
        "symbol", "resolution", "timestamp", "close", "rsi"
    )


def candlestick_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows showing a doji, hammer, shooting star or engulfing pattern."""
    return indicators.candlestick_patterns(fact_series(spark, tables_dir))


def sma_crossover_signals(
    spark: SparkSession, tables_dir: str, short: int = 20, long: int = 50
) -> DataFrame:
    """Golden and death crosses of the short and long moving averages."""
    return indicators.sma_crossovers(fact_series(spark, tables_dir), short, long)


def daily_returns_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily close, day-on-day log return and realised one-minute volatility."""
    return analytics.daily_returns(_one_minute(spark, tables_dir))


def top_movers_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` symbols moving most between a UTC day's first open and last close."""
    return analytics.top_movers(_one_minute(spark, tables_dir), k)


def return_correlation(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Correlation of daily returns for every symbol pair with enough common days."""
    daily = daily_returns_volatility(spark, tables_dir)
    returns = daily.where(F.col("day_return").isNotNull()).select(
        "symbol", "day", F.col("day_return").alias("r")
    )
    return correlate(returns, min_days)


def vwap_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price and volume per symbol and UTC day."""
    return analytics.vwap(_one_minute(spark, tables_dir))


def price_spike_detection(spark: SparkSession, tables_dir: str, k: float = 10.0) -> DataFrame:
    """One-minute moves over ``k`` times the symbol's median absolute move."""
    return analytics.price_spikes(_one_minute(spark, tables_dir), k)


def history_report(spark: SparkSession, tables_dir: str, resolution: str = "1min") -> DataFrame:
    """Daily candle per symbol at one resolution, from facts with known keys."""
    facts, dim_s, dim_r = _star(spark, tables_dir)
    res_ids = dim_r.where(F.col("resolution") == resolution).select(F.col("id").alias("resolution_id"))
    sym = dim_s.select(F.col("id").alias("symbol_id"), "symbol")
    named = facts.join(res_ids, "resolution_id", "left_semi").join(sym, "symbol_id")
    return analytics.daily_history(named).select(
        "symbol", "day", "open", "high", "low", "close", "volume", "candles"
    )


def latest_candles(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Each series' newest candle and how far it lags ``now``."""
    return analytics.latest(fact_series(spark, tables_dir), now).select(
        "symbol", "resolution", "timestamp", "close", "volume", "candles", "lag_seconds"
    )


def month_partitioned_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact's UTC calendar month partition."""
    facts = read_table(spark, tables_dir, "fact_candles")
    return facts.select("id", year_month(F.col("timestamp")).alias("year_month"))
