"""Jobs of the load stage and checks across staging and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.timeparts import bucket_start
from candleflow.operators import analytics, approx, cleaning, lineage, payloads, quality, resample, warehouse
from candleflow.session import use_utc
from candleflow.sources.tables import read_table

FIRST_CANDLE = 1_388_534_400  # 2014-01-01 00:00:00 UTC
DEFAULT_NOW = 1_767_225_600  # 2026-01-01 00:00:00 UTC


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows one load appends: pending staged rows with their surrogate keys."""
    _, _, facts = warehouse.load_facts(
        _t(spark, tables_dir, "staged_candles"),
        _t(spark, tables_dir, "dim_symbols"),
        _t(spark, tables_dir, "dim_resolutions"),
    )
    return facts


def dim_symbols_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged symbols the symbol dimension lacks, with the ids they receive."""
    return warehouse.new_members(
        _t(spark, tables_dir, "staged_candles"), _t(spark, tables_dir, "dim_symbols"), "symbol"
    )


def dim_resolutions_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged resolutions the resolution dimension lacks, with the ids they receive."""
    return warehouse.new_members(
        _t(spark, tables_dir, "staged_candles"),
        _t(spark, tables_dir, "dim_resolutions"),
        "resolution",
    )


def mark_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging load flags after a load."""
    return warehouse.flags_after_load(_t(spark, tables_dir, "staged_candles"))


def candle_range_read(
    spark: SparkSession,
    tables_dir: str,
    symbol: str = "ZEPHEX-VOLTUSDT",
    resolution: str = "1min",
    start: int = FIRST_CANDLE,
    end: int = DEFAULT_NOW,
) -> DataFrame:
    """One symbol's candles of one resolution in [start, end)."""
    facts = _t(spark, tables_dir, "fact_candles")
    sym = (
        _t(spark, tables_dir, "dim_symbols").where(F.col("symbol") == symbol)
        .select(F.col("id").alias("symbol_id"))
    )
    res = (
        _t(spark, tables_dir, "dim_resolutions").where(F.col("resolution") == resolution)
        .select(F.col("id").alias("resolution_id"))
    )
    ranged = facts.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    return (
        ranged.join(sym, "symbol_id", "left_semi").join(res, "resolution_id", "left_semi")
        .select("id", "timestamp", "open", "high", "low", "close", "volume")
    )


def ohlc_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse candles with contradictory prices, negative volume or off-grid times."""
    return quality.ohlc_flags(_t(spark, tables_dir, "fact_candles"))


def key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with missing or dangling surrogate keys, or loaded more than once."""
    return quality.key_problems(
        _t(spark, tables_dir, "fact_candles"),
        _t(spark, tables_dir, "dim_symbols"),
        _t(spark, tables_dir, "dim_resolutions"),
    )


def enforce_constraints(
    spark: SparkSession, tables_dir: str, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Each staged row with the first staging rule it breaks (NULL when accepted)."""
    return quality.constraint_check(_t(spark, tables_dir, "staged_candles"), lower, upper).select(
        "id", "reject_reason"
    )


def staging_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows repeating an earlier staged candle."""
    return quality.replays(_t(spark, tables_dir, "staged_candles"))


TUPLE = ["symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume"]


def fact_staging_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles loaded on one side only, compared as multisets of staging and facts."""
    staged = _t(spark, tables_dir, "staged_candles").where(F.col("isloaded") == F.lit(True))
    facts = warehouse.resolve_fact_keys(
        _t(spark, tables_dir, "fact_candles"),
        _t(spark, tables_dir, "dim_symbols"),
        _t(spark, tables_dir, "dim_resolutions"),
        how="left",
    )
    both = staged.select(*TUPLE, F.lit(1).alias("_d")).unionByName(
        facts.select(*TUPLE, F.lit(-1).alias("_d"))
    )
    diff = both.groupBy(*TUPLE).agg(F.sum("_d").alias("_diff")).where(F.col("_diff") != 0)
    return diff.select(
        F.when(F.col("_diff") > 0, F.lit("staging")).otherwise(F.lit("fact")).alias("side"),
        *TUPLE,
        F.abs(F.col("_diff")).cast("bigint").alias("rows"),
    )


VALUES = ["open", "high", "low", "close", "volume"]


def _differs(a: str, b: str, rel: float = 1e-9):
    x, y = F.col(a), F.col(b)
    both_nan = F.isnan(x) & F.isnan(y)
    one_nan = F.isnan(x) != F.isnan(y)
    far = (F.abs(x - y) > F.lit(rel) * F.greatest(F.abs(x), F.abs(y))) | (F.abs(x - y) == F.lit(float("inf")))
    return F.when(both_nan | (x == y), F.lit(False)).when(one_nan, F.lit(True)).otherwise(F.coalesce(far, x.isNull() != y.isNull()))


def staged_five_minute_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged five-minute rows against what the staged one-minute rows say they should be."""
    staged = _t(spark, tables_dir, "staged_candles")
    key = ["symbol", "timestamp", *VALUES]
    one = staged.where(F.col("resolution") == "1min").select(*key).dropDuplicates(key)
    expected = resample.resample(one, 300).select(
        "symbol", "bucket", *[F.col(c).alias(f"e_{c}") for c in ["timestamp", *VALUES]]
    )
    five = (
        staged.where(F.col("resolution") == "5min").select(*key).dropDuplicates(key)
        .withColumn("bucket", bucket_start(F.col("timestamp"), 300))
        .groupBy("symbol", "bucket")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            *[F.first(c).alias(f"s_{c}") for c in ["timestamp", *VALUES]],
        )
    )
    joined = expected.join(five, ["symbol", "bucket"], "full")
    mismatch = F.col("e_timestamp") != F.col("s_timestamp")
    for c in VALUES:
        mismatch = mismatch | _differs(f"e_{c}", f"s_{c}")
    status = (
        F.when(F.col("staged_rows").isNull(), F.lit("missing"))
        .when(F.col("e_timestamp").isNull(), F.lit("extra"))
        .when(F.col("staged_rows") >= 2, F.lit("split"))
        .when(mismatch, F.lit("mismatch"))
    )
    return joined.select(
        "symbol", "bucket", status.alias("status"),
        F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint").alias("staged_rows"),
    ).where(F.col("status").isNotNull())


def approx_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate close percentiles per symbol over one-minute warehouse series."""
    series = warehouse.fact_series(
        _t(spark, tables_dir, "fact_candles"),
        _t(spark, tables_dir, "dim_symbols"),
        _t(spark, tables_dir, "dim_resolutions"),
    ).where(F.col("resolution") == "1min")
    return approx.close_quantiles(series)


def approx_active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols with facts per calendar month."""
    return approx.active_symbols(_t(spark, tables_dir, "fact_candles"))


def approx_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile staging delay per day."""
    return approx.load_latency(_t(spark, tables_dir, "staged_candles"))


def candle_lineage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per symbol and day at each stage from provider answer to warehouse, and how many each stage lost."""
    staged = _t(spark, tables_dir, "staged_candles").where(F.col("resolution") == "1min")
    facts = warehouse.fact_series(
        _t(spark, tables_dir, "fact_candles"), _t(spark, tables_dir, "dim_symbols"), _t(spark, tables_dir, "dim_resolutions"))
    return lineage.daily_lineage({
        "answered": payloads.landed_candles(_t(spark, tables_dir, "api_responses")),
        "landed": cleaning.good_lines(_t(spark, tables_dir, "landing_candles")),
        "staged": staged,
        "loaded": facts.where(F.col("resolution") == "1min"),
    })


def trading_hours_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly trading rhythm of each symbol: activity and price range by weekday and hour."""
    series = warehouse.fact_series(
        _t(spark, tables_dir, "fact_candles"), _t(spark, tables_dir, "dim_symbols"), _t(spark, tables_dir, "dim_resolutions"))
    return analytics.weekly_profile(series.where(F.col("resolution") == "1min"))
