"""Jobs over the landing lines: cleaning, quality reports and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.timeparts import bucket_start
from candleflow.operators import cleaning, gaps, lineage, resample, warehouse
from candleflow.session import new_work_dir, use_utc
from candleflow.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "landing_candles")


def clean_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed one-minute candles of all landing lines."""
    return cleaning.clean_candles(_lines(spark, tables_dir)).select(*cleaning.CANDLE_COLUMNS)


def rejected_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: each dropped landing line with its first failing check."""
    return cleaning.rejected_lines(_lines(spark, tables_dir))


def duplicate_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles delivered more than once, within a file or across re-fetches."""
    return cleaning.duplicate_candles(_lines(spark, tables_dir))


def revised_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose candle arrived with differing values."""
    return cleaning.revised_candles(_lines(spark, tables_dir))


def landing_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: line outcomes, good time extent and agreement with its name."""
    return cleaning.file_quality(_lines(spark, tables_dir))


def batch_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: distinct clean candles, first and last time, contributing files."""
    lines = _lines(spark, tables_dir)
    good = cleaning.good_lines(lines)
    candles = (
        good.select(*cleaning.CANDLE_KEY).dropDuplicates(cleaning.CANDLE_KEY)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("candles"),
            F.min("timestamp").alias("first_t"),
            F.max("timestamp").alias("last_t"),
        )
    )
    files = good.groupBy("symbol").agg(F.count_distinct("file_name").alias("files"))
    return candles.join(files, "symbol").select(
        "symbol", "candles", "first_t", "last_t", "files"
    )


def split_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute buckets fed by more than one landing file."""
    good = cleaning.good_lines(_lines(spark, tables_dir)).withColumn(
        "bucket", bucket_start(F.col("timestamp"), 300)
    )
    return (
        good.groupBy("symbol", "bucket")
        .agg(
            F.count_distinct("file_name").alias("files"),
            F.count_distinct(*cleaning.CANDLE_KEY[1:]).alias("candles"),
            F.min("timestamp").alias("first_t"),
            F.max("timestamp").alias("last_t"),
        )
        .where(F.col("files") >= 2)
    )


def resample_ohlcv(spark: SparkSession, tables_dir: str, width: int = 300) -> DataFrame:
    """Staging-convention buckets: earliest-minute timestamp and mean volume."""
    clean = cleaning.clean_candles(_lines(spark, tables_dir))
    return resample.resample(clean, width, label="earliest", volume="mean")


def resample_market_convention(
    spark: SparkSession, tables_dir: str, width: int = 300
) -> DataFrame:
    """Market-convention buckets: bucket-start timestamp and summed volume."""
    clean = cleaning.clean_candles(_lines(spark, tables_dir))
    return resample.resample(clean, width, label="bucket", volume="sum").drop("bucket")


def multi_resolution_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 and 15 minute, 1 and 4 hour and daily candles in one result."""
    return resample.multi_resolution(cleaning.clean_candles(_lines(spark, tables_dir)))


def one_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candle per symbol and minute, choosing one version of a revised minute."""
    return resample.one_version_per_minute(cleaning.clean_candles(_lines(spark, tables_dir)))


def transform_landing_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the transform stages: clean one-minute candles and five-minute rows."""
    return resample.staged_rows(cleaning.clean_candles(_lines(spark, tables_dir)))


def transformed_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed rows labelled ``<symbol>_<first>_<last>.csv`` per symbol."""
    rows = transform_landing_batch(spark, tables_dir)
    extent = (
        rows.where(F.col("resolution") == "1min")
        .groupBy("symbol")
        .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    )
    labelled = rows.join(extent, "symbol").withColumn(
        "label", F.format_string("%s_%d_%d.csv", F.col("symbol"), F.col("_first"), F.col("_last"))
    )
    return labelled.select(
        "label", "symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume"
    )


def end_to_end_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines straight to keyed one- and five-minute facts in one run."""
    lines = _lines(spark, tables_dir)
    rows = resample.staged_rows(cleaning.clean_candles(lines))
    # Every symbol with a good line has rows at both resolutions; listing the
    # symbols needs no deduplication of the candles themselves.
    symbols = cleaning.good_lines(lines).select("symbol")
    members = symbols.withColumn("resolution", F.lit("1min")).unionByName(
        symbols.withColumn("resolution", F.lit("5min"))
    )
    keyed = warehouse.key_rows(
        rows,
        read_table(spark, tables_dir, "dim_symbols"),
        read_table(spark, tables_dir, "dim_resolutions"),
        members,
    )
    return keyed.select(
        "symbol_id", "resolution_id", "timestamp", "open", "high", "low", "close", "volume",
        "year_month",
    )


__all__ = [
    "clean_landing_rows", "rejected_landing_lines", "duplicate_landing_lines",
    "revised_candles", "landing_file_quality", "batch_extent", "split_buckets",
    "resample_ohlcv", "resample_market_convention", "multi_resolution_candles",
    "one_minute_series", "transform_landing_batch", "transformed_csv_export",
    "end_to_end_facts", "detect_gaps", "fill_gaps", "gap_summary_daily", "gap_causes",
]


def _distinct_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = cleaning.clean_candles(_lines(spark, tables_dir))
    return clean.select("symbol", "timestamp").distinct()


def detect_gaps(spark: SparkSession, tables_dir: str, step: int = 60) -> DataFrame:
    """Missing minutes in each symbol's clean one-minute series."""
    return gaps.detect_gaps(_distinct_times(spark, tables_dir), step)


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's one-minute series completed with flat candles at the previous close."""
    series = resample.one_version_per_minute(cleaning.clean_candles(_lines(spark, tables_dir)))
    # Filling reads the series several times. Written to a work folder first, its lines are parsed once.
    folder = new_work_dir(spark, "series")
    series.drop("versions").write.parquet(folder)
    return gaps.fill_gaps(spark.read.parquet(folder)).select(
        "symbol", "timestamp", "open", "high", "low", "close", "volume", "is_filled"
    )


def gap_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and missing minutes and the longest gap per symbol and UTC day."""
    return gaps.daily_completeness(_distinct_times(spark, tables_dir))


def gap_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the one-minute series, their minutes split by whether they were requested and answered."""
    return lineage.gap_causes(detect_gaps(spark, tables_dir), read_table(spark, tables_dir, "fetch_ledger"))
