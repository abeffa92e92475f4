"""Jobs of the extract stage: catalog checks, fetch planning, answers and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.parsing import landing_file_name
from candleflow.operators import ledger, lineage, payloads, quality
from candleflow.session import use_utc
from candleflow.sources.tables import read_table

DEFAULT_NOW = 1_767_225_600  # 2026-01-01 00:00:00 UTC


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def catalog_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with stray white space, a malformed symbol, or listed twice."""
    return quality.catalog_problems(_t(spark, tables_dir, "symbol_catalog"))


def symbol_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-water mark and request counts of every ledger symbol."""
    return ledger.cursors(_t(spark, tables_dir, "fetch_ledger"))


def plan_fetch_ranges(spark: SparkSession, tables_dir: str, now: int = DEFAULT_NOW) -> DataFrame:
    """Next request range of every catalog symbol."""
    return ledger.next_ranges(
        _t(spark, tables_dir, "symbol_catalog"), _t(spark, tables_dir, "fetch_ledger"), now
    )


def ledger_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches inside each symbol's fetched span that no ledger range covers."""
    return ledger.coverage_holes(_t(spark, tables_dir, "fetch_ledger"))


def ledger_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds requested against seconds covered, per symbol."""
    return ledger.overlap_waste(_t(spark, tables_dir, "fetch_ledger"))


def ledger_file_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful fetches whose landing file is missing from the folder listing."""
    led = _t(spark, tables_dir, "fetch_ledger").where(F.col("result") == "ok")
    expected = led.groupBy("symbol", "at", "to").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "expected_file", landing_file_name(F.col("symbol"), F.col("at"), F.col("to"))
    )
    listed = _t(spark, tables_dir, "landing_files").select(F.col("file_name").alias("expected_file"))
    return expected.join(listed, "expected_file", "left_anti").select(
        "symbol", "at", F.col("to").alias("range_to"), "expected_file", "rows"
    )


def route_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows the extract appends for the recorded answers."""
    return payloads.ledger_rows(_t(spark, tables_dir, "api_responses"))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded answers that append no ledger row, with the reason."""
    return payloads.failures(_t(spark, tables_dir, "api_responses"))


def extract_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles one extract round lands from the recorded answers, with their file labels."""
    return payloads.landed_candles(_t(spark, tables_dir, "api_responses"))


def payload_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted answers with out-of-range, unsorted or missing candle values."""
    return payloads.anomalies(_t(spark, tables_dir, "api_responses"))


def fetch_outcome_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily answers by outcome and candles received, per symbol."""
    return payloads.daily_outcomes(_t(spark, tables_dir, "api_responses"))


def fetch_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of failed answers per symbol, and when each ended."""
    answers = payloads.with_outcome(_t(spark, tables_dir, "api_responses"))
    return lineage.outages(answers.withColumn("failed", ~F.col("_outcome").isin("ok", "no_data")))
