"""The calendar dimension of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.calendar import calendar_columns
from candleflow.session import use_utc
from candleflow.sources.tables import read_table


def calendar_range(spark: SparkSession, start: int, end: int) -> DataFrame:
    """One row per minute in [start, end) (epoch seconds), ``date_dim_id`` from 1 in time order."""
    first = -(-start // 60) * 60
    n = max(0, (end - first + 59) // 60)
    minutes = spark.range(0, n).select(
        (F.col("id") + 1).alias("date_dim_id"), (F.lit(first) + F.col("id") * 60).alias("_m")
    )
    return minutes.select("date_dim_id", *calendar_columns(F.col("_m")))


def dim_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows for every minute holding a warehouse fact.

    ``date_dim_id`` is the minute's position in the full minute grid from
    1970-01-01, so ids agree across runs however the facts grow.
    """
    use_utc(spark)
    facts = read_table(spark, tables_dir, "fact_candles")
    minutes = facts.select((F.col("timestamp") - F.pmod("timestamp", F.lit(60))).alias("_m")).distinct()
    return minutes.select(
        (F.col("_m") / 60 + 1).cast("bigint").alias("date_dim_id"), *calendar_columns(F.col("_m"))
    )


def calendar_dimension(spark: SparkSession, tables_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Every minute in [start, end) with its calendar columns; by default all days from the first fact's to the last one's."""
    use_utc(spark)
    if start is None or end is None:
        first, last = read_table(spark, tables_dir, "fact_candles").agg(F.min("timestamp"), F.max("timestamp")).first()
        start = first // 86400 * 86400 if start is None and first is not None else start or 0
        end = (last // 86400 + 1) * 86400 if end is None and last is not None else end or 0
    return calendar_range(spark, start, end)
