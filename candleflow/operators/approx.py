"""One-pass approximate statistics: quantile sketches and distinct-count sketches.

Both are mergeable sketches, so they aggregate partially on every executor
and combine small summaries after the shuffle; no group's values are ever
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.timeparts import utc_day, year_month

# Rank error of the quantile sketch is about 1 / ACCURACY of the group size.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def close_quantiles(one_minute: DataFrame) -> DataFrame:
    """Per symbol: exact row count and approximate 1st, 50th and 99th close percentiles."""
    q = F.percentile_approx("close", [0.01, 0.5, 0.99], ACCURACY)
    return one_minute.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select(
        "symbol", "rows",
        F.col("_q")[0].alias("q01"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q99"),
    )


def active_symbols(facts: DataFrame) -> DataFrame:
    """Per UTC month: exact fact count and approximate distinct symbols."""
    return (
        facts.withColumn("year_month", year_month(F.col("timestamp")))
        .groupBy("year_month")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.approx_count_distinct("symbol_id", DISTINCT_RSD).alias("symbols"),
        )
    )


def load_latency(staged: DataFrame) -> DataFrame:
    """Per UTC day of candle time: approximate median and 95th percentile staging delay."""
    rows = staged.where(
        (F.col("resolution") == "1min") & F.col("create_time").isNotNull()
    ).select(
        utc_day(F.col("timestamp")).alias("day"),
        (F.unix_seconds("create_time") - F.col("timestamp")).alias("_lat"),
    )
    q = F.percentile_approx("_lat", [0.5, 0.95], ACCURACY)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )
