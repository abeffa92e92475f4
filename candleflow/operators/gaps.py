"""Missing minutes in one-minute series: detection, filling and daily completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.timeparts import utc_day
from candleflow.operators.series import with_previous

# Missing grid times that one row of a long gap stands for before they are listed.
CHUNK_STEPS = 10_000
# Grid times that a chunk lists at once: short lists stay in the processor's cache. It divides CHUNK_STEPS.
BLOCK_STEPS = 100


def detect_gaps(times: DataFrame, step: int = 60, key: str = "symbol") -> DataFrame:
    """One row per pair of consecutive present times more than ``step`` apart.

    ``times`` holds distinct (key, timestamp). ``gap_from`` and ``gap_to`` are the
    first and last missing times and ``missing`` their count.
    """
    prev = with_previous(times.select(key, "timestamp"), [key], "timestamp")
    d = F.col("timestamp") - F.col("prev_timestamp")
    return prev.where(d > step).select(
        key,
        (F.col("prev_timestamp") + step).alias("gap_from"),
        (F.col("timestamp") - step).alias("gap_to"),
        F.floor((d - 1) / step).cast("bigint").alias("missing"),
    )


def fill_gaps(series: DataFrame, step: int = 60, key: str = "symbol") -> DataFrame:
    """Complete each series on the grid of its first time, t0 + k * step, up to its last time.

    ``series`` holds one candle per (key, timestamp). Present grid times keep
    their candle with ``is_filled`` false; missing grid times get open = high =
    low = close = the close of the latest earlier present row, volume 0 and
    ``is_filled`` true. A present time off the grid only carries its close.
    """
    values = ["open", "high", "low", "close", "volume"]
    # Rows without a key or time are on no grid. Left out here, they need no filter further on that would keep equal shuffles apart.
    series = series.where(F.col(key).isNotNull() & F.col("timestamp").isNotNull())
    first = series.groupBy(key).agg(F.min("timestamp").alias("_t0"))
    on_grid = F.pmod(F.col("timestamp") - F.col("_t0"), F.lit(step)) == 0
    present = series.join(first, key).where(on_grid).select(key, "timestamp", *values, F.lit(False).alias("is_filled"))
    prev = with_previous(series.select(key, "timestamp", "close"), [key], "timestamp", ["close"]).join(first, key)
    # First grid time after the previous present row.
    after = F.col("prev_timestamp") + step - F.pmod(F.col("prev_timestamp") - F.col("_t0"), F.lit(step))
    # A gap may last for decades, so it is cut into chunks before these become rows.
    chunk, block = [F.lit(n * step).cast("bigint") for n in (CHUNK_STEPS, BLOCK_STEPS)]
    # The chunks are few bytes and many rows: with a number of its own, the shuffle isn't merged into a few long tasks.
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = (
        prev.where(after < F.col("timestamp"))
        .select(
            key, F.explode(F.sequence(after, F.col("timestamp") - 1, chunk)).alias("_from"),
            (F.col("timestamp") - 1).alias("_to"), F.col("prev_close").alias("_c"),
        )
        .repartition(tasks, key, "_from")
        .select(key, F.explode(F.sequence(F.col("_from"), F.least(F.col("_to"), F.col("_from") + chunk - 1), block)).alias("_at"), "_to", "_c")
        .select(key, F.explode(F.sequence(F.col("_at"), F.least(F.col("_to"), F.col("_at") + block - 1), F.lit(step).cast("bigint"))).alias("timestamp"), "_c")
        .select(
            key, "timestamp",
            *[F.col("_c").alias(c) for c in ["open", "high", "low", "close"]],
            F.lit(0.0).alias("volume"),
            F.lit(True).alias("is_filled"),
        )
    )
    return present.unionByName(filled)


def daily_completeness(times: DataFrame, step: int = 60, key: str = "symbol") -> DataFrame:
    """Per key and UTC day: present, expected and missing minutes and the longest gap."""
    t = times.select(key, "timestamp").withColumn("day", utc_day(F.col("timestamp")))
    w = Window.partitionBy(key, "day").orderBy("timestamp")
    with_gap = t.withColumn(
        "_gap",
        F.floor((F.col("timestamp") - F.lag("timestamp").over(w) - 1) / step),
    )
    agg = with_gap.groupBy(key, "day").agg(
        F.count(F.lit(1)).alias("present"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    expected = (F.floor((F.col("_last") - F.col("_first")) / step) + 1).cast("bigint")
    return agg.select(
        key, "day", "present",
        expected.alias("expected"),
        F.greatest(expected - F.col("present"), F.lit(0)).cast("bigint").alias("missing"),
        "longest_gap",
    )
