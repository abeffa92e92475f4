"""The most frequent values of a column, found with small mergeable sketches instead of a shuffle of the values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 64


def frequent_items(rows: DataFrame, item: Column, k: int, tracked: int, by: str | None = None) -> DataFrame:
    """Up to `k` frequent values of `item`, per value of `by` if given, as columns `by` and `item`.

    Each task sums its rows into one sketch of at most `tracked` values, so what is shuffled
    depends on the number of tasks, not of rows. Every value with a share above about 4 / tracked
    of the rows is among them if `k` is large enough. NULL values are not counted.
    """
    # Without a key, tasks that have no rows would add sketches of no type, so there is always one.
    rows, keys = (rows, [by]) if by else (rows.withColumn("_all", F.lit(0)), ["_all"])
    parts = (
        rows.select(*keys, item.alias("_item"), F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_part"))
        .groupBy(*keys, "_part")
        .agg(F.expr(f"approx_top_k_accumulate(_item, {tracked})").alias("_sketch"))
    )
    best = parts.groupBy(*keys).agg(
        F.expr(f"approx_top_k_estimate(approx_top_k_combine(_sketch, {tracked}), {k})").alias("_top")
    )
    return best.select(*([by] if by else []), F.explode("_top.item").alias("item")).where("item IS NOT NULL")
