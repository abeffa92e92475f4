"""Exact medians per group without gathering a group's values in one place.

A quantile sketch (mergeable, aggregated partially on every executor) gives
each group a narrow value band that must contain its middle values; only the
values inside the band are ranked, offset by the count of values below it.
The band holds about ``6 / accuracy`` of a group's values. A group whose
middle ranks fall outside its band (the sketch's guarantee makes this rare)
is ranked in full, so the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


ACCURACY = 10_000


def exact_median(df: DataFrame, key: str, value: str, out: str = "median",
                 accuracy: int = ACCURACY, margin: float | None = None) -> DataFrame:
    """Per ``key``: the median of non-NULL ``value`` (mean of the two middle values
    for an even count).

    ``margin`` is the band's half-width in quantile terms (default three times
    the sketch's rank error); a narrower band ranks fewer values but falls
    back to full ranking more often.
    """
    vals = df.select(key, value).where(F.col(value).isNotNull())
    margin = 3.0 / accuracy if margin is None else margin
    stats = vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select(
        key, "_n",
        F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
        F.floor((F.col("_n") + 1) / 2).alias("_k1"),
        (F.floor(F.col("_n") / 2) + 1).alias("_k2"),
    )
    tagged = vals.join(stats, key)
    below = tagged.where(F.col(value) < F.col("_lo")).groupBy(key).agg(F.count(F.lit(1)).alias("_below"))
    inside = tagged.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    order = Window.partitionBy(key).orderBy(value)
    ranked = (
        inside.join(below, key, "left")
        .withColumn("_rank", F.coalesce(F.col("_below"), F.lit(0)) + F.row_number().over(order))
    )
    found = (
        ranked.where((F.col("_rank") == F.col("_k1")) | (F.col("_rank") == F.col("_k2")))
        .groupBy(key)
        .agg(F.avg(value).alias(out), F.count(F.lit(1)).alias("_hits"), F.max("_k1").alias("_k1"),
             F.max("_k2").alias("_k2"))
        .where(F.col("_hits") == F.when(F.col("_k1") == F.col("_k2"), 1).otherwise(2))
        .select(key, out)
    )
    missed = stats.select(key).join(found.select(key), key, "left_anti")
    full = (
        vals.join(missed, key, "left_semi")
        .join(stats.select(key, "_k1", "_k2"), key)
        .withColumn("_rank", F.row_number().over(order))
        .where((F.col("_rank") == F.col("_k1")) | (F.col("_rank") == F.col("_k2")))
        .groupBy(key).agg(F.avg(value).alias(out))
    )
    return found.unionByName(full)
