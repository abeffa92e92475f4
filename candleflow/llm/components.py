"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node in `links` (a, b: long, not NULL).

    Each round passes labels along links and then follows labels' own labels, so that long chains need few rounds.
    Rounds end in checkpoints, which outlive a lost executor.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        other = labels.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = edges.join(other, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = (
            labels.join(nearest, "node").join(target, "component", "left")
            .select("node", F.least("component", "near", "next").alias("new"), "component").checkpoint()
        )
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new <> component").isEmpty():
            return labels
