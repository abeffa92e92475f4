"""Staging read from the operational database over JDBC.

The read is split into ``num_partitions`` ranges of the staging key so that
executors pull disjoint slices in parallel; filters such as ``isloaded =
false`` are pushed into each slice's query by Spark's JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_staging(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_id: int,
    upper_id: int,
    num_partitions: int,
) -> DataFrame:
    """Staged candles from ``table`` at ``url``, partitioned on ``id``."""
    return spark.read.jdbc(
        url=url,
        table=table,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=properties,
    )


def staging_id_bounds(spark: SparkSession, url: str, table: str,
                      properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest staging id, to size the partitioned read."""
    bounds = spark.read.jdbc(
        url=url, table=f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b", properties=properties
    ).first()
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)
