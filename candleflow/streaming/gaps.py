"""Gap alerts over arriving landing lines, with each symbol's last seen minute as state.

The state lives in a versioned table beside the stream checkpoint: batch N
reads version N-1 (one row per symbol), writes its alerts to partition
``batch=N`` and the new state to version N, both by partition overwrite. A
replayed batch therefore rewrites the same partitions, and a restart resumes
from the checkpoint without repeating alerts. Within a batch gaps come from
the day-chunked ``with_previous`` operator, so a busy symbol is never handled
by one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import cleaning
from candleflow.operators.gaps import detect_gaps
from candleflow.session import path_exists
from candleflow.sources.sinks import replace_partitions


def _state_path(work_dir: str) -> str:
    return os.path.join(work_dir, "last_seen")


def alerts_path(work_dir: str) -> str:
    return os.path.join(work_dir, "alerts")


def _read_state(spark: SparkSession, work_dir: str, batch_id: int) -> DataFrame:
    path = os.path.join(_state_path(work_dir), f"batch={batch_id - 1}")
    if batch_id == 0 or not path_exists(spark, path):
        return spark.createDataFrame([], "symbol string, last_seen bigint")
    return spark.read.parquet(path)


def gap_alert_batch(work_dir: str, step: int = 60, arrival: int = 1):
    """The ``foreachBatch`` function raising alerts, marked with ``arrival``, for one micro-batch of landing lines."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _read_state(spark, work_dir, batch_id)
        times = cleaning.good_lines(batch).select("symbol", "timestamp").distinct()
        fresh = (
            times.join(state, "symbol", "left")
            .where(F.col("last_seen").isNull() | (F.col("timestamp") > F.col("last_seen")))
            .select("symbol", "timestamp")
        )
        anchors = state.select("symbol", F.col("last_seen").alias("timestamp"))
        gaps = detect_gaps(fresh.unionByName(anchors).distinct(), step)
        replace_partitions(gaps.withColumns({"arrival": F.lit(arrival), "batch": F.lit(batch_id)}), alerts_path(work_dir), ["batch"])
        new_state = (
            fresh.groupBy("symbol").agg(F.max("timestamp").alias("last_seen"))
            .unionByName(state)
            .groupBy("symbol").agg(F.max("last_seen").alias("last_seen"))
        )
        replace_partitions(new_state.withColumn("batch", F.lit(batch_id)), _state_path(work_dir), ["batch"])

    return run


def read_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts so far; none at all if no series has a gap."""
    schema = "arrival int, symbol string, gap_from bigint, gap_to bigint, missing bigint"
    path = alerts_path(work_dir)
    return spark.read.schema(schema).parquet(path).drop("batch") if path_exists(spark, path) else spark.createDataFrame([], schema)
