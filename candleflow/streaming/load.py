"""Continuous warehouse load: each staged micro-batch refreshes the dimensions, then
appends its facts, then records the load.

Dimension members are taken from the whole staging table, so ids never depend
on how the stream was cut into batches. Every write of batch N goes to
partitions tagged with N (dimension additions, facts, load record) by
partition overwrite, so a batch replayed after a failure replaces its own
output and the stream checkpoint makes a restart load each staged row once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators import warehouse
from candleflow.session import path_exists
from candleflow.sources.sinks import replace_partitions

FACTS = (
    "staged_id bigint, symbol_id bigint, resolution_id bigint, open double, high double, low double, "
    "close double, volume double, timestamp bigint, year_month int"
)


def _paths(work_dir: str) -> dict[str, str]:
    return {k: os.path.join(work_dir, k) for k in ["new_symbols", "new_resolutions", "facts", "loads"]}


def _added(spark: SparkSession, path: str, key: str) -> DataFrame:
    schema = f"id bigint, {key} string, create_time timestamp, batch bigint"
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _members(spark: SparkSession, base: DataFrame, path: str, key: str, batch_id: int) -> DataFrame:
    added = _added(spark, path, key).where(F.col("batch") < batch_id).select("id", key)
    return base.select("id", key).unionByName(added)


def load_batch(staged_table: DataFrame, dim_symbols: DataFrame, dim_resolutions: DataFrame,
               work_dir: str, load_time=None):
    """The ``foreachBatch`` function loading one micro-batch of staged rows."""
    paths = _paths(work_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        created = F.current_timestamp() if load_time is None else F.lit(load_time).cast("timestamp")
        dims = {}
        for key, base, path in [
            ("symbol", dim_symbols, paths["new_symbols"]),
            ("resolution", dim_resolutions, paths["new_resolutions"]),
        ]:
            current = _members(spark, base, path, key, batch_id)
            fresh = warehouse.new_members(staged_table, current, key)
            replace_partitions(
                fresh.withColumns({"create_time": created, "batch": F.lit(batch_id)}), path, ["batch"]
            )
            dims[key] = warehouse.member_ids(
                current, _added(spark, path, key).where(F.col("batch") == batch_id), key
            )
        facts = warehouse.attach_keys(warehouse.pending(batch), dims["symbol"], dims["resolution"])
        facts = warehouse.with_year_month(facts).select(
            F.col("id").alias("staged_id"), "symbol_id", "resolution_id",
            *warehouse.FACT_VALUES, "timestamp", "year_month", F.lit(batch_id).alias("batch"),
        )
        replace_partitions(facts, paths["facts"], ["year_month", "batch"])
        loaded = warehouse.pending(batch).select(F.col("id").alias("staged_id"))
        replace_partitions(loaded.withColumn("batch", F.lit(batch_id)), paths["loads"], ["batch"])

    return run


def read_facts(spark: SparkSession, work_dir: str) -> DataFrame:
    """All facts loaded so far; none if nothing was pending."""
    path = _paths(work_dir)["facts"]
    if not path_exists(spark, path):
        return spark.createDataFrame([], FACTS)
    return spark.read.schema(FACTS).parquet(path).drop("batch")
