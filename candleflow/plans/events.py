"""Stand-in candles from the shared ``events`` table read as trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.functions.parsing import dash_symbol
from candleflow.operators import resample
from candleflow.operators.warehouse import key_rows
from candleflow.session import use_utc
from candleflow.sources.tables import read_table


def tick_candles(events: DataFrame) -> DataFrame:
    """One-minute candles per event type: first, max, min and last value, and row count.

    ``ts`` carries no zone and is read as UTC. Open and close are picked by
    (ts, event_id, value), so equal times break ties the same way every run.
    """
    rows = events.where(
        F.col("ts").isNotNull() & F.col("event_type").isNotNull()
        & F.col("value").isNotNull() & ~F.isnan("value")
    ).select(
        F.concat(F.lit("DEMO:"), F.upper("event_type")).alias("symbol"),
        F.unix_seconds(F.date_trunc("minute", F.col("ts").cast("timestamp"))).alias("t"),
        "ts", "event_id", "value",
    )
    order = F.struct("ts", "event_id", "value")
    return rows.groupBy("symbol", "t").agg(
        F.min(order)["value"].alias("o"),
        F.max("value").alias("h"),
        F.min("value").alias("l"),
        F.max(order)["value"].alias("c"),
        F.count(F.lit(1)).cast("double").alias("v"),
    )


def event_tick_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in one-minute candles from the shared events table, one series per event type."""
    use_utc(spark)
    return tick_candles(read_table(spark, tables_dir, "events"))


def event_entry_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event candles through resampling and keying into one- and five-minute facts.

    The dimensions start empty: symbols are numbered from 1 in ascending text
    order, and resolutions ``1min`` and ``5min`` are 1 and 2.
    """
    candles = event_tick_candles(spark, tables_dir).select(
        dash_symbol(F.col("symbol")).alias("symbol"),
        F.col("t").alias("timestamp"),
        F.col("o").alias("open"), F.col("h").alias("high"),
        F.col("l").alias("low"), F.col("c").alias("close"), F.col("v").alias("volume"),
    )
    rows = resample.staged_rows(candles)
    symbols = candles.select("symbol")
    members = symbols.withColumn("resolution", F.lit("1min")).unionByName(
        symbols.withColumn("resolution", F.lit("5min"))
    )
    empty_sym = spark.createDataFrame([], "id bigint, symbol string")
    # The resolution dimension starts empty too; listing 1min before 5min in
    # text order numbers them 1 and 2.
    empty_res = spark.createDataFrame([], "id bigint, resolution string")
    keyed = key_rows(rows, empty_sym, empty_res, members)
    return keyed.select(
        "symbol_id", "resolution_id", "timestamp", "open", "high", "low", "close", "volume"
    )
