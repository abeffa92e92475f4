"""Upkeep of staged candles as more files arrive: only new candles and the buckets they touch.

A five-minute row summarises all one-minute candles of its bucket. When a later run brings another candle of the
bucket, the row is built anew and carries in ``replaces`` the id of the row that it takes the place of. Rows are never
changed or removed, so readers of an earlier state are not disturbed; `current_rows` leaves replaced ones out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.timeparts import bucket_start
from candleflow.operators.cleaning import CANDLE_KEY
from candleflow.operators.resample import resample

WIDTH = 300
COLUMNS = ["symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume", "replaces"]


def current_rows(rows: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Rows that no row of ``among`` (by default of ``rows``) replaces; ``year_month`` keeps the comparison within months."""
    gone = (rows if among is None else among).where(F.col("replaces").isNotNull()).select("year_month", F.col("replaces").alias("id"))
    return rows.join(gone, ["year_month", "id"], "left_anti")


def rows_to_stage(candles: DataFrame, staged: DataFrame) -> DataFrame:
    """What a run adds to ``staged`` for its distinct clean ``candles``.

    These are the candles not staged before, and a five-minute row for each bucket that they fall into, built from all
    its candles. Runs follow one another, so the latest row of a bucket (by ``run_id``) is the one in force.
    """
    bucket = bucket_start(F.col("timestamp"), WIDTH)
    ones = staged.where(F.col("resolution") == "1min").select(*CANDLE_KEY)
    new = candles.select(*CANDLE_KEY).join(ones, CANDLE_KEY, "left_anti")
    touched = new.select("symbol", bucket.alias("bucket")).distinct()
    before = ones.withColumn("bucket", bucket).join(touched, ["symbol", "bucket"], "left_semi").drop("bucket")
    last = (
        staged.where(F.col("resolution") == "5min").withColumn("bucket", bucket)
        .groupBy("symbol", "bucket").agg(F.max_by("id", "run_id").alias("replaces"))
    )
    fives = resample(before.select(*CANDLE_KEY).unionByName(new), WIDTH).join(last, ["symbol", "bucket"], "left")
    none = F.lit(None).cast("bigint")
    return (
        new.withColumns({"resolution": F.lit("1min"), "replaces": none}).select(*COLUMNS)
        .unionByName(fives.withColumn("resolution", F.lit("5min")).select(*COLUMNS))
    )
