"""Fetch ledger: cursors, next request ranges, coverage holes and wasted requests.

Ranges are whole seconds with both ends included. Coverage is computed by a
sweep: every range adds +1 at ``from`` and -1 at ``to + 1``; the running count
along a symbol's change points is the number of ranges covering the seconds
up to the next change point. The running count is chunked by day, so a symbol
with a huge ledger never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.operators.series import running_sum, with_previous

FIRST_RUN_LOOKBACK = 8_053_600  # seconds looked back for a symbol with no history
REQUEST_END_LAG = 60  # seconds between the newest candle requested and now


def cursors(ledger: DataFrame) -> DataFrame:
    """Per ledger symbol: last covered second, requests, no-data answers, last request end."""
    return ledger.groupBy("symbol").agg(
        F.max("to").alias("cursor"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("result") == "no_data").alias("no_data"),
        F.max("at").alias("last_at"),
    )


def next_ranges(catalog: DataFrame, ledger: DataFrame, now: int) -> DataFrame:
    """Next request per catalog symbol: after its cursor, or a first-run lookback."""
    symbols = catalog.select("symbol").distinct()
    cur = ledger.groupBy("symbol").agg(F.max("to").alias("cursor"))
    planned = symbols.join(cur, "symbol", "left")
    return planned.select(
        "symbol",
        F.coalesce(F.col("cursor") + 1, F.lit(now - FIRST_RUN_LOOKBACK).cast("bigint")).alias("range_from"),
        F.lit(now - REQUEST_END_LAG).cast("bigint").alias("range_to"),
        F.lit("1").alias("resolution"),
    )


def _valid_ranges(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("from") <= F.col("to")).select(
        "symbol", F.col("from").alias("_lo"), F.col("to").alias("_hi")
    )


def coverage_points(ledger: DataFrame) -> DataFrame:
    """Change points (symbol, point) with ``covering``: ranges covering [point, next point)."""
    ranges = _valid_ranges(ledger)
    deltas = ranges.select("symbol", F.col("_lo").alias("point"), F.lit(1).alias("_d")).unionByName(
        ranges.select("symbol", (F.col("_hi") + 1).alias("point"), F.lit(-1).alias("_d"))
    )
    points = deltas.groupBy("symbol", "point").agg(F.sum("_d").alias("_d"))
    return running_sum(points, ["symbol"], "point", "_d", "covering").drop("_d")


def coverage_holes(ledger: DataFrame) -> DataFrame:
    """Maximal runs of uncovered seconds between a symbol's first and last covered second."""
    pts = with_previous(coverage_points(ledger), ["symbol"], "point", ["covering"])
    holes = pts.where((F.col("prev_covering") == 0) & F.col("prev_point").isNotNull())
    return holes.select(
        "symbol",
        F.col("prev_point").alias("gap_from"),
        (F.col("point") - 1).alias("gap_to"),
        (F.col("point") - F.col("prev_point")).alias("seconds"),
    )


def overlap_waste(ledger: DataFrame) -> DataFrame:
    """Seconds requested against seconds covered by the union of each symbol's ranges."""
    ranges = _valid_ranges(ledger)
    requested = ranges.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("_hi") - F.col("_lo") + 1).alias("requested_seconds"),
    )
    pts = with_previous(coverage_points(ledger), ["symbol"], "point", ["covering"])
    covered = (
        pts.where(F.col("prev_covering") > 0)
        .groupBy("symbol")
        .agg(F.sum(F.col("point") - F.col("prev_point")).alias("covered_seconds"))
    )
    out = requested.join(covered, "symbol", "left").withColumn(
        "covered_seconds", F.coalesce(F.col("covered_seconds"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "symbol", "requests", "requested_seconds", "covered_seconds",
        (F.col("requested_seconds") - F.col("covered_seconds")).alias("overlap_seconds"),
    )
