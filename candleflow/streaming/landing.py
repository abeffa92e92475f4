"""Streams over arriving landing lines: deduplication, five-minute windows, staging.

Arriving lines are cleaned with the same column expressions as the batch
transform. Event time is the candle time; the lateness allowance (10 minutes
by default) bounds the deduplication and window state. Windows are emitted in
append mode, i.e. once the watermark has passed them. When no more input will
ever come, ``finish`` drops an end-of-input marker into a control folder read as
a second source: it carries a far-future event time, which closes every open
window, and is itself never a candle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.functions.timeparts import year_month
from candleflow.operators import cleaning
from candleflow.session import make_dirs
from candleflow.sources.landing import lines_of_files
from candleflow.sources.tables import SCHEMAS

LATENESS = "10 minutes"
WINDOW = "5 minutes"
END_OF_INPUT_NAME = "\u0000end-of-input"
END_OF_INPUT_TIME = "9999999999"
# Event times lie this many seconds (a whole number of windows) after candle
# times: watermarks start at 1970, and a candle of that moment is not late.
EVENT_SHIFT = 86_400

LINE_SCHEMA = SCHEMAS["landing_candles"]


def read_lines(spark: SparkSession, source: str, fmt: str = "parquet",
               archive_dir: str | None = None) -> DataFrame:
    """Landing lines as a stream.

    ``fmt="csv"`` reads landing CSV files as they arrive, each file whole as
    text (an all-text schema), and binds each to its own header, so files with
    different column orders mix freely; ``archive_dir`` then moves each
    consumed file there once its batch is committed. ``fmt="parquet"`` reads
    landing lines already held as a table.
    """
    reader = spark.readStream
    if archive_dir is not None:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if fmt == "csv":
        return lines_of_files(reader.text(source, wholetext=True))
    return reader.schema(LINE_SCHEMA).parquet(source)


def control_folder(work_dir: str) -> str:
    return os.path.join(work_dir, "control")


def read_control(spark: SparkSession, work_dir: str) -> DataFrame:
    path = control_folder(work_dir)
    make_dirs(spark, path)
    return spark.readStream.schema(LINE_SCHEMA).parquet(path)


def finish(spark: SparkSession, work_dir: str) -> None:
    """Declare the input complete: every window still open gets closed."""
    marker = spark.createDataFrame(
        [(END_OF_INPUT_NAME, 0, "0", "0", "0", "0", END_OF_INPUT_TIME, "0", None)], LINE_SCHEMA
    )
    marker.write.mode("append").parquet(control_folder(work_dir))


def clean_events(lines: DataFrame, control: DataFrame | None = None,
                 lateness: str = LATENESS) -> DataFrame:
    """Good candles of arriving lines with ``event_time`` and a watermark."""
    src = lines.unionByName(control) if control is not None else lines
    parsed = cleaning.parse_lines(src).where(F.col("timestamp").isNotNull())
    # The end-of-input marker lies a day past the last time a candle may have.
    ahead = F.when(F.col("file_name") == END_OF_INPUT_NAME, 2 * EVENT_SHIFT).otherwise(EVENT_SHIFT)
    timed = parsed.withColumn("event_time", F.timestamp_seconds(F.col("timestamp") + ahead))
    # The filter names event_time so that it stays above the watermark: a
    # filter on other columns alone would be pushed below it, and the
    # end-of-input marker would then never move the watermark.
    keep = F.when(F.col("event_time").isNotNull(), F.col("reason").isNull())
    return (
        timed.withWatermark("event_time", lateness)
        .where(keep)
        .select("event_time", *cleaning.CANDLE_KEY)
    )


def dedup(events: DataFrame) -> DataFrame:
    """Distinct candles within the lateness allowance (state bounded by the watermark)."""
    return events.dropDuplicatesWithinWatermark(cleaning.CANDLE_KEY)


def five_minute_windows(distinct: DataFrame) -> DataFrame:
    """Tumbling five-minute candles: earliest-minute timestamp, first open, last close, mean volume."""
    ordered = F.struct(*[F.col(c) for c in ["timestamp", "open", "high", "low", "close", "volume"]])
    agg = distinct.groupBy("symbol", F.window("event_time", WINDOW)).agg(
        F.min(ordered).alias("_first"),
        F.max(ordered).alias("_last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.avg("volume").alias("volume"),
        F.min("timestamp").alias("timestamp"),
    )
    return agg.select(
        "symbol",
        (F.unix_seconds(F.col("window.start")) - EVENT_SHIFT).alias("window_start"),
        "timestamp",
        F.col("_first.open").alias("open"),
        "high", "low",
        F.col("_last.close").alias("close"),
        "volume",
    )


def late_rows(query: StreamingQuery) -> dict[int, int]:
    """Rows dropped by the watermark in each recent batch of ``query``."""
    return {
        p["batchId"]: sum(op["numRowsDroppedByWatermark"] for op in p["stateOperators"])
        for p in query.recentProgress if "addBatch" in p["durationMs"]
    }


def follow(spark: SparkSession, query: StreamingQuery, late_path: str, every: int = 5) -> None:
    """Wait until ``query`` ends, and append each batch's late-row count to a small table.

    Spark remembers only the latest batches, so they are read every few seconds.
    """
    last, ended = -1, False
    while not ended:
        ended = query.awaitTermination(every)
        fresh = [(str(query.id), b, n) for b, n in late_rows(query).items() if b > last]
        if fresh:
            last = max(b for _, b, _ in fresh)
            spark.createDataFrame(fresh, "query string, batch_id bigint, late_rows bigint").coalesce(
                1).write.mode("append").parquet(late_path)


def start_parquet(df: DataFrame, path: str, checkpoint: str, partition_cols=(),
                  available_now: bool = True, spread: int = 8) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly once through the sink's commit log).

    A micro-batch writes each output folder from at most ``spread`` tasks:
    few files, and no task that holds all rows of a busy month.
    """
    if partition_cols:
        part = F.pmod(F.xxhash64("symbol", F.floor(F.col("timestamp") / 86_400)), F.lit(spread))
        df = df.repartition(*partition_cols, part)
    writer = df.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start(path)


def staged_rows(events: DataFrame) -> DataFrame:
    """One- and five-minute rows of each closed window, from one pass and one state.

    The state of a window is the set of its distinct candles, so repeated lines
    need no deduplication of their own.
    """
    values = ["timestamp", "open", "high", "low", "close", "volume"]
    closed = events.groupBy("symbol", F.window("event_time", WINDOW)).agg(
        F.collect_set(F.struct(*values)).alias("minutes")
    )
    minutes, first, last = F.col("minutes"), F.array_min("minutes"), F.array_max("minutes")
    total = F.aggregate(minutes, F.lit(0.0), lambda n, m: n + m.volume)
    five = F.struct(
        first.timestamp.alias("timestamp"), first.open.alias("open"), F.array_max("minutes.high").alias("high"),
        F.array_min("minutes.low").alias("low"), last.close.alias("close"),
        (total / F.size(minutes)).alias("volume"), F.lit("5min").alias("resolution"),
    )
    ones = F.transform(minutes, lambda m: F.struct(*[m[c].alias(c) for c in values], F.lit("1min").alias("resolution")))
    return closed.select("symbol", F.inline(F.concat(ones, F.array(five)))).withColumn(
        "year_month", year_month(F.col("timestamp"))
    )
