"""Streaming jobs run over a table that arrives as one input, then stopped.

Each job runs its stream with ``availableNow`` triggers on a fresh checkpoint
below the session's checkpoint folder and returns the rows its sink committed.
``work_dir`` may name an existing folder to resume a stopped run from its
checkpoint instead. Jobs with windows take ``complete``: by default the input
is over and all windows close; if more will arrive, pass False, and
windows still open wait in the checkpoint for the next run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candleflow.functions.parsing import file_name_valid
from candleflow.operators import cleaning
from candleflow.session import new_work_dir, use_utc
from candleflow.sources.tables import read_table, stream_source_path, table_path
from candleflow.streaming import gaps as gap_stream
from candleflow.streaming import landing as ls
from candleflow.streaming import load as load_stream

STAGED = (
    "symbol string, timestamp bigint, open double, high double, low double, close double, volume double, "
    "resolution string, year_month int"
)


def _clean_stream(spark: SparkSession, tables_dir: str, control: DataFrame | None = None) -> DataFrame:
    source = stream_source_path(spark, table_path(tables_dir, "landing_candles"))
    return ls.dedup(ls.clean_events(ls.read_lines(spark, source), control))


def stream_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct clean candles of the arriving landing stream."""
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "stream_dedup")
    out = os.path.join(work_dir, "out")
    rows = _clean_stream(spark, tables_dir).drop("event_time").withColumn("resolution", F.lit("1min"))
    query = ls.start_parquet(rows, out, os.path.join(work_dir, "ckpt"))
    ls.follow(spark, query, os.path.join(work_dir, "late_rows"))
    return spark.read.schema(rows.schema).parquet(out).select(*cleaning.CANDLE_COLUMNS)


def stream_resample(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    complete: bool = True) -> DataFrame:
    """Closed tumbling five-minute windows of the arriving landing stream."""
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "stream_resample")
    out = os.path.join(work_dir, "out")
    if complete:
        ls.finish(spark, work_dir)
    windows = ls.five_minute_windows(_clean_stream(spark, tables_dir, ls.read_control(spark, work_dir)))
    query = ls.start_parquet(windows, out, os.path.join(work_dir, "ckpt"))
    ls.follow(spark, query, os.path.join(work_dir, "late_rows"))
    return spark.read.schema(windows.schema).parquet(out).select(
        "symbol", "window_start", "timestamp", "open", "high", "low", "close", "volume"
    )


def run_ingest(spark: SparkSession, source: str, staging: str, work_dir: str, fmt: str = "parquet",
               archive_dir: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the streaming transform: one-minute and five-minute rows appended to staging.

    One query writes both resolutions, so a batch commits both or neither, and
    a landing file is archived only after that. Staging is one
    exactly-once Parquet sink partitioned by ``resolution`` and ``year_month``.
    """
    lines = ls.read_lines(spark, source, fmt, archive_dir)
    rows = ls.staged_rows(ls.clean_events(lines, ls.read_control(spark, work_dir)))
    return ls.start_parquet(
        rows, staging, os.path.join(work_dir, "ckpt"), ["resolution", "year_month"], available_now
    )


def read_staging(spark: SparkSession, staging: str) -> DataFrame:
    """Staged rows of both resolutions; none if nothing was staged yet."""
    return spark.read.schema(STAGED).parquet(staging)


def stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                  complete: bool = True) -> DataFrame:
    """Streaming transform of the landing lines into staged one- and five-minute rows."""
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "stream_ingest")
    staging = os.path.join(work_dir, "staging")
    if complete:
        ls.finish(spark, work_dir)
    query = run_ingest(spark, stream_source_path(spark, table_path(tables_dir, "landing_candles")), staging, work_dir)
    ls.follow(spark, query, os.path.join(work_dir, "late_rows"))
    return read_staging(spark, staging).select(
        "symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume"
    )


def run_gap_alerts(spark: SparkSession, source: str, work_dir: str, step: int = 60, arrival: int = 1) -> DataFrame:
    """Raise alerts for gaps in the landing lines that came since the last run; returns all alerts so far.

    New alerts are marked with ``arrival``. The checkpoint in ``work_dir`` keeps
    each symbol's last minute, so a gap between two runs is found and none is repeated.
    """
    lines = ls.read_lines(spark, source).where(file_name_valid(F.col("file_name")))
    query = (
        lines.writeStream.foreachBatch(gap_stream.gap_alert_batch(work_dir, step, arrival))
        .option("checkpointLocation", os.path.join(work_dir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return gap_stream.read_alerts(spark, work_dir)


def stream_gap_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      step: int = 60) -> DataFrame:
    """Alerts for gaps in each symbol's one-minute series as landing lines stream in."""
    use_utc(spark)
    source = stream_source_path(spark, table_path(tables_dir, "landing_candles"))
    return run_gap_alerts(spark, source, work_dir or new_work_dir(spark, "stream_gap_alerts"), step).drop("arrival")


def stream_warehouse_load(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """Continuous load of staged batches into dimensions and facts."""
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "stream_warehouse_load")
    staged_static = read_table(spark, tables_dir, "staged_candles")
    stream = spark.readStream.schema(staged_static.schema).parquet(
        stream_source_path(spark, table_path(tables_dir, "staged_candles"))
    )
    q = (
        stream.writeStream.foreachBatch(
            load_stream.load_batch(
                staged_static,
                read_table(spark, tables_dir, "dim_symbols"),
                read_table(spark, tables_dir, "dim_resolutions"),
                work_dir,
            )
        )
        .option("checkpointLocation", os.path.join(work_dir, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return load_stream.read_facts(spark, work_dir).select(
        "staged_id", "symbol_id", "resolution_id", "open", "high", "low", "close", "volume",
        "timestamp", "year_month",
    )
