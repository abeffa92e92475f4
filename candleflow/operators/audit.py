"""Audit log: per-stage activity and the extract's reported candle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.timeparts import utc_day_of_timestamp

STAGES = {1: "extract", 2: "transform", 3: "load"}

# The extract's progress message: "<N> new records received for symbol:<S>".
RECEIVED_PATTERN = r"^([0-9]+) new records received for symbol:(\S+)\z"


def stage_summary(logs: DataFrame) -> DataFrame:
    """Per stage and UTC day: messages, errors, longest message, first and last time."""
    msg = F.col("message")
    is_error = msg.startswith("Traceback") | msg.rlike(r"^[0-9]+\z")
    return (
        logs.withColumn("day", utc_day_of_timestamp(F.col("create_time")))
        .groupBy("server_id", "day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.coalesce(is_error, F.lit(False))).alias("errors"),
            F.max(F.char_length(msg)).cast("int").alias("longest"),
            F.min("create_time").alias("first_at"),
            F.max("create_time").alias("last_at"),
        )
    )


def received_counts(logs: DataFrame) -> DataFrame:
    """Per symbol and UTC day: the extract's reports and the candle counts they state."""
    msg = F.col("message")
    hits = logs.where((F.col("server_id") == 1) & msg.rlike(RECEIVED_PATTERN)).select(
        F.regexp_extract(msg, RECEIVED_PATTERN, 2).alias("symbol"),
        utc_day_of_timestamp(F.col("create_time")).alias("day"),
        F.regexp_extract(msg, RECEIVED_PATTERN, 1).try_cast("decimal(38,0)").alias("_n"),
    )
    return hits.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("_n").cast("bigint").alias("received"),
        F.count_if(F.col("_n") == 0).alias("empty_reports"),
    )


def audit_message(template: str, *cols) -> "F.Column":
    """A log message from a ``%``-style template, with ``'`` turned into ``"``."""
    return F.translate(F.format_string(template, *cols), "'", '"')


# The wording of progress messages, as readers of the log expect it.
TRANSFORM_MESSAGES = [
    ("files", "%d New Extracted Files of %s Start to Retrive for Transform"),
    ("rows", "%d New Records of %s Retrived for Transform"),
    ("rows", "%d Records Save to OLTP Database"),
    ("archived", "%d New Extracted Files of %s Archived after Transform"),
]
LOAD_MESSAGES = {
    "dimensions": ["Dim Symbols Updated successfully", "Dim Resolutions Updated successfully", "{now} - Update Dim Tables finished"],
    "facts": ["Transformed Data Load successfully", "{now} - Load Fac Tables finished"],
}


def transform_messages(counts: DataFrame) -> DataFrame:
    """Four progress messages (column ``message``) for each row of ``counts`` (symbol, files, rows, archived)."""
    said = [
        audit_message(text, F.col(number), *([F.col("symbol")] if text.count("%s") else []))
        for number, text in TRANSFORM_MESSAGES
    ]
    return counts.select(F.explode(F.array(*said)).alias("message"))


def load_messages(stage: str, now: int) -> list[str]:
    """What a load says after its ``dimensions`` or ``facts`` stage, ended at ``now`` (epoch seconds)."""
    return [text.format(now=now) for text in LOAD_MESSAGES[stage]]
