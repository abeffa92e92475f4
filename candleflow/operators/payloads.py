"""Provider answers: routing by status, flattening to candles, and anomaly flags.

An answer carries a status ``s`` and parallel arrays ``t, o, h, l, c, v``.
It is accepted when ``s`` is exactly ``ok`` and all six arrays are present
with the (non-zero) length of ``t``, or when ``s`` is exactly ``no_data``.
Everything else is a failure whose range is retried on the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleflow.functions.parsing import dash_symbol, landing_file_name
from candleflow.functions.timeparts import utc_day

ARRAYS = ["o", "h", "l", "c", "v"]


def _ok_complete() -> Column:
    n = F.size("t")
    same = F.lit(True)
    for a in ARRAYS:
        same = same & F.col(a).isNotNull() & (F.size(a) == n)
    return (F.col("s") == "ok") & F.col("t").isNotNull() & (n > 0) & same


def outcome() -> Column:
    """``ok``, ``no_data`` or the failure reason of one answer."""
    ragged = F.lit(False)
    for a in ARRAYS:
        ragged = ragged | F.col(a).isNull() | (F.size(a) != F.size("t"))
    return (
        F.when(F.col("s").isNull(), F.lit("client_error"))
        .when(F.col("s") == "no_data", F.lit("no_data"))
        .when(F.col("s") != "ok", F.lit("unknown_status"))
        .when(F.col("t").isNull() | (F.size("t") == 0), F.lit("empty"))
        .when(ragged, F.lit("ragged"))
        .otherwise(F.lit("ok"))
    )


def with_outcome(answers: DataFrame) -> DataFrame:
    return answers.withColumn("_outcome", outcome())


def ledger_rows(answers: DataFrame) -> DataFrame:
    """The fetch ledger row each accepted answer appends."""
    a = with_outcome(answers).where(F.col("_outcome").isin("ok", "no_data"))
    return a.select(
        "request_id",
        F.col("req_to").alias("at"),
        F.col("req_from").alias("range_from"),
        F.when(F.col("_outcome") == "ok", F.array_max("t")).otherwise(F.col("req_to")).alias("range_to"),
        "symbol", "resolution",
        F.col("s").alias("result"),
    )


def failures(answers: DataFrame) -> DataFrame:
    """Answers that append no ledger row, with the reason."""
    a = with_outcome(answers).where(~F.col("_outcome").isin("ok", "no_data"))
    return a.select(
        "request_id", "symbol", "req_from", "req_to", F.col("_outcome").alias("reason"), "error"
    )


def landed_candles(answers: DataFrame) -> DataFrame:
    """One row per array position of each complete ``ok`` answer, values as given."""
    # The label is a column of its own before the arrays unfold, or else it would be worked out anew for every candle.
    ok = answers.where(_ok_complete()).select(
        dash_symbol(F.col("symbol")).alias("symbol"),
        F.col("req_to").alias("request_end"),
        landing_file_name(F.col("symbol"), F.col("req_to"), F.array_max("t")).alias("label"),
        "t", *ARRAYS,
    )
    rows = ok.select("symbol", "request_end", "label", F.inline(F.arrays_zip(*[F.col(x) for x in ["t", *ARRAYS]])))
    return rows.select(
        "symbol", "request_end",
        F.col("t").alias("timestamp"),
        F.col("o").alias("open"), F.col("h").alias("high"), F.col("l").alias("low"),
        F.col("c").alias("close"), F.col("v").alias("volume"),
        "label",
    )


def anomalies(answers: DataFrame) -> DataFrame:
    """Accepted ``ok`` answers with candles out of range, unsorted, or with missing values."""
    ok = answers.where(_ok_complete())
    t = F.col("t")
    n = F.size(t)
    unsorted = F.exists(
        F.zip_with(F.slice(t, 2, n), F.slice(t, 1, n - 1), lambda later, earlier: later <= earlier),
        lambda x: x,
    )
    missing = F.lit(False)
    for a in ARRAYS:
        missing = missing | F.exists(F.col(a), lambda x: x.isNull() | F.isnan(x))
    flags = ok.select(
        "request_id",
        F.exists(t, lambda x: x < F.col("req_from")).alias("before_range"),
        F.exists(t, lambda x: x > F.col("req_to")).alias("after_range"),
        unsorted.alias("unsorted"),
        missing.alias("missing_values"),
        n.cast("int").alias("candles"),
    )
    return flags.where(
        F.col("before_range") | F.col("after_range") | F.col("unsorted") | F.col("missing_values")
    )


def daily_outcomes(answers: DataFrame) -> DataFrame:
    """Per symbol and UTC day of the request end: answers by outcome and candles received."""
    a = with_outcome(answers).withColumn("day", utc_day(F.col("req_to")))
    is_ok = F.col("_outcome") == "ok"
    return a.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if(is_ok).alias("ok"),
        F.count_if(F.col("_outcome") == "no_data").alias("no_data"),
        F.count_if(~F.col("_outcome").isin("ok", "no_data")).alias("failed"),
        F.coalesce(F.sum(F.when(is_ok, F.size("t"))), F.lit(0)).cast("bigint").alias("candles"),
    )
