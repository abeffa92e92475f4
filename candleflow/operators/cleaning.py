"""Cleaning of landing lines into typed one-minute candles.

Each landing line is judged on its own: the symbol comes from the file name,
prices lose thousands separators, the time loses a trailing ``*`` or ``.0``.
A line that fails a check is rejected with the first failing reason; the rest
become candles, and candles equal in every field count once, whichever file
delivered them. All of it is column expressions plus one hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.parsing import (
    FILE_NAME_PATTERN,
    epoch_in_range,
    epoch_text,
    file_name_valid,
    finite_or_null,
    integer_or_null,
    last_candle_from_file_name,
    number_or_null,
    number_text,
    request_end_from_file_name,
    symbol_from_file_name,
)

CANDLE_FIELDS = ["open", "high", "low", "close", "volume"]
CANDLE_KEY = ["symbol", "timestamp", *CANDLE_FIELDS]
CANDLE_COLUMNS = [*CANDLE_KEY, "resolution"]

REASONS = ["bad_name", "bad_price", "bad_time", "bad_volume"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add typed candle columns and ``reason`` (NULL for a good line) to landing lines.

    Expects ``file_name`` and the text columns ``o, h, l, c, t, v``. The steps
    are separate projections (text, number, range check, reason) so that
    every regular expression runs once per value: a later step refers to an
    earlier column more than once, which keeps the optimizer from inlining it.
    """
    name = F.col("file_name")
    prices = {"o": "open", "h": "high", "l": "low", "c": "close"}
    texts = lines.withColumns({
        "_name_ok": file_name_valid(name),
        "_sym": F.regexp_extract(name, FILE_NAME_PATTERN, 1),
        **{f"_{k}": number_text(F.col(k), drop_commas=True) for k in prices},
        "_v": number_text(F.col("v")),
        "_t": epoch_text(F.col("t")),
    })
    numbers = texts.withColumns({
        **{f"_{k}n": number_or_null(F.col(f"_{k}")) for k in prices},
        "_vn": number_or_null(F.col("_v")),
        "_tn": integer_or_null(F.col("_t")),
    })
    prices_ok = (
        F.col("open").isNotNull() & F.col("high").isNotNull()
        & F.col("low").isNotNull() & F.col("close").isNotNull()
    )
    typed = {
        "symbol": F.when(F.col("_name_ok"), F.col("_sym")),
        **{col: finite_or_null(F.col(f"_{k}n")) for k, col in prices.items()},
        "timestamp": epoch_in_range(F.col("_tn")),
        "volume": finite_or_null(F.col("_vn")),
    }
    reason = (
        F.when(~F.col("_name_ok"), F.lit("bad_name"))
        .when(~prices_ok, F.lit("bad_price"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time"))
        .when(F.col("volume").isNull(), F.lit("bad_volume"))
    )
    temp = ["_name_ok", "_sym", "_v", "_t", "_vn", "_tn"]
    temp += [f"_{k}" for k in prices] + [f"_{k}n" for k in prices]
    with_types = numbers.withColumns(typed)
    # The final columns come out of a one-row generator. A later filter on
    # them (such as "reason IS NULL") then stays above it instead of being
    # pushed down and re-evaluating every parse expression inside the filter.
    keep = [c for c in lines.columns]
    return with_types.select(
        *keep, F.inline(F.array(F.struct(*typed.keys(), reason.alias("reason"))))
    )


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines passing every check, repeats kept, with ``file_name`` and the candle key."""
    return parse_lines(lines).where(F.col("reason").isNull())


def clean_candles(lines: DataFrame) -> DataFrame:
    """Distinct typed one-minute candles of the good lines, resolution ``1min``."""
    return (
        good_lines(lines)
        .select(*CANDLE_KEY)
        .dropDuplicates(CANDLE_KEY)
        .withColumn("resolution", F.lit("1min"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line cleaning drops, with the first failing reason and its raw text."""
    return (
        parse_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line", "reason", "o", "h", "l", "c", "t", "v")
    )


def duplicate_candles(lines: DataFrame) -> DataFrame:
    """Clean candles delivered by two or more lines, with line and file counts."""
    return (
        good_lines(lines)
        .groupBy(*CANDLE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("copies") >= 2)
    )


def revised_candles(lines: DataFrame) -> DataFrame:
    """Minutes delivered with differing candles: version count and value spread."""
    good = good_lines(lines)
    return (
        good.groupBy("symbol", "timestamp")
        .agg(
            F.count_distinct(*CANDLE_FIELDS).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("volume").alias("min_volume"),
            F.max("volume").alias("max_volume"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("versions") > 1)
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Per landing file: outcomes of its lines, good time extent, name agreement."""
    parsed = parse_lines(lines)
    reason = F.col("reason")
    good_ts = F.when(reason.isNull(), F.col("timestamp"))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("good"),
        F.count_if(reason == "bad_price").alias("bad_price"),
        F.count_if(reason == "bad_time").alias("bad_time"),
        F.count_if(reason == "bad_volume").alias("bad_volume"),
        F.min(good_ts).alias("min_t"),
        F.max(good_ts).alias("max_t"),
    )
    name = F.col("file_name")
    return per_file.select(
        "file_name", "lines", "good", "bad_price", "bad_time", "bad_volume", "min_t", "max_t",
        symbol_from_file_name(name).alias("name_symbol"),
        request_end_from_file_name(name).alias("name_end"),
        last_candle_from_file_name(name).alias("name_max_t"),
    ).withColumn("name_matches", F.col("name_max_t") == F.col("max_t"))
