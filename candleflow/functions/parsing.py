"""Parsing of landing text, file names and symbols as JVM-side column expressions.

Landing files are CSV text written by the extract step. Cleaning reads every
value as text and decides here what is acceptable, so nothing depends on a CSV
reader's own type inference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. NaN and infinity are not
# numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Landing file names: <symbol>_<request end>_<last candle time>.csv. The symbol
# is everything before the last two underscore parts and may contain "_".
FILE_NAME_PATTERN = r"^(.+)_([0-9]+)_([0-9]+)\.csv\z"

# Largest epoch second accepted for a candle time (ten digits).
MAX_EPOCH_SECONDS = 9_999_999_999

INF = float("inf")


# The white space removed around values: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def number_text(col: Column, drop_commas: bool = False) -> Column:
    """Text of a number: without thousands separators (optionally) and white space."""
    return strip_spaces(F.replace(col, F.lit(","), F.lit("")) if drop_commas else col)


def epoch_text(col: Column) -> Column:
    """Text of a candle time without one trailing ``*`` and then one trailing ``.0``."""
    return F.regexp_replace(F.regexp_replace(strip_spaces(col), r"\*$", ""), r"\.0$", "")


def number_or_null(text: Column) -> Column:
    """DOUBLE of a decimal or scientific number text, else NULL (may be infinite)."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) != F.lit(INF), value)


def integer_or_null(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def epoch_in_range(value: Column) -> Column:
    return F.when((value >= 0) & (value <= MAX_EPOCH_SECONDS), value)


def parse_number(col: Column, drop_commas: bool = False) -> Column:
    """Text to DOUBLE; NULL for NULL, empty, unreadable, NaN or infinite values.

    A single expression for one-off use; bulk parsing stages the same steps
    (see ``operators.cleaning.parse_lines``) so each runs once per value.
    """
    return finite_or_null(number_or_null(number_text(col, drop_commas)))


def parse_epoch_seconds(col: Column) -> Column:
    """Candle time text to BIGINT epoch seconds, NULL when not valid.

    One trailing ``*`` and then one trailing ``.0`` are removed, as some
    providers write them; the rest must be an integer in [0, 9999999999].
    """
    return epoch_in_range(integer_or_null(epoch_text(col)))


def file_name_valid(name: Column) -> Column:
    return F.coalesce(name.rlike(FILE_NAME_PATTERN), F.lit(False))


def _name_part(name: Column, group: int) -> Column:
    return F.when(file_name_valid(name), F.regexp_extract(name, FILE_NAME_PATTERN, group))


def symbol_from_file_name(name: Column) -> Column:
    """Symbol of a landing file name, compared whole (never by prefix)."""
    return _name_part(name, 1)


def request_end_from_file_name(name: Column) -> Column:
    return _name_part(name, 2).try_cast("bigint")


def last_candle_from_file_name(name: Column) -> Column:
    return _name_part(name, 3).try_cast("bigint")


def dash_symbol(symbol: Column) -> Column:
    """``EXCHANGE:PAIR`` (catalog and ledger form) to ``EXCHANGE-PAIR`` (lake form)."""
    return F.translate(symbol, ":", "-")


def landing_file_name(symbol: Column, request_end: Column, last_time: Column) -> Column:
    """``<symbol>_<request end>_<last candle time>.csv`` with the dash symbol."""
    return F.format_string("%s_%d_%d.csv", dash_symbol(symbol), request_end, last_time)
