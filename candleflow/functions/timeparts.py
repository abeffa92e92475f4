"""UTC calendar parts of epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: Column) -> Column:
    """DATE of an epoch second in UTC."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """DATE of a TIMESTAMP instant in UTC."""
    return utc_day(F.unix_seconds(ts))


def day_number(epoch_seconds: Column) -> Column:
    """Days since 1970-01-01 (UTC); a cheap integer chunk key for series work."""
    return F.floor(epoch_seconds / SECONDS_PER_DAY)


def year_month(epoch_seconds: Column) -> Column:
    """UTC ``year * 100 + month`` of an epoch second (half-open calendar months)."""
    d = utc_day(epoch_seconds)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def bucket_start(epoch_seconds: Column, width: int) -> Column:
    """Start of the ``width``-second bucket aligned to epoch 0 (non-negative modulo)."""
    return epoch_seconds - F.pmod(epoch_seconds, F.lit(width).cast("bigint"))
