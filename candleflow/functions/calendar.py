"""The calendar dimension: 33 UTC calendar columns for a minute.

Every column is a built-in expression of the minute ``ts`` (a UTC TIMESTAMP)
and its date ``d``, so building a calendar is one projection over
``spark.range`` or over the distinct minutes of a fact table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candleflow.functions.timeparts import utc_day

# Quarter names in quarter order.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]
# English day and month names in calendar order (Monday first), as the
# calendar spells them.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]


def _suffix(day: Column) -> Column:
    last = day % 10
    return (
        F.when((day % 100 >= 11) & (day % 100 <= 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def calendar_columns(epoch_minute: Column) -> list[Column]:
    """The calendar columns (after ``date_dim_id``) of epoch seconds ``epoch_minute``."""
    d = utc_day(epoch_minute)
    secs_of_day = F.pmod(epoch_minute, F.lit(86400))
    hour = (secs_of_day / 3600).cast("int")
    minute = (F.pmod(secs_of_day, F.lit(3600)) / 60).cast("int")
    iso_day = (F.weekday(d) + 1).cast("int")
    quarter_start = F.trunc(d, "quarter")
    # The ISO week-numbering year is the year of the week's Thursday.
    iso_year = F.year(F.date_add(d, 3 - F.weekday(d)))
    return [
        epoch_minute.cast("bigint").alias("timestamp"),
        d.alias("date_actual"),
        F.format_string("%02d:%02d:%02d", hour, minute, F.pmod(epoch_minute, F.lit(60)).cast("int")).alias("time_actual"),
        F.timestamp_seconds(epoch_minute).cast("timestamp_ntz").alias("datetime"),
        hour.alias("hour_actual"),
        minute.alias("minute_actual"),
        (hour * 60 + minute).alias("minute_of_day"),
        F.concat(F.dayofmonth(d).cast("string"), _suffix(F.dayofmonth(d))).alias("day_suffix"),
        _pick(DAY_NAMES, iso_day).alias("day_name"),
        iso_day.alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int").alias("week_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.format_string("%d-W%02d-%d", iso_year, F.weekofyear(d), iso_day).alias("week_of_year_iso"),
        F.month(d).alias("month_actual"),
        _pick(MONTH_NAMES, F.month(d)).alias("month_name"),
        F.substring(_pick(MONTH_NAMES, F.month(d)), 1, 3).alias("month_name_abbreviated"),
        F.quarter(d).alias("quarter_actual"),
        _pick(QUARTER_NAMES, F.quarter(d)).alias("quarter_name"),
        F.year(d).alias("year_actual"),
        F.date_sub(d, F.weekday(d)).alias("first_day_of_week"),
        F.date_add(d, 6 - F.weekday(d)).alias("last_day_of_week"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.trunc(d, "year").alias("first_day_of_year"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("last_day_of_year"),
        F.format_string("%02d%04d", F.month(d), F.year(d)).alias("mmyyyy"),
        F.format_string("%02d%02d%04d", F.month(d), F.dayofmonth(d), F.year(d)).alias("mmddyyyy"),
        (F.weekday(d) >= 5).alias("weekend_indr"),
    ]

