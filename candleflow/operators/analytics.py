"""Market analytics over warehouse series: daily returns, movers, VWAP, spikes, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.timeparts import utc_day
from candleflow.operators.quantiles import exact_median
from candleflow.operators.series import with_previous


def daily_returns(one_minute: DataFrame) -> DataFrame:
    """Per symbol and UTC day: last close, log return on the previous day, realised volatility.

    Consecutive-row returns are taken within a day only, so the window is bounded
    by the minutes of one day; the day-on-day return is an equi-join of the daily
    table with itself shifted by one day.
    """
    rows = one_minute.where(F.col("close") > 0).withColumn("day", utc_day(F.col("timestamp")))
    w = Window.partitionBy("symbol", "day").orderBy("timestamp")
    r = F.log(F.col("close") / F.lag("close").over(w))
    daily = (
        rows.withColumn("_r", r)
        .groupBy("symbol", "day")
        .agg(
            F.max_by("close", "timestamp").alias("close"),
            F.sqrt(F.coalesce(F.sum(F.col("_r") * F.col("_r")), F.lit(0.0))).alias("realized_vol"),
            F.count(F.lit(1)).alias("minutes"),
        )
    )
    before = daily.select(
        "symbol", F.date_add("day", 1).alias("day"), F.col("close").alias("_prev_close")
    )
    return daily.join(before, ["symbol", "day"], "left").select(
        "symbol", "day", "close",
        F.log(F.col("close") / F.col("_prev_close")).alias("day_return"),
        "realized_vol", "minutes",
    )


def top_movers(one_minute: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest absolute open-to-close change per UTC day."""
    per_day = (
        one_minute.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("symbol", "day")
        .agg(
            F.min_by("open", "timestamp").alias("first_open"),
            F.max_by("close", "timestamp").alias("last_close"),
        )
        .where(F.col("first_open") != 0)
        .withColumn("change", (F.col("last_close") - F.col("first_open")) / F.col("first_open"))
    )
    w = Window.partitionBy("day").orderBy(F.abs(F.col("change")).desc(), F.col("symbol").asc())
    return (
        per_day.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", "rank", "symbol", "first_open", "last_close", "change")
    )


def vwap(one_minute: DataFrame) -> DataFrame:
    """Volume-weighted average of the typical price and volume per symbol and UTC day."""
    v = F.col("volume")
    rows = one_minute.where(v.isNotNull() & ~F.isnan(v) & (v >= 0))
    typical = (F.col("high") + F.col("low") + F.col("close")) / 3
    agg = (
        rows.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("symbol", "day")
        .agg(
            F.sum(typical * v).alias("_pv"),
            F.sum(v).alias("volume"),
            F.count(F.lit(1)).alias("minutes"),
        )
    )
    return agg.select(
        "symbol", "day",
        F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume")).alias("vwap"),
        "volume", "minutes",
    )


def price_spikes(one_minute: DataFrame, k: float = 10.0) -> DataFrame:
    """One-minute log moves larger than ``k`` times the symbol's median absolute move."""
    rows = one_minute.where(F.col("close") > 0).select("symbol", "timestamp", "close")
    prev = with_previous(rows, ["symbol"], "timestamp", ["close"])
    moves = prev.withColumn("r", F.log(F.col("close") / F.col("prev_close"))).where(
        F.col("r").isNotNull()
    )
    absolute = moves.select("symbol", F.abs(F.col("r")).alias("_a"))
    typical = exact_median(absolute, "symbol", "_a", "typical")
    return (
        moves.join(typical, "symbol")
        .where((F.col("typical") > 0) & (F.abs(F.col("r")) > k * F.col("typical")))
        .select("symbol", "timestamp", "r", "typical",
                (F.abs(F.col("r")) / F.col("typical")).alias("ratio"))
    )


def daily_history(named_facts: DataFrame) -> DataFrame:
    """Per symbol and UTC day: open, high, low, close, summed volume and candle count.

    Open is the fact with the smallest (timestamp, id); close the largest.
    """
    return (
        named_facts.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("symbol", "day")
        .agg(
            F.min(F.struct("timestamp", "id", "open"))["open"].alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max(F.struct("timestamp", "id", "close"))["close"].alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("candles"),
        )
    )


def latest(series: DataFrame, now: int) -> DataFrame:
    """Each series' newest candle, its close, volume, candle count and lag behind ``now``."""
    agg = series.groupBy("symbol", "resolution").agg(
        F.max("timestamp").alias("timestamp"),
        F.max_by("close", "timestamp").alias("close"),
        F.max_by("volume", "timestamp").alias("volume"),
        F.count(F.lit(1)).alias("candles"),
    )
    return agg.withColumn("lag_seconds", F.lit(now).cast("bigint") - F.col("timestamp"))


def weekly_profile(series: DataFrame) -> DataFrame:
    """Per symbol, UTC weekday (Monday 1) and hour: candles, days, mean volume and mean price range.

    Hours are summed first, so that days can be counted without gathering them. NULL and NaN volumes are left out.
    """
    hours = series.withColumn("volume", F.nanvl("volume", F.lit(None).cast("double"))).groupBy(
        "symbol", F.floor(F.col("timestamp") / 3600).alias("hour")).agg(
        F.count("*").alias("n"), F.count("volume").alias("n_volume"), F.sum("volume").alias("volume"),
        F.sum(F.col("high") - F.col("low")).alias("range"))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return hours.groupBy(
        "symbol", (F.weekday(day) + 1).alias("day_of_week"), F.pmod("hour", F.lit(24)).cast("int").alias("hour_actual")).agg(
        F.sum("n").alias("candles"), F.count("*").alias("days"),
        F.try_divide(F.sum("volume"), F.sum("n_volume")).alias("mean_volume"), (F.sum("range") / F.sum("n")).alias("mean_range"))
