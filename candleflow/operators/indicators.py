"""Technical indicators over warehouse series (one candle per series and time).

A series is one symbol and resolution ordered by timestamp, counted in rows
regardless of time gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.operators.series import (
    exponential_scan,
    join_on_keys,
    rolling_mean,
    with_index,
    with_previous,
)

SERIES = ["symbol", "resolution"]


def sma(series: DataFrame, n: int = 20, out: str = "sma") -> DataFrame:
    """Mean close of each row and the ``n - 1`` before it; NULL until ``n`` rows exist."""
    indexed = with_index(series, SERIES, "timestamp")
    return rolling_mean(indexed, SERIES, "close", n, out).drop("_idx")


def ema(series: DataFrame, n: int = 20) -> DataFrame:
    """Exponential moving average of close, alpha = 2 / (n + 1), seeded by the first close."""
    scanned = exponential_scan(series, SERIES, "timestamp", ["close"], 2.0 / (n + 1), True)
    return scanned.withColumnRenamed("_ema_close", "ema").drop("_idx")


def rsi(series: DataFrame, n: int = 14) -> DataFrame:
    """Wilder's relative strength index of close.

    With gains g and losses l of close-to-close changes, G and L are the means
    of the first ``n`` at row ``n + 1`` and then follow (prev * (n - 1) + x) / n.
    That is exponential smoothing with alpha = 1 / n restarted at row n + 1, so
    G_r = Z_r + (1 - 1/n)^(r - n - 1) * (S - Z_{n+1}) where Z is the
    zero-started smoothing of all gains and S the seed mean.
    """
    prev = with_previous(series, SERIES, "timestamp", ["close"])
    change = F.col("close") - F.col("prev_close")
    moves = prev.withColumns({
        "_gain": F.coalesce(F.greatest(change, F.lit(0.0)), F.lit(0.0)),
        "_loss": F.coalesce(F.greatest(-change, F.lit(0.0)), F.lit(0.0)),
    }).drop("prev_close", "prev_timestamp")
    alpha = 1.0 / n
    scanned = exponential_scan(moves, SERIES, "timestamp", ["_gain", "_loss"], alpha, False)
    idx = F.col("_idx")
    seed_rows = (idx >= 2) & (idx <= n + 1)
    seeds = scanned.groupBy(*SERIES).agg(
        (F.sum(F.when(seed_rows, F.col("_gain"))) / n).alias("_sg"),
        (F.sum(F.when(seed_rows, F.col("_loss"))) / n).alias("_sl"),
        F.max(F.when(idx == n + 1, F.col("_ema__gain"))).alias("_zg"),
        F.max(F.when(idx == n + 1, F.col("_ema__loss"))).alias("_zl"),
    )
    joined = join_on_keys(scanned, seeds, SERIES)
    decay = F.pow(F.lit(1.0 - alpha), idx - (n + 1))
    g = F.col("_ema__gain") + decay * (F.col("_sg") - F.col("_zg"))
    loss = F.col("_ema__loss") + decay * (F.col("_sl") - F.col("_zl"))
    value = F.when((g == 0) & (loss == 0), F.lit(50.0)).otherwise(F.lit(100.0) * g / (g + loss))
    out = joined.withColumn("rsi", F.when(idx >= n + 1, value))
    return out.drop("_gain", "_loss", "_ema__gain", "_ema__loss", "_idx", "_sg", "_sl", "_zg", "_zl")


def candlestick_patterns(series: DataFrame) -> DataFrame:
    """Flags doji, hammer, shooting star and bullish or bearish engulfing per row."""
    prev = with_previous(series, SERIES, "timestamp", ["open", "close"])
    o, h, l, c = (F.col(x) for x in ["open", "high", "low", "close"])
    body = F.abs(c - o)
    upper = h - F.greatest(o, c)
    lower = F.least(o, c) - l
    rng = h - l
    po, pc = F.col("prev_open"), F.col("prev_close")
    flags = {
        "doji": (rng > 0) & (body <= 0.1 * rng),
        "hammer": (body > 0) & (lower >= 2 * body) & (upper <= body),
        "shooting_star": (body > 0) & (upper >= 2 * body) & (lower <= body),
        "bullish_engulfing": (pc < po) & (c > o) & (o < pc) & (c > po),
        "bearish_engulfing": (pc > po) & (c < o) & (o > pc) & (c < po),
    }
    out = prev.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.where(any_flag).select(*SERIES, "timestamp", *flags.keys())


def sma_crossovers(series: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Golden and death crosses of a short and a long moving average of close."""
    indexed = with_index(series, SERIES, "timestamp")
    both = rolling_mean(rolling_mean(indexed, SERIES, "close", short, "short_sma"),
                        SERIES, "close", long, "long_sma").drop("_idx")
    d = both.withColumn("_d", F.col("short_sma") - F.col("long_sma"))
    prev = with_previous(d.where(F.col("_d").isNotNull()), SERIES, "timestamp", ["_d"])
    signal = (
        F.when((F.col("prev__d") <= 0) & (F.col("_d") > 0), F.lit("golden"))
        .when((F.col("prev__d") >= 0) & (F.col("_d") < 0), F.lit("death"))
    )
    return prev.withColumn("signal", signal).where(F.col("signal").isNotNull()).select(
        *SERIES, "timestamp", "signal", "close", "short_sma", "long_sma"
    )
