"""Resampling of one-minute candles to coarser buckets.

Buckets are left-closed and aligned to epoch 0. Within a bucket candles are
ordered by (timestamp, open, high, low, close, volume), which makes first and
last well defined even when a minute was delivered in two versions. The
aggregation is partial-then-final, so a hot symbol is combined map-side before
the shuffle and every (symbol, bucket) group is bounded by the bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions.timeparts import bucket_start

ORDER_FIELDS = ["timestamp", "open", "high", "low", "close", "volume"]

# Chart resolutions and their widths in seconds.
CHART_RESOLUTIONS = [("5min", 300), ("15min", 900), ("1h", 3600), ("4h", 14400), ("1d", 86400)]


def resample(
    candles: DataFrame,
    width: int = 300,
    label: str = "earliest",
    volume: str = "mean",
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """OHLCV per key and ``width``-second bucket.

    ``label="earliest"`` stamps a bucket with its earliest candle time (the
    staging convention); ``label="bucket"`` with the bucket start. ``volume`` is
    ``"mean"`` (staging convention) or ``"sum"`` (market convention). Output
    columns: keys, ``bucket``, ``timestamp``, OHLCV and ``candles``.
    """
    if label not in ("earliest", "bucket"):
        raise ValueError(f"label must be 'earliest' or 'bucket', not {label!r}")
    if volume not in ("mean", "sum"):
        raise ValueError(f"volume must be 'mean' or 'sum', not {volume!r}")
    ordered = F.struct(*[F.col(c) for c in ORDER_FIELDS])
    vol = F.avg("volume") if volume == "mean" else F.sum("volume")
    out = (
        candles.withColumn("bucket", bucket_start(F.col("timestamp"), width))
        .groupBy(*keys, "bucket")
        .agg(
            F.min(ordered).alias("_first"),
            F.max(ordered).alias("_last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            vol.alias("volume"),
            F.min("timestamp").alias("_earliest"),
            F.count(F.lit(1)).alias("candles"),
        )
    )
    stamp = F.col("_earliest") if label == "earliest" else F.col("bucket")
    return out.select(
        *keys, "bucket",
        stamp.alias("timestamp"),
        F.col("_first.open").alias("open"),
        "high", "low",
        F.col("_last.close").alias("close"),
        "volume", "candles",
    )


def staged_rows(clean: DataFrame) -> DataFrame:
    """What the transform stages: clean one-minute candles plus their five-minute rows.

    ``clean`` holds distinct candles (``symbol``, ``timestamp`` and OHLCV). The
    five-minute rows follow the staging convention: earliest-minute timestamp
    and mean volume. Empty buckets give no row.
    """
    cols = ["symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume"]
    one = clean.withColumn("resolution", F.lit("1min")).select(*cols)
    five = resample(clean, 300).withColumn("resolution", F.lit("5min")).select(*cols)
    return one.unionByName(five)


def multi_resolution(clean: DataFrame, resolutions=CHART_RESOLUTIONS) -> DataFrame:
    """Market-convention candles at several widths, labelled by resolution name."""
    parts = [
        resample(clean, width, label="bucket", volume="sum")
        .withColumn("resolution", F.lit(name))
        .select("symbol", "resolution", "timestamp", "open", "high", "low", "close",
                "volume", "candles")
        for name, width in resolutions
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_version_per_minute(clean: DataFrame) -> DataFrame:
    """One candle per symbol and minute: the smallest (open, high, low, close, volume)."""
    ordered = F.struct(*[F.col(c) for c in ["open", "high", "low", "close", "volume"]])
    return (
        clean.groupBy("symbol", "timestamp")
        .agg(F.min(ordered).alias("_v"), F.count(F.lit(1)).alias("versions"))
        .select("symbol", "timestamp", "_v.open", "_v.high", "_v.low", "_v.close",
                "_v.volume", "versions")
    )
