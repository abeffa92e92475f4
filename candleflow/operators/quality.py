"""Integrity checks on the catalog, staging and warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.operators.series import join_on_keys

SYMBOL_FORM = r"^[A-Za-z0-9]+:[A-Za-z0-9_]+$"
MAX_NAME_LENGTH = 100


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """Catalog rows with stray white space, a malformed symbol, or listed twice."""
    trimmed = F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", "")
    first_id = Window.partitionBy("_trimmed")
    c = catalog.withColumn("_trimmed", trimmed).withColumn(
        "_first", F.min("id").over(first_id)
    )
    checks = [
        ("untrimmed", F.col("_trimmed") != F.col("symbol")),
        ("bad_form", ~F.col("_trimmed").rlike(SYMBOL_FORM)),
        ("duplicate", F.col("id") > F.col("_first")),
    ]
    parts = [
        c.where(cond).select("id", "symbol", F.lit(name).alias("problem")) for name, cond in checks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _not_nan(*cols: str) -> Column:
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return ok


def ohlc_flags(facts: DataFrame) -> DataFrame:
    """Facts whose prices contradict each other, with negative volume or off the minute grid."""
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    flags = {
        "low_above_body": _not_nan("low", "open", "close") & (l > F.least(o, c)),
        "high_below_body": _not_nan("high", "open", "close") & (h < F.greatest(o, c)),
        "low_above_high": _not_nan("low", "high") & (l > h),
        "negative_volume": _not_nan("volume") & (v < 0),
        "off_grid": F.col("timestamp").isNotNull() & (F.pmod(F.col("timestamp"), F.lit(60)) != 0),
    }
    out = facts.select("id", *[_true(cond).alias(k) for k, cond in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return out.where(any_flag)


def key_problems(facts: DataFrame, dim_symbols: DataFrame, dim_resolutions: DataFrame) -> DataFrame:
    """Facts with NULL or dangling surrogate keys, or repeating an earlier fact's key."""
    f = facts.select("id", "symbol_id", "resolution_id", "timestamp")
    judged, kinds = f, []
    for name, dim in [("symbol_id", dim_symbols), ("resolution_id", dim_resolutions)]:
        known = dim.select(F.col("id").alias(name)).distinct().withColumn(f"_{name}", F.lit(True))
        judged = judged.join(known, name, "left")
        kinds.append(F.when(F.col(name).isNull(), F.lit(f"null_{name}")).when(
            F.col(f"_{name}").isNull(), F.lit(f"orphan_{name}")))
    broken = judged.select(F.explode(F.array_compact(F.array(*kinds))).alias("kind"), "id")
    # The first id per key comes from a partial aggregation (copies of one
    # candle collapse before the shuffle); grouping and the NULL-safe join
    # back both treat NULL keys as equal, as the check requires.
    key = ["symbol_id", "resolution_id", "timestamp"]
    firsts = f.groupBy(*key).agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    dup = (
        join_on_keys(f, firsts.where(F.col("_n") > 1).drop("_n"), key, "inner")
        .where(F.col("id") > F.col("_first"))
        .select(F.lit("duplicate_candle").alias("kind"), "id")
    )
    return broken.unionByName(dup)


def constraint_check(staged: DataFrame, lower: int | None = None, upper: int | None = None) -> DataFrame:
    """Each staged row with its first failing staging rule, NULL when accepted."""
    ts = F.col("timestamp")
    out_of_range = F.lit(False)
    if lower is not None:
        out_of_range = out_of_range | (ts < F.lit(lower))
    if upper is not None:
        out_of_range = out_of_range | (ts >= F.lit(upper))
    reason = (
        F.when(F.col("symbol").isNull(), F.lit("null_symbol"))
        .when(F.char_length("symbol") > MAX_NAME_LENGTH, F.lit("long_symbol"))
        .when(_true(F.char_length("resolution") > MAX_NAME_LENGTH), F.lit("long_resolution"))
        .when(ts.isNull(), F.lit("null_timestamp"))
        .when(out_of_range, F.lit("out_of_range"))
    )
    return staged.withColumn("reject_reason", reason)


CANDLE_TUPLE = ["symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume"]


def replays(staged: DataFrame) -> DataFrame:
    """Staged rows repeating an earlier staged candle: id, first id of the group, flag.

    Candles match on every field with NULL equal to NULL and NaN equal to NaN;
    rows are ordered by (create_time, id) with a NULL time last. The first row
    of each group comes from a partial aggregation, so however many copies one
    candle has, they collapse before the shuffle; the join back is NULL-safe.
    """
    first = F.min(F.struct(F.col("create_time").isNull().alias("_late"), "create_time", "id"))
    groups = (
        staged.groupBy(*CANDLE_TUPLE)
        .agg(first["id"].alias("first_id"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return (
        join_on_keys(staged, groups, CANDLE_TUPLE, "inner")
        .where(F.col("id") != F.col("first_id"))
        .select("id", "first_id", "isloaded")
    )
