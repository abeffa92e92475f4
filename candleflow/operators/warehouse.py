"""Star schema load: dimension members, surrogate keys and facts.

Dimensions are insert-only: an existing member keeps its id forever, and new
members take ids after the current maximum in ascending text order, so a rerun
over the same input gives the same ids. Facts get their keys through left
equi-joins against the (small, size-checked, broadcast) dimensions, so the
large side never shuffles for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleflow.functions.timeparts import year_month
from candleflow.session import checkpoint_root

FACT_VALUES = ["open", "high", "low", "close", "volume"]


def max_member_id(dim: DataFrame) -> int:
    """Largest id in a dimension, 0 when it is empty (one scalar to the driver)."""
    row = dim.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def new_members(values: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL ``key`` values missing from ``dim``, with their new ids.

    Matching is by exact text. A NULL member of the dimension matches nothing
    and blocks nothing. The distinct new values are bounded by the number of
    symbols (or resolutions), so numbering them in one ordered window is cheap.
    """
    base = max_member_id(dim)
    known = dim.select(key).where(F.col(key).isNotNull())
    fresh = (
        values.select(key).where(F.col(key).isNotNull()).distinct()
        .join(known, key, "left_anti")
    )
    order = Window.orderBy(F.col(key))
    numbered = fresh.select(
        (F.lit(base) + F.row_number().over(order)).cast("bigint").alias("id"),
        key,
    )
    # The members are few; a reliable checkpoint (in spark.checkpoint.dir)
    # computes them once and lets the size check and the key joins reuse them.
    checkpoint_root(values.sparkSession)
    return numbered.checkpoint(eager=True)


def member_ids(dim: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Lookup from text to id after a refresh; the smallest id wins a repeated text."""
    current = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias("id"))
    return current.unionByName(new.select(key, "id"))


def attach_keys(
    rows: DataFrame,
    symbol_ids: DataFrame,
    resolution_ids: DataFrame,
) -> DataFrame:
    """Swap ``symbol`` and ``resolution`` text for ``symbol_id`` and ``resolution_id``.

    Left joins: a row whose text has no member keeps a NULL key rather than
    being lost.
    """
    sym = symbol_ids.select(F.col("symbol"), F.col("id").alias("symbol_id"))
    res = resolution_ids.select(F.col("resolution"), F.col("id").alias("resolution_id"))
    return rows.join(sym, "symbol", "left").join(res, "resolution", "left")


def with_year_month(df: DataFrame, col: str = "timestamp") -> DataFrame:
    return df.withColumn("year_month", year_month(F.col(col)))


def pending(staged: DataFrame) -> DataFrame:
    """Staged rows awaiting load; a NULL flag is never pending."""
    return staged.where(F.col("isloaded") == F.lit(False))


def flags_after_load(staged: DataFrame) -> DataFrame:
    """Load flags once pending rows are loaded: false becomes true, the rest stay."""
    flag = F.when(F.col("isloaded") == F.lit(False), F.lit(True)).otherwise(F.col("isloaded"))
    return staged.select("id", flag.alias("isloaded"))


def load_facts(
    staged: DataFrame,
    dim_symbols: DataFrame,
    dim_resolutions: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan one warehouse load.

    Returns ``(new_symbols, new_resolutions, facts)``: the members to append
    first (taken from all staged rows, loaded or not) and one fact per pending
    staged row with its surrogate keys and ``year_month``.
    """
    new_sym = new_members(staged, dim_symbols, "symbol")
    new_res = new_members(staged, dim_resolutions, "resolution")
    sym_ids = member_ids(dim_symbols, new_sym, "symbol")
    res_ids = member_ids(dim_resolutions, new_res, "resolution")
    facts = attach_keys(pending(staged), sym_ids, res_ids)
    facts = with_year_month(facts).select(
        F.col("id").alias("staged_id"), "symbol_id", "resolution_id",
        *FACT_VALUES, "timestamp", "year_month",
    )
    return new_sym, new_res, facts


def key_rows(
    rows: DataFrame,
    dim_symbols: DataFrame,
    dim_resolutions: DataFrame,
    members: DataFrame | None = None,
) -> DataFrame:
    """Key transformed rows directly (no staging): members from the rows themselves.

    ``members`` may give the (symbol, resolution) pairs of ``rows`` more cheaply
    than ``rows`` itself; they are reduced to distinct pairs in one pass and
    checkpointed, and both dimensions are refreshed from that small table.
    """
    checkpoint_root(rows.sparkSession)
    pairs = (members if members is not None else rows).select("symbol", "resolution")
    pairs = pairs.distinct().checkpoint(eager=True)
    new_sym = new_members(pairs, dim_symbols, "symbol")
    new_res = new_members(pairs, dim_resolutions, "resolution")
    keyed = attach_keys(
        rows,
        member_ids(dim_symbols, new_sym, "symbol"),
        member_ids(dim_resolutions, new_res, "resolution"),
    )
    return with_year_month(keyed)


def resolve_fact_keys(
    facts: DataFrame,
    dim_symbols: DataFrame,
    dim_resolutions: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Facts with the dimension texts for their surrogate keys."""
    sym = dim_symbols.select(F.col("id").alias("symbol_id"), "symbol")
    res = dim_resolutions.select(F.col("id").alias("resolution_id"), "resolution")
    return facts.join(sym, "symbol_id", how).join(res, "resolution_id", how)


def fact_series(
    facts: DataFrame,
    dim_symbols: DataFrame,
    dim_resolutions: DataFrame,
) -> DataFrame:
    """One clean candle per symbol, resolution and time.

    Facts need both keys resolved and finite-or-infinite, non-NULL, non-NaN
    prices; of repeated loads of one candle the fact with the smallest id wins.
    """
    named = resolve_fact_keys(facts, dim_symbols, dim_resolutions)
    priced = named
    for c in ["open", "high", "low", "close"]:
        priced = priced.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    first = F.min(F.struct("id", *FACT_VALUES))
    return (
        priced.groupBy("symbol", "resolution", "timestamp")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
        .select(
            "symbol", "resolution", "timestamp",
            F.col("_f.id").alias("fact_id"),
            *[F.col(f"_f.{c}").alias(c) for c in FACT_VALUES],
            "copies",
        )
    )


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks; present columns keep their values.

    Staging defaults are ``isloaded`` false and ``create_time`` the run time;
    audit rows default ``server_id`` to the extract stage.
    """
    missing = {k: (v if hasattr(v, "alias") else F.lit(v)) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def numbered_rows(rows: DataFrame, first_id: int) -> DataFrame:
    """``rows`` with an ``id`` counted up from ``first_id``, the same for the same rows.

    Rows are numbered within each symbol and month; only the counts of those
    groups are added up in one place.
    """
    group = ["year_month", "symbol"]
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("year_month").alias("_month"), F.col("symbol").alias("_symbol"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    order = Window.partitionBy(*group).orderBy("resolution", "timestamp", "open", "high", "low", "close", "volume")
    placed = rows.withColumn("_at", F.row_number().over(order)).join(
        starts, F.col("year_month").eqNullSafe(F.col("_month")) & F.col("symbol").eqNullSafe(F.col("_symbol"))
    )
    number = F.lit(first_id) + F.col("_start") + F.col("_at") - 1
    return placed.withColumn("id", number.cast("bigint")).drop("_at", "_start", "_month", "_symbol")
