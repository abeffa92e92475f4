"""Order-dependent work on long time series without one task per series.

A naive ``Window.partitionBy(symbol)`` puts a whole series into one task, and
one symbol can hold a large share of all rows. These operators instead
partition each series into UTC-day chunks (a one-minute series has at most
1,440 rows per day), do the ordered work inside a chunk, and stitch chunks
together through a small per-chunk summary table (one row per series and day).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleflow.functions.timeparts import day_number
from candleflow.session import ship_code

CHUNK = "_chunk"


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` with NULL equal to NULL, keeping one copy of the keys.

    Series keys come from data (a dimension text may be NULL); a plain
    equi-join would drop such rows' day-to-day links.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def _chunked(df: DataFrame, order: str, chunk: Column | None) -> DataFrame:
    return df.withColumn(CHUNK, chunk if chunk is not None else day_number(F.col(order)))


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    cols: list[str] = (),
    prefix: str = "prev_",
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<c>``: the previous row of the same series.

    ``order`` must be unique within a series and ``keys`` non-NULL. Rows are
    ordered within (series, day); the first row of a day takes its previous
    values from the last row of the series' latest earlier day, found by a
    window over the per-day tails only.
    """
    cols = list(cols)
    carried = [order, *cols]
    c = _chunked(df, order, chunk)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order)
    marked = c.withColumns({
        **{f"_lag_{x}": F.lag(x).over(w) for x in carried},
        "_is_first": F.row_number().over(w) == 1,
        "_is_last": F.lead(order).over(w).isNull(),
    })
    tails = marked.where("_is_last").select(
        *keys, CHUNK, F.struct(*[F.col(x) for x in carried]).alias("_tail")
    )
    heads = tails.select(
        *keys, CHUNK,
        F.lag("_tail").over(Window.partitionBy(*keys).orderBy(CHUNK)).alias("_before"),
    )
    joined = join_on_keys(marked, heads, [*keys, CHUNK])
    out = joined.withColumns({
        f"{prefix}{x}": F.when(F.col("_is_first"), F.col(f"_before.{x}"))
        .otherwise(F.col(f"_lag_{x}"))
        for x in carried
    })
    return out.drop(*[f"_lag_{x}" for x in carried], "_is_first", "_is_last", "_before", CHUNK)


def with_index(
    df: DataFrame, keys: list[str], order: str, chunk: Column | None = None
) -> DataFrame:
    """Add ``_idx``: the 1-based position of each row in its series by ``order``.

    Positions within a day come from ``row_number``; each day's offset is the
    running row count of the series' earlier days, computed on per-day counts.
    """
    c = _chunked(df, order, chunk)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order)
    numbered = c.withColumn("_pos", F.row_number().over(w))
    counts = c.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        join_on_keys(numbered, offsets, [*keys, CHUNK])
        .withColumn("_idx", (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_off", "_pos", CHUNK)
    )


def rolling_mean(
    indexed: DataFrame,
    keys: list[str],
    value: str,
    n: int,
    out: str,
    block: int = 8192,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it (by ``_idx``).

    NULL while fewer than ``n`` rows exist. Series are cut into blocks of
    ``block`` consecutive rows; each block also receives the last ``n - 1`` rows
    of the block before it, so every frame is complete inside one block.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    size = max(block, n)
    blk = F.floor((F.col("_idx") - 1) / size)
    base = indexed.withColumns({"_blk": blk, "_halo": F.lit(False)})
    halo = (
        indexed.where(F.pmod(F.col("_idx") - 1, F.lit(size)) >= size - (n - 1))
        .withColumns({"_blk": blk + 1, "_halo": F.lit(True)})
    ) if n > 1 else None
    both = base.unionByName(halo) if halo is not None else base
    frame = Window.partitionBy(*keys, "_blk").orderBy("_idx").rowsBetween(-(n - 1), 0)
    result = both.withColumns({
        "_cnt": F.count(F.col(value)).over(frame),
        "_avg": F.avg(F.col(value)).over(frame),
    }).where(~F.col("_halo"))
    return result.withColumn(out, F.when(F.col("_cnt") == n, F.col("_avg"))).drop(
        "_cnt", "_avg", "_blk", "_halo"
    )


def ewm_zero_start(x: np.ndarray, alpha: float) -> np.ndarray:
    """y_j = (1 - alpha) * y_{j-1} + alpha * x_j with y_0 = 0, for j = 1..len(x)."""
    if len(x) == 0:
        return x.astype(float)
    s = pd.Series(np.concatenate([[0.0], x.astype(float)]))
    return s.ewm(alpha=alpha, adjust=False).mean().to_numpy()[1:]


def _fold(field: str, alpha: float):
    """``acc * (1 - alpha) + alpha * row.field``, the smoothing step for ``F.aggregate``."""
    return lambda acc, row: acc * (1.0 - alpha) + alpha * row[field]


def exponential_scan(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    alpha: float,
    seed_with_first: bool,
    chunk: Column | None = None,
) -> DataFrame:
    """Exponential smoothing of each column in ``values`` along every series.

    For each value column ``x`` adds ``_ema_x`` with e_j = e_{j-1} + alpha *
    (x_j - e_{j-1}); the series starts from its first value when
    ``seed_with_first`` and from 0 otherwise. Also adds ``_idx``, the 1-based
    row position in the series.

    The recursion is linear, so it runs as a parallel scan: each (series, day)
    chunk is smoothed from a zero start in a vectorised pandas task; a small
    per-series pass over the chunk summaries carries the state from day to day;
    and each row adds its chunk's carried state decayed by its position.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be in (0, 1]")
    ship_code()
    c = _chunked(df, order, chunk)
    decay = 1.0 - alpha
    group_cols = [*keys, CHUNK]
    local_fields = [
        T.StructField("_pos", T.LongType()),
        T.StructField("_n", T.LongType()),
        *[T.StructField(f"_z_{v}", T.DoubleType()) for v in values],
        *[T.StructField(f"_x0_{v}", T.DoubleType()) for v in values],
    ]
    local_schema = T.StructType(list(c.schema.fields) + local_fields)
    out_cols = [f.name for f in local_schema.fields]

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows are sorted by (series, day, order); smooth every chunk from zero.
        pdf = pdf.reset_index(drop=True)
        starts = np.ones(len(pdf), dtype=bool)
        if len(pdf) > 1:
            same = np.ones(len(pdf) - 1, dtype=bool)
            for g in group_cols:
                col = pdf[g].to_numpy()
                same &= (col[1:] == col[:-1]) | (pd.isna(col[1:]) & pd.isna(col[:-1]))
            starts[1:] = ~same
        gid = np.cumsum(starts) - 1
        grouped = pdf.groupby(gid, sort=False)
        pos = grouped.cumcount().to_numpy(dtype="int64") + 1
        pdf["_pos"] = pos
        pdf["_n"] = grouped[group_cols[0]].transform("size").to_numpy(dtype="int64")
        weight = decay ** pos
        for v in values:
            x = pdf[v].astype(float)
            seeded = x.groupby(gid).ewm(alpha=alpha, adjust=False).mean()
            seeded = seeded.reset_index(level=0, drop=True).sort_index().to_numpy()
            first = x.groupby(gid).transform("first").to_numpy()
            # A zero-started smoothing is the first-seeded one minus the decayed seed.
            pdf[f"_z_{v}"] = seeded - weight * first
            pdf[f"_x0_{v}"] = first
        return pdf[out_cols]

    def smooth_partition(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            tail = np.ones(len(pdf), dtype=bool)
            for g in group_cols:
                col = pdf[g]
                last = col.iloc[-1]
                tail &= col.isna().to_numpy() if pd.isna(last) else (col == last).to_numpy()
            # The last chunk of a batch may continue in the next batch.
            carry = pdf[tail]
            if (~tail).any():
                yield smooth(pdf[~tail])
        if carry is not None and len(carry):
            yield smooth(carry)

    local = (
        c.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, order)
        .mapInPandas(smooth_partition, local_schema)
    )

    # Per-day summaries on the JVM: each day's rows sorted and folded from a
    # zero start. A day holds one series' rows of one day, so it is small.
    days = c.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct(order, *values))).alias("_rows")
    )
    summary = days.select(
        *group_cols,
        F.size("_rows").cast("long").alias("_n"),
        *[
            F.aggregate("_rows", F.lit(0.0), _fold(v, alpha)).alias(f"_z_{v}")
            for v in values
        ],
        *[F.element_at("_rows", 1)[v].cast("double").alias(f"_x0_{v}") for v in values],
    )
    key_fields = [f for f in c.schema.fields if f.name in keys]
    carry_schema = T.StructType(
        key_fields
        + [T.StructField(CHUNK, c.schema[CHUNK].dataType), T.StructField("_off", T.LongType())]
        + [T.StructField(f"_s_{v}", T.DoubleType()) for v in values]
    )

    def carry_sorted(batches):
        # Summaries arrive sorted by (series, day): one pass carries each
        # series' state from day to day and restarts it at the next series.
        current, offset = None, 0
        state = dict.fromkeys(values, 0.0)
        for pdf in batches:
            n = len(pdf)
            series = list(zip(*[pdf[k].tolist() for k in keys]))
            counts = pdf["_n"].to_numpy(dtype="int64")
            z = {v: pdf[f"_z_{v}"].to_numpy(dtype=float) for v in values}
            x0 = {v: pdf[f"_x0_{v}"].to_numpy(dtype=float) for v in values}
            offsets = np.empty(n, dtype="int64")
            starts = {v: np.empty(n) for v in values}
            for i in range(n):
                if series[i] != current:
                    current, offset = series[i], 0
                    for v in values:
                        state[v] = float(x0[v][i]) if seed_with_first else 0.0
                offsets[i] = offset
                offset += int(counts[i])
                for v in values:
                    starts[v][i] = state[v]
                    state[v] = z[v][i] + decay ** counts[i] * state[v]
            out = pdf[[*keys, CHUNK]].copy()
            out["_off"] = offsets
            for v in values:
                out[f"_s_{v}"] = starts[v]
            yield out

    carried = (
        summary.repartition(*keys)
        .sortWithinPartitions(*keys, CHUNK)
        .mapInPandas(carry_sorted, carry_schema)
    )
    joined = join_on_keys(local, carried, [*keys, CHUNK])
    result = joined.withColumns({
        **{
            f"_ema_{v}": F.col(f"_z_{v}") + F.pow(F.lit(decay), F.col("_pos")) * F.col(f"_s_{v}")
            for v in values
        },
        "_idx": F.col("_off") + F.col("_pos"),
    })
    drop = ["_pos", "_n", "_off", CHUNK] + [
        f"_{p}_{v}" for v in values for p in ("z", "x0", "s")
    ]
    return result.drop(*drop)


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` along each series by ``order`` (inclusive).

    ``order`` must be unique within a series. Sums inside (series, day) chunks
    come from a window; each chunk adds the total of the series' earlier chunks.
    """
    c = _chunked(df, order, chunk)
    w = Window.partitionBy(*keys, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    inner = c.withColumn("_in", F.sum(value).over(w))
    totals = c.groupBy(*keys, CHUNK).agg(F.sum(value).alias("_tot"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, CHUNK, F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    return (
        join_on_keys(inner, offsets, [*keys, CHUNK])
        .withColumn(out, F.col("_off") + F.col("_in"))
        .drop("_in", "_off", CHUNK)
    )
