"""Pairwise correlation of daily returns between symbols, as a blocked matrix product.

Symbols are numbered and cut into blocks of ``block`` symbols. Every return
row is sent to the (block, block) pairs its symbol takes part in, and each
pair of blocks is one pandas task that builds a days x symbols matrix and
computes all its symbol pairs at once. No task ever sees more than two blocks
of symbols, and no per-day list of all symbol pairs is ever formed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleflow.session import ship_code

OUTPUT_SCHEMA = T.StructType([
    T.StructField("symbol_a", T.StringType()),
    T.StructField("symbol_b", T.StringType()),
    T.StructField("days", T.LongType()),
    T.StructField("correlation", T.DoubleType()),
])


def _pairs_of_block(pdf: pd.DataFrame, min_days: int) -> pd.DataFrame:
    wide = pdf.pivot_table(index="day", columns="symbol", values="r", aggfunc="first")
    names = sorted(wide.columns)  # code-point order, same as Spark string order
    mat = wide[names].to_numpy(dtype=float)
    mask = ~np.isnan(mat)
    x = np.where(mask, mat, 0.0)
    rows = []
    for i, a in enumerate(names):
        js = np.arange(i + 1, len(names))
        if len(js) == 0:
            continue
        m = mask[:, [i]] & mask[:, js]
        n = m.sum(axis=0)
        keep = n >= min_days
        if not keep.any():
            continue
        js, m, n = js[keep], m[:, keep], n[keep]
        xa = np.where(m, x[:, [i]], 0.0)
        xb = np.where(m, x[:, js], 0.0)
        ma = xa.sum(axis=0) / n
        mb = xb.sum(axis=0) / n
        da = np.where(m, xa - ma, 0.0)
        db = np.where(m, xb - mb, 0.0)
        cov = (da * db).sum(axis=0)
        va = (da * da).sum(axis=0)
        vb = (db * db).sum(axis=0)
        big = np.finfo(float).max
        flat_a = np.where(m, xa, big).min(axis=0) == np.where(m, xa, -big).max(axis=0)
        flat_b = np.where(m, xb, big).min(axis=0) == np.where(m, xb, -big).max(axis=0)
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = cov / np.sqrt(va * vb)
        corr = np.where(flat_a | flat_b, np.nan, np.clip(corr, -1.0, 1.0))
        for j, nn, cc in zip(js, n, corr):
            rows.append((a, names[j], int(nn), None if np.isnan(cc) else float(cc)))
    return pd.DataFrame(rows, columns=["symbol_a", "symbol_b", "days", "correlation"])


def return_correlation(returns: DataFrame, min_days: int = 30, block: int = 64) -> DataFrame:
    """Pearson correlation of ``r`` for every symbol pair a < b with ``min_days`` common days.

    ``returns`` holds (symbol, day, r) with non-NULL ``r``, one row per symbol and day.
    """
    ship_code()
    symbols = returns.select("symbol").distinct()
    numbered = symbols.withColumn(
        "_blk", F.floor((F.row_number().over(Window.orderBy("symbol")) - 1) / block)
    )
    blocks = numbered.agg(F.max("_blk")).first()[0]
    if blocks is None:
        return returns.sparkSession.createDataFrame([], OUTPUT_SCHEMA)
    nblocks = int(blocks) + 1
    tagged = returns.select("symbol", "day", "r").join(numbered, "symbol")
    other = F.explode(F.sequence(F.lit(0), F.lit(nblocks - 1))).alias("_other")
    spread = tagged.select("*", other).select(
        "symbol", "day", "r", "_blk",
        F.least("_blk", "_other").alias("_bi"),
        F.greatest("_blk", "_other").alias("_bj"),
    )

    def per_block(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = key
        out = _pairs_of_block(pdf, min_days)
        if bi != bj and len(out):
            blk = pdf.drop_duplicates("symbol").set_index("symbol")["_blk"]
            a_blk = out["symbol_a"].map(blk).to_numpy()
            b_blk = out["symbol_b"].map(blk).to_numpy()
            out = out[a_blk != b_blk]
        return out

    return spread.groupBy("_bi", "_bj").applyInPandas(per_block, OUTPUT_SCHEMA)
