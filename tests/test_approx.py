"""Approximate statistics stay within their stated error against exact answers."""

from __future__ import annotations

import numpy as np
import pytest

from candleflow.plans import facts, warehouse
from tests.conftest import duckdb_result, tables_dir
from candleflow.plans.reference_sql import APPROX_ACTIVE_SYMBOLS_EXACT


def _rank_ok(sorted_values: np.ndarray, value: float, q: float) -> bool:
    n = len(sorted_values)
    positions = np.nonzero(sorted_values == value)[0] + 1
    return len(positions) > 0 and bool(np.any(np.abs(positions - q * n) <= 0.01 * n + 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_close_quantiles_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    got = warehouse.approx_close_quantiles(spark, folder).toPandas().set_index("symbol")
    series = facts.fact_series(spark, folder).where("resolution = '1min'").select("symbol", "close").toPandas()
    for sym, grp in series.groupby("symbol"):
        closes = np.sort(grp["close"].to_numpy())
        row = got.loc[sym]
        assert row["rows"] == len(closes)
        for col, q in [("q01", 0.01), ("q50", 0.5), ("q99", 0.99)]:
            assert _rank_ok(closes, row[col], q), (sym, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_latency_within_rank_error(spark, scale):
    folder = tables_dir(scale)
    got = warehouse.approx_load_latency(spark, folder).toPandas().set_index("day")
    staged = spark.read.parquet(f"{folder}/staged_candles.parquet").where(
        "resolution = '1min' AND create_time IS NOT NULL"
    ).selectExpr(
        "date_from_unix_date(cast(floor(timestamp / 86400) as int)) AS day",
        "unix_seconds(create_time) - timestamp AS lat",
    ).toPandas()
    for day, grp in staged.groupby("day"):
        lats = np.sort(grp["lat"].to_numpy())
        row = got.loc[day]
        assert row["rows"] == len(lats)
        assert _rank_ok(lats, row["p50"], 0.5) and _rank_ok(lats, row["p95"], 0.95)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_symbols_within_error(spark, scale):
    folder = tables_dir(scale)
    got = warehouse.approx_active_symbols(spark, folder).toPandas().set_index("year_month")
    exact = duckdb_result(APPROX_ACTIVE_SYMBOLS_EXACT, folder).set_index("year_month")
    assert set(got.index) == set(exact.index)
    for ym, row in exact.iterrows():
        est = got.loc[ym]
        assert est["facts"] == row["facts"]
        true = int(row["symbols"])
        if true < 20:
            assert abs(est["symbols"] - true) <= 1
        else:
            assert abs(est["symbols"] - true) <= round(0.05 * true)
