"""Physical plans: lookups broadcast, filters and columns reach the scan, Python only where needed."""

from __future__ import annotations

import pytest

from candleflow.plans import facts, landing, warehouse
from tests.conftest import tables_dir

PYTHON_NODES = ["MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_warehouse_load_broadcasts_dimensions_and_pushes_flag(spark):
    plan = _plan(warehouse.warehouse_load(spark, tables_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin") >= 2
    scan = [line for line in plan.split("\n") if "staged_candles" in line and "PushedFilters" in line][0]
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "isloaded" in pushed and "IsNotNull(isloaded)" in pushed


def test_cleaning_reads_only_needed_columns(spark):
    plan = _plan(landing.clean_landing_rows(spark, tables_dir("sf0.01")))
    read = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "note" not in read and "line:" not in read


def test_range_read_pushes_time_bounds(spark):
    plan = _plan(warehouse.candle_range_read(spark, tables_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp,1388534400)" in plan
    assert "LessThan(timestamp,1767225600)" in plan


@pytest.mark.parametrize("job", [
    landing.clean_landing_rows, landing.transform_landing_batch, landing.detect_gaps,
    warehouse.warehouse_load, facts.fact_series, facts.sma, facts.candlestick_patterns,
    facts.daily_returns_volatility,
])
def test_no_python_in_jvm_jobs(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.01")))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_indicator_scan_uses_vectorised_python(spark):
    plan = _plan(facts.ema(spark, tables_dir("sf0.01")))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_filling_gaps_parses_the_lines_once(spark):
    filled = landing.fill_gaps(spark, tables_dir("sf0.001"))
    assert not [f for f in filled.inputFiles() if "landing_candles" in f]
