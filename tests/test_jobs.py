"""Jobs that write: reruns add nothing, streams agree with batch, restarts resume."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from candleflow.functions.parsing import file_name_valid
from candleflow.operators import cleaning, resample
from candleflow.plans import landing, runs, streams, warehouse
from candleflow.sources import landing as landing_files
from candleflow.sources.tables import SCHEMAS, read_table
from candleflow.streaming import gaps
from tests.conftest import assert_same_rows, tables_dir

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_transform_rerun_stages_nothing_twice(spark, work_dir):
    folder = tables_dir("sf0.001")
    lines = read_table(spark, folder, "landing_candles")
    listing = read_table(spark, folder, "landing_files")
    paths = {k: os.path.join(work_dir, k) for k in ["staging", "consumed", "audit"]}
    first = runs.run_transform(spark, lines, listing, paths["staging"], paths["consumed"], paths["audit"], 1, NOW)
    n = first["staged"].count()
    assert n == resample.staged_rows(cleaning.clean_candles(lines)).count()
    again = runs.run_transform(spark, lines, listing, paths["staging"], paths["consumed"], paths["audit"], 1, NOW)
    assert again["staged"].count() == n
    later = runs.run_transform(spark, lines, listing, paths["staging"], paths["consumed"], paths["audit"], 2, NOW)
    assert later["staged"].count() == 0
    assert spark.read.parquet(paths["staging"]).count() == n
    assert spark.read.parquet(paths["audit"]).where("run_id = 1").count() > 0


def test_warehouse_load_twice_adds_nothing(spark, work_dir):
    folder = tables_dir("sf0.001")
    staged = read_table(spark, folder, "staged_candles")
    dim_s = read_table(spark, folder, "dim_symbols")
    dim_r = read_table(spark, folder, "dim_resolutions")
    paths = {k: os.path.join(work_dir, k) for k in ["dims", "facts", "loads"]}
    facts = runs.run_warehouse_load(spark, staged, paths["dims"], paths["facts"], paths["loads"], 1, NOW,
                                    dim_s, dim_r)
    expected = warehouse.warehouse_load(spark, folder)
    assert_same_rows(facts.select(*expected.columns), expected.toPandas())
    second = runs.run_warehouse_load(spark, staged, paths["dims"], paths["facts"], paths["loads"], 2, NOW,
                                     dim_s, dim_r)
    assert second.count() == 0
    assert spark.read.parquet(paths["dims"] + "/symbol").where("load_id = 2").count() == 0
    flags = runs.loaded_flags(staged, spark.read.parquet(paths["loads"]))
    assert flags.where(F.col("isloaded") == F.lit(False)).count() == 0


def test_new_members_are_found_in_one_pass(spark, work_dir):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [("A", "1min"), ("A", "5min"), ("B", "1min"), ("B", None), (None, "1min"), ("A", "1min")]
    staged = spark.createDataFrame(rows, "symbol string, resolution string").repartition(2).mapInArrow(counted, "symbol string, resolution string")
    dims = runs.refresh_dimensions(spark, staged, os.path.join(work_dir, "dims"), 1, NOW)
    assert seen.value == len(rows)
    assert {(r.symbol, r.id) for r in dims["symbol"].collect()} == {("A", 1), ("B", 2)}
    assert {(r.resolution, r.id) for r in dims["resolution"].collect()} == {("1min", 1), ("5min", 2)}


def test_month_layout_prunes_months(spark, work_dir):
    folder = tables_dir("sf0.001")
    facts = read_table(spark, folder, "fact_candles").withColumn(
        "year_month", F.expr("cast(year(date_from_unix_date(cast(floor(timestamp / 86400) as int))) * 100 + "
                             "month(date_from_unix_date(cast(floor(timestamp / 86400) as int))) as int)"))
    path = os.path.join(work_dir, "facts")
    runs.write_month_partitions(facts, path)
    row = facts.where("symbol_id is not null and resolution_id is not null").first()
    got = runs.read_candle_range(spark, path, row.symbol_id, row.resolution_id, row.timestamp, row.timestamp + 3600)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year_month" in plan
    assert got.where(F.col("id") == row.id).count() == 1


def test_streams_equal_batch(spark, work_dir):
    folder = tables_dir("sf0.001")
    assert_same_rows(streams.stream_dedup(spark, folder, os.path.join(work_dir, "d")),
                     landing.clean_landing_rows(spark, folder).toPandas())
    assert_same_rows(streams.stream_ingest(spark, folder, os.path.join(work_dir, "i")),
                     landing.transform_landing_batch(spark, folder).toPandas())
    batch = landing.resample_ohlcv(spark, folder).withColumnRenamed("bucket", "window_start")
    assert_same_rows(streams.stream_resample(spark, folder, os.path.join(work_dir, "r")),
                     batch.drop("candles").toPandas())
    assert_same_rows(streams.stream_gap_alerts(spark, folder, os.path.join(work_dir, "g")),
                     landing.detect_gaps(spark, folder).toPandas())
    assert_same_rows(streams.stream_warehouse_load(spark, folder, os.path.join(work_dir, "w")),
                     warehouse.warehouse_load(spark, folder).toPandas())


def test_gap_alerts_resume_without_repeats(spark, work_dir):
    """Two arrivals on one checkpoint alert each gap once."""
    from candleflow.streaming import gaps as gap_stream

    cols = "file_name string, line int, c string, h string, l string, o string, t string, v string, note string"
    src = os.path.join(work_dir, "src")
    name = "DEMO-AAA_1_2.csv"
    first = [(name, i, "1", "1", "1", "1", str(1667260800 + m * 60), "1", None) for i, m in enumerate([0, 1, 5])]
    second = [(name, i, "1", "1", "1", "1", str(1667260800 + m * 60), "1", None) for i, m in enumerate([6, 9])]
    ckpt = os.path.join(work_dir, "state")

    def run():
        q = (spark.readStream.schema(cols).parquet(src).writeStream
             .foreachBatch(gap_stream.gap_alert_batch(ckpt))
             .option("checkpointLocation", os.path.join(ckpt, "ckpt"))
             .trigger(availableNow=True).start())
        q.awaitTermination()

    spark.createDataFrame(first, cols).write.mode("append").parquet(src)
    run()
    spark.createDataFrame(second, cols).write.mode("append").parquet(src)
    run()
    run()
    got = sorted((r.gap_from, r.gap_to, r.missing) for r in gap_stream.read_alerts(spark, ckpt).collect())
    base = 1667260800
    assert got == [(base + 120, base + 240, 3), (base + 420, base + 480, 2)]


def test_ingest_reads_csv_landing_files_and_archives(spark, work_dir):
    landing_dir = os.path.join(work_dir, "landing")
    archive = os.path.join(work_dir, "archive")
    os.makedirs(landing_dir)
    # Landing files made up for the test, with two column orders.
    with open(os.path.join(landing_dir, "DEMO-AAA_1667261940_1667261760.csv"), "w") as f:
        f.write("c,h,l,o,t,v\n101,102,99,100,1667260800,10\n")
    with open(os.path.join(landing_dir, "DEMO-AAA_1667261940_1667260860.csv"), "w") as f:
        f.write("t,o,h,l,c,v\n1667260860,101,104,100,103,20\n")
    staging = os.path.join(work_dir, "staging")
    ckpt = os.path.join(work_dir, "ckpt")
    from candleflow.streaming import landing as ls

    streams.run_ingest(spark, landing_dir, staging, ckpt, fmt="csv", archive_dir=archive).awaitTermination()
    ls.finish(spark, ckpt)
    streams.run_ingest(spark, landing_dir, staging, ckpt, fmt="csv", archive_dir=archive).awaitTermination()
    rows = streams.read_staging(spark, staging).collect()
    assert sorted((r.resolution, r.timestamp) for r in rows) == [
        ("1min", 1667260800), ("1min", 1667260860), ("5min", 1667260800)]
    assert {r.symbol for r in rows} == {"DEMO-AAA"}
    archived = sorted(f for _, _, fs in os.walk(archive) for f in fs if f.endswith(".csv"))
    assert archived == ["DEMO-AAA_1667261940_1667260860.csv", "DEMO-AAA_1667261940_1667261760.csv"]
    five = [r for r in rows if r.resolution == "5min"][0]
    assert (five.open, five.high, five.low, five.close, five.volume) == (100.0, 104.0, 99.0, 103.0, 15.0)
    assert not [f for f in os.listdir(landing_dir) if f.endswith(".csv")]


def test_transform_logs_skipped_files(spark, work_dir):
    cols = "file_name string, line int, c string, h string, l string, o string, t string, v string, note string"
    lines = spark.createDataFrame([("A-B_1_2.csv", 1, "1", "1", "1", "1", "60", "1", None)], cols)
    listing = spark.createDataFrame(
        [("A-B_1_2.csv", 10, None), ("A-B_3_4.csv", 10, None), ("notes-1.csv", 5, None)],
        "file_name string, size_bytes bigint, modified_at timestamp",
    )
    paths = {k: os.path.join(work_dir, k) for k in ["staging", "consumed", "audit"]}
    out = runs.run_transform(spark, lines, listing, paths["staging"], paths["consumed"], paths["audit"], 7, NOW)
    assert [r.file_name for r in out["unreadable"].collect()] == ["A-B_3_4.csv"]
    assert [r.file_name for r in out["bad_names"].collect()] == ["notes-1.csv"]
    messages = {r.message for r in spark.read.parquet(paths["audit"]).collect()}
    assert "file A-B_3_4.csv ignored" in messages and "2 rows of A-B saved to staging" in messages
    consumed = {r.file_name for r in spark.read.parquet(paths["consumed"]).collect()}
    assert consumed == {"A-B_1_2.csv"}


def test_quarantine_and_constraint_splits(spark, work_dir):
    folder = tables_dir("odd")
    lines = read_table(spark, folder, "landing_candles")
    runs.write_quarantine(lines, os.path.join(work_dir, "clean"), os.path.join(work_dir, "rejected"))
    clean = spark.read.parquet(os.path.join(work_dir, "clean"))
    rejected = spark.read.parquet(os.path.join(work_dir, "rejected"))
    assert clean.count() == landing.clean_landing_rows(spark, folder).count()
    assert rejected.count() == landing.rejected_landing_lines(spark, folder).count()
    staged = read_table(spark, folder, "staged_candles")
    runs.split_staged(staged, os.path.join(work_dir, "ok"), os.path.join(work_dir, "bad"), upper=1700000000)
    ok = spark.read.parquet(os.path.join(work_dir, "ok"))
    bad = spark.read.parquet(os.path.join(work_dir, "bad"))
    assert ok.count() + bad.count() == staged.count()
    assert bad.where("reject_reason IS NULL").count() == 0
    assert ok.where("timestamp >= 1700000000").count() == 0


def test_csv_export_one_folder_per_label(spark, work_dir):
    folder = tables_dir("sf0.001")
    rows = landing.transformed_csv_export(spark, folder)
    path = os.path.join(work_dir, "export")
    runs.export_csv(rows, path)
    labels = {r.label for r in rows.select("label").distinct().collect()}
    folders = {d[len("label="):] for d in os.listdir(path) if d.startswith("label=")}
    assert folders == labels
    back = spark.read.option("header", True).csv(path)
    assert back.count() == rows.count()
    assert "_c0" not in back.columns and "index" not in back.columns


def test_extract_round_rerun_lands_nothing_twice(spark, work_dir):
    folder = tables_dir("sf0.001")
    answers = read_table(spark, folder, "api_responses")
    paths = {k: os.path.join(work_dir, k) for k in ["landing", "ledger", "audit"]}
    landed = runs.run_extract_round(spark, answers, paths["landing"], paths["ledger"], paths["audit"], 1, NOW)
    n = landed.count()
    runs.run_extract_round(spark, answers, paths["landing"], paths["ledger"], paths["audit"], 1, NOW)
    back = spark.read.option("header", True).csv(paths["landing"])
    assert back.count() == n
    ledger_rows = spark.read.parquet(paths["ledger"])
    from candleflow.plans import extract

    assert ledger_rows.count() == extract.route_fetch_status(spark, folder).count()
    failures = extract.fetch_failures(spark, folder).count()
    logged = spark.read.parquet(paths["audit"]).where("message LIKE 'request %'").count()
    assert logged == failures


def test_two_extract_rounds_neither_overlap_nor_skip(spark, work_dir):
    from candleflow.sources.tables import read_catalog_csv, read_ledger

    # A catalog made up for the test.
    catalog_path = os.path.join(work_dir, "symbols.csv")
    with open(catalog_path, "w") as f:
        f.write("id,symbol\n1,DEMO:AAA\n2,DEMO:BBB\n")

    def factory():
        # A made-up provider for the test: every minute of the range, one price.
        def call(symbol, resolution, start, end):
            times = list(range(-(-start // 60) * 60, end + 1, 60))
            if not times:
                return {"s": "no_data"}
            n = len(times)
            return {"s": "ok", "t": times, "o": [1.0] * n, "h": [1.0] * n, "l": [1.0] * n,
                    "c": [1.0] * n, "v": [1.0] * n}
        return call

    paths = {k: os.path.join(work_dir, k) for k in ["ledger", "landing", "audit"]}
    catalog = read_catalog_csv(spark, catalog_path)
    first_now, second_now = 1_700_000_000, 1_700_000_600
    runs.run_incremental_extract(spark, catalog, paths["ledger"], factory, paths["landing"],
                                 paths["audit"], 1, first_now)
    runs.run_incremental_extract(spark, catalog, paths["ledger"], factory, paths["landing"],
                                 paths["audit"], 2, second_now)
    led = read_ledger(spark, paths["ledger"]).orderBy("symbol", "from").collect()
    for sym in ["DEMO:AAA", "DEMO:BBB"]:
        rows = [r for r in led if r.symbol == sym]
        assert len(rows) == 2
        assert rows[1]["from"] == rows[0]["to"] + 1  # no overlap, no hole
        assert rows[1]["to"] <= second_now - 60
    landed = spark.read.option("header", True).csv(paths["landing"])
    assert landed.select("t", "label").distinct().count() == landed.count()


def test_two_transforms_and_two_loads_lose_no_row(spark, work_dir):
    folder = tables_dir("sf0.001")
    lines, listing = read_table(spark, folder, "landing_candles"), read_table(spark, folder, "landing_files")
    paths = {k: os.path.join(work_dir, k) for k in ["staging", "consumed", "audit", "dims", "facts", "loads"]}
    half = F.pmod(F.xxhash64("file_name"), F.lit(2))
    for run in (1, 2):
        for _ in range(2):  # The second pass is a rerun.
            part = [t.where(half == run - 1) for t in (lines, listing)]
            runs.run_transform(spark, *part, paths["staging"], paths["consumed"], paths["audit"], run, NOW)
        staged = spark.read.parquet(paths["staging"])
        runs.run_warehouse_load(spark, staged, paths["dims"], paths["facts"], paths["loads"], run, NOW)
    ids = [r["id"] for r in spark.read.parquet(paths["staging"]).select("id").collect()]
    assert sorted(ids) == list(range(len(ids)))
    assert sorted(r["id"] for r in spark.read.parquet(paths["facts"]).select("id").collect()) == sorted(ids)


def test_landed_answers_can_be_transformed(spark, work_dir):
    answers = read_table(spark, tables_dir("sf0.001"), "api_responses")
    paths = {k: os.path.join(work_dir, k) for k in ["landing", "ledger", "audit"]}
    landed = runs.run_extract_round(spark, answers, paths["landing"], paths["ledger"], paths["audit"], 1, NOW)
    lines = landing_files.read_landing_files(spark, paths["landing"])
    names = {r["file_name"] for r in lines.select("file_name").distinct().collect()}
    assert names == {r["file_name"] for r in landing_files.list_landing_folder(spark, paths["landing"]).select("file_name").collect()}
    assert lines.count() == landed.count()
    assert lines.where(~file_name_valid(F.col("file_name"))).count() == 0
    assert cleaning.clean_candles(lines).count() > 0


def test_equal_infinite_values_do_not_differ(spark):
    inf, nan = float("inf"), float("nan")
    rows = spark.createDataFrame([(inf, inf), (nan, nan), (1.0, 1.0), (inf, -inf), (1.0, nan)], "a double, b double")
    assert [r[0] for r in rows.select(warehouse._differs("a", "b")).collect()] == [False, False, False, True, True]


def test_alerts_of_a_stream_without_gaps_are_empty(spark, work_dir):
    os.makedirs(gaps.alerts_path(work_dir))
    assert gaps.read_alerts(spark, work_dir).count() == 0


def _arrive(spark, folder, times, name="DEMO-AAA_1667261940_1667261760.csv"):
    """Add one arrival of landing lines, made up for the test, to the landing table of `folder`."""
    rows = [(name, i + 1, "101", "102", "99", "100", str(t), "10", None) for i, t in enumerate(times)]
    spark.createDataFrame(rows, SCHEMAS["landing_candles"]).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "landing_candles.parquet"))


def test_streams_resume_after_a_stop(spark, work_dir):
    tables = os.path.join(work_dir, "tables")
    jobs = {"d": (streams.stream_dedup, {}), "r": (streams.stream_resample, {"complete": False}),
            "i": (streams.stream_ingest, {"complete": False})}
    _arrive(spark, tables, [0, 60, 60, 240])
    for key, (job, options) in jobs.items():
        job(spark, tables, os.path.join(work_dir, key), **options)
    # The last minutes that a candle may have, and one that shares the first arrival's window.
    _arrive(spark, tables, [180, 300, 9999999960])
    got = {key: job(spark, tables, os.path.join(work_dir, key)) for key, (job, _) in jobs.items()}
    assert_same_rows(got["d"], landing.clean_landing_rows(spark, tables).toPandas())
    assert_same_rows(got["r"], landing.resample_ohlcv(spark, tables).withColumnRenamed("bucket", "window_start").select(got["r"].columns).toPandas())
    assert_same_rows(got["i"], landing.transform_landing_batch(spark, tables).select(got["i"].columns).toPandas())
    late = spark.read.parquet(os.path.join(work_dir, "i", "late_rows"))
    assert late.agg(F.sum("late_rows")).first()[0] == 0


def test_stream_load_without_pending_rows_is_empty(spark, work_dir):
    folder, tables = tables_dir("sf0.001"), os.path.join(work_dir, "tables")
    for name in ["staged_candles", "dim_symbols", "dim_resolutions"]:
        table = read_table(spark, folder, name)
        table = table.withColumn("isloaded", F.lit(True)) if name == "staged_candles" else table
        table.write.parquet(os.path.join(tables, f"{name}.parquet"))
    assert streams.stream_warehouse_load(spark, tables, os.path.join(work_dir, "w")).count() == 0


def test_a_task_holds_one_answer_at_a_time(spark):
    from candleflow.operators.fetch import fetch

    def factory():
        import weakref

        import numpy as np

        given = []

        # A made-up provider for the test: it fails if answers before the last are still in memory.
        def call(symbol, resolution, start, end):
            if sum(r() is not None for r in given) > 1:
                raise MemoryError("earlier answers are still held")
            times = np.arange(start, end, 60)
            given.append(weakref.ref(times))
            return {"s": "ok", "t": times} | {c: times + 0.5 for c in "ohlcv"}
        return call

    ranges = spark.range(20).selectExpr("concat('DEMO:', id) AS symbol", "'1' AS resolution", "id * 60 AS range_from", "id * 60 + 120 AS range_to")
    answers = fetch(ranges, factory, parallelism=1).collect()
    assert len(answers) == 20 and {r.error for r in answers} == {None}
    assert all(r.t == [r.req_from, r.req_from + 60] and r.c == [t + 0.5 for t in r.t] for r in answers)
