"""Upkeep in rounds: whatever arrives when, and wherever a run stops, each candle ends up in one fact."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candleflow.operators import cleaning, lineage, payloads, resample
from candleflow.plans import rounds, runs
from candleflow.sources.archive import move_files
from candleflow.sources.landing import landing_paths, list_landing_folder, read_landing_files, write_together
from candleflow.sources.tables import read_table
from tests.conftest import tables_dir

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
VALUES = ["symbol", "resolution", "timestamp", "open", "high", "low", "close", "volume"]
# Landing files made up for the test: late, repeated and revised minutes of two symbols, over a change of month.
START = 1_669_852_800 - 600
MINUTES = {
    "DEMO-AAA_1_1.csv": [0, 1, 2], "DEMO-AAA_2_1.csv": [2, 4, 6], "DEMO-AAA_3_1.csv": [3, 9, 10, 11],
    "DEMO-BBB_1_1.csv": [5, 6], "DEMO-BBB_2_1.csv": [7], "DEMO-BBB_3_1.csv": [7, 30],
}


def write_file(folder, name):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as file:
        file.write("c,h,l,o,t,v\n")
        for m in MINUTES[name]:
            close = 2 if name == "DEMO-BBB_3_1.csv" else 1
            file.write(f"{close},{m + 5},1,{m},{START + 60 * m},{m}\n")


def rows_of(df):
    return Counter(tuple(r[c] for c in VALUES) for r in df.collect())


def test_files_written_together_are_taken_like_single_ones(spark, work_dir):
    # Landing files made up for the test: a good one, one without lines, one without a column and one without a valid name.
    line = f"1,2,1,1,{START},5"
    files = {"DEMO-AAA_1_1.csv": f"c,h,l,o,t,v\n{line}", "DEMO-BBB_1_1.csv": "c,h,l,o,t,v", "DEMO-CCC_1_1.csv": f"c,h,l,o,t\n{line}", "a note/1.csv": f"v,t,o,l,h,c\n{line}"}
    folders = rounds.Folders(os.path.join(work_dir, "store"))
    write_together(spark.createDataFrame([*files.items()], "file_name string, value string").coalesce(1), folders.landing, "one")
    listing = {r.file_name: r.size_bytes for r in list_landing_folder(spark, folders.landing).collect()}
    assert listing == {name: len(text) for name, text in files.items()}
    for _ in range(2):
        staged = rounds.transform_arrived(spark, folders, 1, NOW)
        assert {(r.symbol, r.resolution, r.timestamp) for r in staged.collect()} == {("DEMO-AAA", "1min", START), ("DEMO-AAA", "5min", START)}
        left = [r.file_name for r in list_landing_folder(spark, folders.landing).collect()]
        assert sorted(left) == sorted(files.keys() - {"DEMO-AAA_1_1.csv"})
    assert "DEMO-AAA_1_1.csv" in {r.file_name for r in list_landing_folder(spark, folders.archive).collect()}


def test_a_transform_lists_the_landing_folder_once(spark, work_dir, monkeypatch):
    # Landing files made up for the test; all of them are good.
    files = {f"DEMO-{name}_1_1.csv": f"c,h,l,o,t,v\n1,2,1,1,{START},5" for name in ["AAA", "BBB"]}
    folders, given, run = rounds.Folders(os.path.join(work_dir, "store")), {}, runs.run_transform
    write_together(spark.createDataFrame([*files.items()], "file_name string, value string").coalesce(1), folders.landing, "one")
    monkeypatch.setattr(runs, "run_transform", lambda spark, lines, listing, *args, **more: given.update(more, listing=listing) or run(spark, lines, listing, *args, **more))
    rounds.transform_arrived(spark, folders, 1, NOW)
    assert not [f for name in ["listing", "readable"] for f in given[name].inputFiles() if folders.landing in f]
    assert os.listdir(os.path.join(folders.landing, "_together")) == ["batch=one"]
    assert {r.file_name for r in list_landing_folder(spark, folders.archive).collect()} == files.keys()


def test_any_dealing_of_files_gives_the_same_facts(spark, work_dir):
    whole = os.path.join(work_dir, "whole")
    for name in MINUTES:
        write_file(whole, name)
    want = rows_of(resample.staged_rows(cleaning.clean_candles(read_landing_files(spark, whole))))
    names = sorted(MINUTES)
    for number, deal in enumerate([[names[::2], names[1::2]], [names[4:], names[2:4], names[:2]]]):
        folders = rounds.Folders(os.path.join(work_dir, f"dealt-{number}"))
        for round_id, part in enumerate(deal, 1):
            for name in part:
                write_file(folders.landing, name)
            rounds.run_round(spark, folders, round_id, NOW)
        facts = rounds.named_facts(spark, folders)
        assert rows_of(facts) == want
        assert facts.select("id").distinct().count() == sum(want.values())
        assert sorted(os.listdir(folders.archive)) == names and not [f for f in os.listdir(folders.landing) if f.endswith(".csv")]
        said = {r.message for r in spark.read.parquet(f"{folders.audit}/load/facts").collect()}
        assert "Transformed Data Load successfully" in said


def test_a_stopped_transform_keeps_its_files_and_ids(spark, work_dir, monkeypatch):
    landing, folders = os.path.join(work_dir, "landing"), rounds.Folders(os.path.join(work_dir, "store"))

    def transform(run_id):
        return runs.run_transform(spark, read_landing_files(spark, landing), list_landing_folder(spark, landing),
                                  folders.staging, folders.consumed, folders.audit, run_id, NOW)["staged"]

    write_file(landing, "DEMO-AAA_2_1.csv")
    replace = runs.replace_partitions

    def stop_before_the_end(df, path, columns):
        if path.endswith("_runs"):
            raise KeyboardInterrupt
        replace(df, path, columns)

    monkeypatch.setattr(runs, "replace_partitions", stop_before_the_end)
    with pytest.raises(KeyboardInterrupt):
        transform(1)
    monkeypatch.undo()
    assert runs.read_staged(spark, folders.staging).count() == 0
    written = {r["id"]: r["timestamp"] for r in spark.read.parquet(folders.staging).collect()}
    write_file(landing, "DEMO-AAA_1_1.csv")
    with pytest.raises(RuntimeError, match="run 1 has stopped"):
        transform(2)
    assert {r["id"]: r["timestamp"] for r in transform(1).collect()} == written
    assert transform(2).count() > 0 and transform(2).count() == transform(2).select("id").distinct().count()
    ids = [r["id"] for r in runs.read_staged(spark, folders.staging).select("id").collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_broken_and_vanished_files_stop_nothing(spark, work_dir):
    landing = os.path.join(work_dir, "landing")
    for name in ["DEMO-AAA_1_1.csv", "DEMO-BBB_1_1.csv"]:
        write_file(landing, name)
    broken = os.path.join(landing, "label=DEMO-CCC_1_1.csv")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.csv.gz"), "wb") as file:
        file.write(gzip.compress(b"c,h,l,o,t,v\n" + b"1,1,1,1,60,1\n" * 5000)[:60])
    listing, lines = list_landing_folder(spark, landing).persist(), read_landing_files(spark, landing)
    assert listing.count() == 3
    os.remove(os.path.join(landing, "DEMO-BBB_1_1.csv"))
    assert {r["file_name"] for r in lines.collect()} == {"DEMO-AAA_1_1.csv"}
    missed = runs.files.unreadable(listing, lines).select("file_name").collect()
    assert {r["file_name"] for r in missed} == {"DEMO-BBB_1_1.csv", "DEMO-CCC_1_1.csv"}


def test_stopped_moves_are_finished(spark, work_dir):
    here, there = os.path.join(work_dir, "here"), os.path.join(work_dir, "there")
    for name in MINUTES:
        write_file(here, name)
    paths = landing_paths(spark, here).persist()
    assert paths.count() == len(MINUTES)
    os.makedirs(there)
    os.rename(os.path.join(here, "DEMO-AAA_1_1.csv"), os.path.join(there, "DEMO-AAA_1_1.csv"))
    assert move_files(paths, here, there) == len(MINUTES) - 1
    assert move_files(paths, here, there) == 0
    assert sorted(os.listdir(there)) == sorted(MINUTES) and not os.listdir(here)


def test_causes_of_gaps_minute_by_minute(spark):
    rng = random.Random(4)
    gaps, at = [], 100
    for _ in range(60):
        missing = rng.choice([1, 2, 50, 3000])
        gaps.append((rng.choice(["A-B", "C-D"]), at, at + missing * 60 - rng.choice([60, 30]), missing))
        at += missing * 60 + 60 * rng.randrange(1, 50)
    ledger = []
    for _ in range(300):
        first = rng.randrange(0, at)
        ledger.append((first, first + rng.choice([-5, 0, 59, 600, 90_000]), rng.choice(["A:B", "C:D", "E:F"]), rng.choice(["1", "1", "5"]), rng.choice(["ok", "no_data", "no_data", "odd"])))
    want = set()
    for symbol, start, end, missing in gaps:
        counts = Counter()
        for t in range(start, start + missing * 60, 60):
            found = {r for a, b, s, resolution, r in ledger if resolution == "1" and s.replace(":", "-") == symbol and a <= t <= b}
            counts["ok" if "ok" in found else "no_data" if "no_data" in found else None] += 1
        want.add((symbol, start, end, missing, counts["ok"], counts["no_data"], counts[None]))
    got = lineage.gap_causes(
        spark.createDataFrame(gaps, "symbol string, gap_from bigint, gap_to bigint, missing bigint"),
        spark.createDataFrame(ledger, "`from` bigint, `to` bigint, symbol string, resolution string, result string"))
    assert {tuple(r) for r in got.collect()} == want


def test_an_outage_over_several_days_is_one(spark):
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("A:B", n, start + dt.timedelta(hours=7 * n), 2 <= n <= 20 or n == 22) for n in range(23)]
    found = lineage.outages(spark.createDataFrame(rows, "symbol string, request_id bigint, received_at timestamp, failed boolean"))
    got = sorted((r.first_request_id, r.failures, r.recovered_at is not None) for r in found.collect())
    assert got == [(2, 19, True), (22, 1, False)]
    assert [r.message for r in lineage.outage_notices(found).collect()] == ["A:B has had no answer since request 22: 1 failed"]


def test_answers_reach_the_facts_unchanged(spark):
    folder = tables_dir("sf0.001")
    landed = payloads.landed_candles(read_table(spark, folder, "api_responses")).where("timestamp BETWEEN 0 AND 9999999999")
    for c in ["open", "high", "low", "close", "volume"]:
        landed = landed.where(~F.isnan(c) & (F.abs(c) < float("inf")))
    want = resample.staged_rows(landed.select("symbol", "timestamp", "open", "high", "low", "close", "volume").distinct())
    columns = ["timestamp", "open", "high", "low", "close"]
    got = rounds.answers_to_facts(spark, folder)
    assert Counter(got.select(*columns).collect()) == Counter(want.select(*columns).collect())
    assert got.where("symbol_id IS NULL OR resolution_id IS NULL").count() == 0


def test_many_answers_land_in_few_files(spark, work_dir):
    answers = read_table(spark, tables_dir("sf0.001"), "api_responses")
    lines = []
    for together in (False, True):
        folders = rounds.Folders(os.path.join(work_dir, str(together)))
        for _ in range(2):
            runs.run_extract_round(spark, answers, folders.landing, folders.ledger, folders.audit, 1, NOW, together=together)
        lines.append(Counter(read_landing_files(spark, folders.landing).drop("line").collect()))
    assert lines[0] == lines[1] and lines[0]
    written = [f for _, _, found in os.walk(folders.landing) for f in found if f.startswith("part-")]
    assert len(written) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
