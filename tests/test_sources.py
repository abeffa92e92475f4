"""Landing folder readers on files written by the test."""

from __future__ import annotations

import os

import pytest

from candleflow.operators import cleaning
from candleflow.sources.landing import (
    files_missing_columns,
    list_landing_folder,
    read_landing_files,
    require_columns,
)


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


@pytest.fixture
def landing_dir(work_dir):
    # Landing files made up for the test.
    folder = os.path.join(work_dir, "landing")
    os.makedirs(folder)
    _write(folder, "DEMO-AAA_1667261940_1667261760.csv",
           'c,h,l,o,t,v\n101,102,99,100,1667260800,10\n103,"1,040.5",100,101,1667260860,20\n')
    # Another column order, a stray extra field and a note column.
    _write(folder, "DEMO-BBB_1667261940_1667260800.csv",
           "t,o,h,l,c,v,note\n1667260800,5,6,4,5.5,1,first\n1667260860,5.5,6,5,5.8,2,\n")
    _write(folder, "DEMO-CCC_1667261940_1667260800.csv", "o,h,l,c,t,v\n1,2,0.5,1.5,1667260800,3,extra\n")
    _write(folder, "DEMO-DDD_1667261940_1667260800.csv", "c,h,l,o,t,v\n")  # header only
    _write(folder, "DEMO-EEE_1667261940_1667260800.csv", "c,h,l,o,t\n1,1,1,1,1667260800\n")
    return folder


def test_each_file_bound_by_its_header(spark, landing_dir):
    lines = {(r.file_name, r.line): r for r in read_landing_files(spark, landing_dir).collect()}
    assert len(lines) == 6
    a2 = lines[("DEMO-AAA_1667261940_1667261760.csv", 2)]
    assert (a2.h, a2.o, a2.t) == ("1,040.5", "101", "1667260860")
    b1 = lines[("DEMO-BBB_1667261940_1667260800.csv", 1)]
    assert (b1.o, b1.c, b1.t, b1.note) == ("5", "5.5", "1667260800", "first")
    c1 = lines[("DEMO-CCC_1667261940_1667260800.csv", 1)]
    assert (c1.o, c1.v, c1.note) == ("1", "3", "extra")
    e1 = lines[("DEMO-EEE_1667261940_1667260800.csv", 1)]
    assert e1.v is None


def test_read_lines_clean_like_the_table(spark, landing_dir):
    clean = cleaning.clean_candles(read_landing_files(spark, landing_dir))
    assert clean.count() == 5
    bad = {r.file_name: r.reason for r in cleaning.rejected_lines(read_landing_files(spark, landing_dir)).collect()}
    assert bad == {"DEMO-EEE_1667261940_1667260800.csv": "bad_volume"}


def test_listing_and_missing_columns(spark, landing_dir):
    listing = {r.file_name: r.size_bytes for r in list_landing_folder(spark, landing_dir).collect()}
    assert len(listing) == 5 and listing["DEMO-DDD_1667261940_1667260800.csv"] == len("c,h,l,o,t,v\n")
    missing = {r.file_name: r.missing for r in files_missing_columns(spark, landing_dir).collect()}
    assert missing == {"DEMO-EEE_1667261940_1667260800.csv": ["v"]}
    lines = read_landing_files(spark, landing_dir)
    require_columns(lines, ["o", "h", "l", "c", "t", "v"])
    with pytest.raises(ValueError, match="v"):
        require_columns(lines.drop("v"), ["o", "h", "l", "c", "t", "v"])


def test_landing_lines_may_have_any_number_of_fields(spark, tmp_path):
    # A landing file made up for the test: the needed columns come last, after quoted and empty fields.
    header = [f"x{i}" for i in range(16)] + ["c", "h", "l", "o", "t", "v"]
    values = ["", '"a ""b"", c"'] + ["1"] * 14 + ['"1,040.5"', "102", "", "100", "1667260800", "10", "stray"]
    (tmp_path / "DEMO-AAA_1667261940_1667261760.csv").write_text(",".join(header) + "\n" + ",".join(values) + "\n")
    row = read_landing_files(spark, str(tmp_path)).first()
    assert [row[c] for c in ["c", "h", "l", "o", "t", "v", "note"]] == ["1,040.5", "102", None, "100", "1667260800", "10", "stray"]


def test_files_with_lines_are_those_that_are_read(spark, work_dir):
    from candleflow.sources.landing import files_with_lines, read_landing_files, write_together

    texts = {"a": "c,h,l,o,t,v\n1,2,3,4,5,6", "b": "c,h,l,o,t,v", "c": "c,h,l,o,t,v\n\n", "d": "c,h,l,o,t,v\r\n\r\n1,2,3,4,5,6\r\n",
             "e": "c,h\n1,2", "f": "\n1", "g": "", "h": "c,h,l,o,t,v\r1,2,3,4,5,6"}
    write_together(spark.createDataFrame([(f"{k}.csv", v) for k, v in texts.items()], "file_name string, value string"), work_dir, "1")
    for complete, names in [(False, "adefh"), (True, "adh")]:
        got = {r.file_name for r in files_with_lines(spark, work_dir, complete).collect()}
        read = {r.file_name for r in read_landing_files(spark, work_dir, complete).select("file_name").collect()}
        assert got == read == {f"{n}.csv" for n in names}
