"""Operator tests on small hand-built rows with hand-worked expectations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candleflow.operators import cleaning, correlation, gaps, indicators, ledger, payloads, resample
from candleflow.operators.series import with_index, with_previous

LINE_COLS = "file_name string, line int, c string, h string, l string, o string, t string, v string, note string"

# A dirty landing file, made up for the test: a repeat that differs only in the stray column, a
# thousands separator, a starred time, a bad price, an empty volume, a revised
# minute, a NaN, a bad time and two lines out of order.
DIRTY_FILE = "DEMO-AAA_1667261940_1667261760.csv"
DIRTY_LINES = [
    ("101", "102", "99", "100", "1667260800", "10", "a"),
    ("101", "102", "99", "100", "1667260800", "10", "b"),
    ("103", "1,040.5", "100", "101", "1667260860", "20", None),
    ("102", "104", "98", "103", "1667260920*", "60", None),
    ("abc", "104", "98", "103", "1667260980", "5", None),
    ("102", "104", "98", "103", "1667261040", "", None),
    ("105", "106", "101", "102", "1667261100", "8", None),
    ("107", "108", "101", "102", "1667261100", "12", None),
    ("105", "NaN", "101", "102", "1667261160", "8", None),
    ("105", "106", "101", "102", "oops", "8", None),
    ("111", "112", "109", "110", "1667261760", "6", None),
    ("110", "111", "107", "108", "1667261700", "2", None),
]


@pytest.fixture
def dirty(spark):
    rows = [(DIRTY_FILE, i + 1, *r) for i, r in enumerate(DIRTY_LINES)]
    return spark.createDataFrame(rows, LINE_COLS)


def test_cleaning_keeps_seven_candles(dirty):
    clean = cleaning.clean_candles(dirty)
    assert clean.count() == 7
    assert {r.symbol for r in clean.collect()} == {"DEMO-AAA"}
    rejected = {r.line: r.reason for r in cleaning.rejected_lines(dirty).collect()}
    assert rejected == {5: "bad_price", 6: "bad_volume", 9: "bad_price", 10: "bad_time"}


def test_odd_values_parse(spark):
    rows = [
        ("X-Y_1_2.csv", 1, " 1e2 ", "2", "3", "4", " 1667260920.0 ", "-1", None),
        ("X-Y_1_2.csv", 2, "inf", "2", "3", "4", "1667260920", "1", None),
        ("X-Y_1_2.csv", 3, "1", "2", "3", "4", "1667260920", "1,5", None),
        ("X-Y_1_2.csv", 4, "1", "2", "3", "4", "-5", "1", None),
        ("notes-1.csv", 5, "1", "2", "3", "4", "1667260920", "1", None),
        ("X_Y_1_2.CSV", 6, "1", "2", "3", "4", "1667260920", "1", None),
    ]
    lines = spark.createDataFrame(rows, LINE_COLS)
    got = {r.line: r.reason for r in cleaning.parse_lines(lines).collect()}
    assert got == {1: None, 2: "bad_price", 3: "bad_volume", 4: "bad_time", 5: "bad_name", 6: "bad_name"}
    first = cleaning.clean_candles(lines).collect()[0]
    assert (first.close, first.timestamp, first.volume) == (100.0, 1667260920, -1.0)


def test_resample_reference_convention(dirty):
    out = resample.resample(cleaning.clean_candles(dirty), 300).orderBy("bucket").collect()
    got = [(r.timestamp, r.open, r.high, r.low, r.close, r.volume) for r in out]
    assert got == [
        (1667260800, 100.0, 1040.5, 98.0, 102.0, 30.0),
        (1667261100, 102.0, 108.0, 101.0, 107.0, 10.0),
        (1667261700, 108.0, 112.0, 107.0, 111.0, 4.0),
    ]
    summed = resample.resample(cleaning.clean_candles(dirty), 300, label="bucket", volume="sum")
    assert [r.volume for r in summed.orderBy("bucket").collect()] == [90.0, 20.0, 8.0]
    assert resample.staged_rows(cleaning.clean_candles(dirty)).count() == 10


def test_resample_without_last_line_labels_earliest(spark):
    rows = [(DIRTY_FILE, i + 1, *r) for i, r in enumerate(DIRTY_LINES[:-1])]
    out = resample.resample(cleaning.clean_candles(spark.createDataFrame(rows, LINE_COLS)), 300)
    assert max(r.timestamp for r in out.collect()) == 1667261760


def test_gaps_in_dirty_file(dirty):
    times = cleaning.clean_candles(dirty).select("symbol", "timestamp").distinct()
    got = sorted((r.gap_from, r.gap_to, r.missing) for r in gaps.detect_gaps(times).collect())
    assert got == [(1667260980, 1667261040, 2), (1667261160, 1667261640, 9)]
    series = resample.one_version_per_minute(cleaning.clean_candles(dirty))
    filled = gaps.fill_gaps(series).collect()
    assert len(filled) == (1667261760 - 1667260800) // 60 + 1
    assert sum(r.is_filled for r in filled) == 11


def _series(spark, closes, step=60, start=1667260800, symbol="DEMO-AAA"):
    rows = [(symbol, "1min", start + i * step, float(c), float(c) + 1, float(c) - 1, float(c), 1.0)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(
        rows, "symbol string, resolution string, timestamp bigint, open double, high double, "
              "low double, close double, volume double")


def test_indicators_hand_worked(spark):
    s = _series(spark, [10, 11, 13, 12, 14])
    sma = [r.sma for r in indicators.sma(s, 3).orderBy("timestamp").collect()]
    assert sma[:2] == [None, None] and sma[2] == pytest.approx(34 / 3) and sma[3:] == [12, 13]
    ema = [r.ema for r in indicators.ema(s, 3).orderBy("timestamp").collect()]
    assert ema == pytest.approx([10, 10.5, 11.75, 11.875, 12.9375])
    rsi = [r.rsi for r in indicators.rsi(s, 3).orderBy("timestamp").collect()]
    assert rsi[:3] == [None, None, None]
    assert rsi[3:] == pytest.approx([75, 600 / 7])


def _brute(closes, n):
    sma = pd.Series(closes).rolling(n).mean().tolist()
    a = 2 / (n + 1)
    ema = [closes[0]]
    for c in closes[1:]:
        ema.append(ema[-1] + a * (c - ema[-1]))
    gains = [0.0] + [max(b - a_, 0) for a_, b in zip(closes, closes[1:])]
    losses = [0.0] + [max(a_ - b, 0) for a_, b in zip(closes, closes[1:])]
    rsi = [None] * len(closes)
    if len(closes) > n:
        g, l_ = sum(gains[1:n + 1]) / n, sum(losses[1:n + 1]) / n
        for i in range(n, len(closes)):
            if i > n:
                g, l_ = (g * (n - 1) + gains[i]) / n, (l_ * (n - 1) + losses[i]) / n
            rsi[i] = 50.0 if g == 0 and l_ == 0 else 100 * g / (g + l_)
    return sma, ema, rsi


def test_indicators_across_days_match_brute_force(spark):
    rng = np.random.default_rng(7)
    closes = list(np.round(100 + np.cumsum(rng.normal(0, 1, 300)), 4))
    # Candles 7 hours apart: the series spans many day chunks, some holding one row.
    s = _series(spark, closes, step=7 * 3600)
    want_sma, want_ema, want_rsi = _brute(closes, 5)
    got = indicators.sma(s, 5).orderBy("timestamp").collect()
    assert [r.sma for r in got[:4]] == [None] * 4
    assert [r.sma for r in got[4:]] == pytest.approx(want_sma[4:])
    got = indicators.ema(s, 5).orderBy("timestamp").collect()
    assert [r.ema for r in got] == pytest.approx(want_ema)
    got = indicators.rsi(s, 5).orderBy("timestamp").collect()
    assert [r.rsi for r in got[5:]] == pytest.approx(want_rsi[5:])


def test_sma_blocks_with_halo(spark):
    from candleflow.operators.series import rolling_mean

    closes = list(range(1, 40))
    s = _series(spark, closes)
    indexed = with_index(s, ["symbol", "resolution"], "timestamp")
    got = rolling_mean(indexed, ["symbol", "resolution"], "close", 4, "m", block=8)
    got = [r.m for r in got.orderBy("timestamp").collect()]
    want = pd.Series(closes, dtype=float).rolling(4).mean().tolist()
    assert got[:3] == [None] * 3 and got[3:] == pytest.approx(want[3:])


def test_with_previous_crosses_days(spark):
    ts = [0, 86400 * 3 + 5, 86400 * 3 + 60, 86400 * 10]
    df = spark.createDataFrame([("A", t, float(i)) for i, t in enumerate(ts)], "k string, timestamp bigint, x double")
    got = with_previous(df, ["k"], "timestamp", ["x"]).orderBy("timestamp").collect()
    assert [r.prev_timestamp for r in got] == [None, 0, 86400 * 3 + 5, 86400 * 3 + 60]
    assert [r.prev_x for r in got] == [None, 0.0, 1.0, 2.0]


def test_candlestick_patterns(spark):
    rows = [
        ("S", "1min", 60, 10.0, 10.5, 9.0, 9.2, 1.0),    # bearish candle
        ("S", "1min", 120, 9.0, 10.6, 8.9, 10.4, 1.0),   # bullish engulfing
        ("S", "1min", 180, 10.0, 11.0, 9.0, 10.05, 1.0),  # doji
        ("S", "1min", 240, 10.0, 10.1, 8.0, 10.3, 1.0),  # hammer
    ]
    s = spark.createDataFrame(rows, "symbol string, resolution string, timestamp bigint, open double, "
                                    "high double, low double, close double, volume double")
    got = {r.timestamp: r for r in indicators.candlestick_patterns(s).collect()}
    assert got[120].bullish_engulfing and not got[120].bearish_engulfing
    assert got[180].doji
    assert got[240].hammer


def test_ledger_fixture(spark):
    # Ledger rows and catalog made up for the test.
    ledger_rows = [
        (1667261040, 1667260800, 1667260920, "DEMO:AAA", "1", "ok"),
        (1667261340, 1667260921, 1667261100, "DEMO:AAA", "1", "ok"),
        (1667261340, 1667260800, 1667261340, "DEMO:BBB", "1", "no_data"),
    ]
    led = spark.createDataFrame(ledger_rows, "at bigint, `from` bigint, `to` bigint, symbol string, "
                                             "resolution string, result string")
    cat = spark.createDataFrame([(1, "DEMO:AAA"), (2, "DEMO:BBB"), (3, "DEMO:CCC")], "id int, symbol string")
    got = {r.symbol: (r.range_from, r.range_to) for r in ledger.next_ranges(cat, led, 1667262000).collect()}
    assert got == {"DEMO:AAA": (1667261101, 1667261940), "DEMO:BBB": (1667261341, 1667261940),
                   "DEMO:CCC": (1659208400, 1667261940)}


def test_coverage_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    ranges = []
    for sym in ["A", "B"]:
        for _ in range(40):
            lo = int(rng.integers(0, 400_000))
            ranges.append((sym, lo, lo + int(rng.integers(-5, 30_000))))
    ranges += [("A", 10, 20), ("A", 21, 30), ("A", 10, 20)]  # touching and repeated
    led = spark.createDataFrame([(0, lo, hi, s, "1", "ok") for s, lo, hi in ranges],
                                "at bigint, `from` bigint, `to` bigint, symbol string, resolution string, result string")
    holes = {(r.symbol, r.gap_from): (r.gap_to, r.seconds) for r in ledger.coverage_holes(led).collect()}
    waste = {r.symbol: r for r in ledger.overlap_waste(led).collect()}
    for sym in ["A", "B"]:
        valid = [(lo, hi) for s, lo, hi in ranges if s == sym and lo <= hi]
        covered = np.zeros(500_000, dtype=bool)
        for lo, hi in valid:
            covered[lo:hi + 1] = True
        first, last = min(lo for lo, _ in valid), max(hi for _, hi in valid)
        want, run = {}, None
        for sec in range(first, last + 1):
            if not covered[sec]:
                run = sec if run is None else run
            elif run is not None:
                want[(sym, run)] = (sec - 1, sec - run)
                run = None
        assert {k: v for k, v in holes.items() if k[0] == sym} == want
        assert waste[sym].covered_seconds == int(covered.sum())
        assert waste[sym].requested_seconds == sum(hi - lo + 1 for lo, hi in valid)


PAYLOAD_COLS = ("request_id bigint, symbol string, resolution string, req_from bigint, req_to bigint, "
                "s string, t array<bigint>, o array<double>, h array<double>, l array<double>, "
                "c array<double>, v array<double>, error string")


def test_payload_routing(spark):
    # Provider answers made up for the test, including a client error.
    ok = (1, "DEMO:AAA", "1", 1667260800, 1667261040, "ok", [1667260800, 1667260860],
          [100.0, 101.0], [102.0, 104.0], [99.0, 100.0], [101.0, 103.0], [10.0, 20.0], None)
    rows = [
        ok,
        (2, "DEMO:AAA", "1", 1667260800, 1667261040, "no_data", None, None, None, None, None, None, None),
        (3, "DEMO:AAA", "1", 1667260800, 1667261040, "other", None, None, None, None, None, None, None),
        (4, "DEMO:AAA", "1", 1667260800, 1667261040, "ok", [], [], [], [], [], [], None),
        (5, "DEMO:AAA", "1", 1667260800, 1667261040, "ok", [1, 2], [1.0], [1.0, 2.0], [1.0, 2.0],
         [1.0, 2.0], [1.0, 2.0], None),
        (6, "DEMO:AAA", "1", 1667260800, 1667261040, None, None, None, None, None, None, None, "timeout"),
        (7, "DEMO:AAA", "1", 1667260800, 1667261040, "OK ", None, None, None, None, None, None, None),
    ]
    answers = spark.createDataFrame(rows, PAYLOAD_COLS)
    led = {r.request_id: (r.range_to, r.result) for r in payloads.ledger_rows(answers).collect()}
    assert led == {1: (1667260860, "ok"), 2: (1667261040, "no_data")}
    fail = {r.request_id: r.reason for r in payloads.failures(answers).collect()}
    assert fail == {3: "unknown_status", 4: "empty", 5: "ragged", 6: "client_error", 7: "unknown_status"}
    landed = payloads.landed_candles(answers).collect()
    assert len(landed) == 2 and {r.label for r in landed} == {"DEMO-AAA_1667261040_1667260860.csv"}


def test_correlation_matches_pandas(spark):
    rng = np.random.default_rng(11)
    days = pd.date_range("2024-01-01", periods=60).date
    rows = []
    for sym in [f"S{i:02d}" for i in range(7)]:
        for d in days:
            if rng.random() < 0.8:
                rows.append((sym, d, float(rng.normal())))
    rows += [("FLAT", d, 0.5) for d in days]  # made up: a symbol with constant returns
    df = spark.createDataFrame(rows, "symbol string, day date, r double")
    got = {(r.symbol_a, r.symbol_b): r for r in correlation.return_correlation(df, 30, block=3).collect()}
    pdf = pd.DataFrame(rows, columns=["symbol", "day", "r"]).pivot(index="day", columns="symbol", values="r")
    names = sorted(pdf.columns)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = pdf[[a, b]].dropna()
            if len(both) < 30:
                assert (a, b) not in got
                continue
            row = got[(a, b)]
            assert row.days == len(both)
            if "FLAT" in (a, b):
                assert row.correlation is None
            else:
                assert row.correlation == pytest.approx(both[a].corr(both[b]), rel=1e-9)


def test_calendar_fixture_rows(spark):
    from candleflow.plans.calendar import calendar_range

    cal = calendar_range(spark, 1667260860, 1698796801)
    assert cal.count() == 525_600 and len(cal.columns) == 33
    want = {
        1667260860: ("1st", 2, 1, "2022-W44-2", "2022-10-31", "2022-12-31"),
        1672531200: ("1st", 7, 1, "2022-W52-7", "2022-12-26", "2023-03-31"),
        1676160000: ("12th", 7, 2, "2023-W06-7", "2023-02-06", "2023-03-31"),
        1698796800: ("1st", 3, 1, "2023-W44-3", "2023-10-30", "2023-12-31"),
    }
    rows = cal.where(F.col("timestamp").isin(list(want))).collect()
    for r in rows:
        got = (r.day_suffix, r.day_of_week, r.week_of_month, r.week_of_year_iso,
               str(r.first_day_of_week), str(r.last_day_of_quarter))
        assert got == want[r.timestamp]
    first = cal.orderBy("date_dim_id").first()
    assert (first.date_dim_id, first.timestamp, first.mmddyyyy) == (1, 1667260860, "11012022")


def test_fetch_isolates_failures(spark):
    from candleflow.operators.fetch import fetch

    def factory():
        # A fake provider made up for the test: one symbol fails, one has no data.
        def call(symbol, resolution, start, end):
            if symbol == "BAD:X":
                raise ConnectionError("refused")
            if symbol == "EMPTY:X":
                return {"s": "no_data"}
            return {"s": "ok", "t": [start], "o": [1.0], "h": [2.0], "l": [0.5], "c": [1.5], "v": [3.0]}
        return call

    reqs = spark.createDataFrame(
        [("OK:X", "1", 60, 600), ("BAD:X", "1", 60, 600), ("EMPTY:X", "1", 60, 600)],
        "symbol string, resolution string, range_from bigint, range_to bigint",
    )
    answers = {r.symbol: r for r in fetch(reqs, factory, parallelism=2).collect()}
    assert answers["OK:X"].s == "ok" and answers["OK:X"].t == [60]
    assert answers["BAD:X"].s is None and "refused" in answers["BAD:X"].error
    assert answers["EMPTY:X"].s == "no_data"
    led = {r.symbol: r.range_to for r in payloads.ledger_rows(fetch(reqs, factory, 2)).collect()}
    assert led == {"OK:X": 60, "EMPTY:X": 600}


def test_ema_chunks_spanning_arrow_batches(spark):
    closes = [float(x) for x in np.round(50 + np.sin(np.arange(200) / 7) * 5, 3)]
    s = _series(spark, closes, step=60).unionByName(_series(spark, closes[::-1], step=60, symbol="DEMO-BBB"))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.symbol, r.timestamp): r.ema for r in indicators.ema(s, 9).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    for sym, series in [("DEMO-AAA", closes), ("DEMO-BBB", closes[::-1])]:
        _, want, _ = _brute(series, 9)
        assert [got[(sym, 1667260800 + i * 60)] for i in range(len(series))] == pytest.approx(want)


def test_exact_median_matches_numpy(spark):
    from candleflow.operators.quantiles import exact_median

    rng = np.random.default_rng(9)
    rows = []
    for key, n in [("odd", 2001), ("even", 3000), ("one", 1), ("two", 2)]:
        vals = np.round(rng.lognormal(0, 1, n), 2)  # rounding makes ties
        rows += [(key, float(v)) for v in vals]
    rows += [("odd", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.median for r in exact_median(df, "k", "x", accuracy=100).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "x"]).dropna()
    want = pdf.groupby("k")["x"].median().to_dict()
    assert got == pytest.approx(want)


def test_series_with_null_symbol(spark):
    # A series whose dimension text is NULL still chains across days.
    rows = [(None, "1min", 1667260800 + i * 43200, float(10 + i), float(11 + i), float(9 + i), float(10 + i), 1.0)
            for i in range(8)]
    s = spark.createDataFrame(rows, "symbol string, resolution string, timestamp bigint, open double, "
                                    "high double, low double, close double, volume double")
    closes = [float(10 + i) for i in range(8)]
    want_sma, want_ema, want_rsi = _brute(closes, 3)
    assert [r.ema for r in indicators.ema(s, 3).orderBy("timestamp").collect()] == pytest.approx(want_ema)
    assert [r.sma for r in indicators.sma(s, 3).orderBy("timestamp").collect()][2:] == pytest.approx(want_sma[2:])
    assert [r.rsi for r in indicators.rsi(s, 3).orderBy("timestamp").collect()][3:] == pytest.approx(want_rsi[3:])


def test_exact_median_falls_back_when_band_misses(spark):
    from candleflow.operators.quantiles import exact_median

    # A zero-width band around a coarse sketch misses the middle ranks of the
    # even-count groups, which are then ranked in full.
    rng = np.random.default_rng(13)
    rows = [("a", float(v)) for v in rng.normal(0, 1, 1000)]
    rows += [("b", float(v)) for v in rng.integers(0, 5, 999)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.median for r in exact_median(df, "k", "x", accuracy=10, margin=0.0).collect()}
    want = pd.DataFrame(rows, columns=["k", "x"]).groupby("k")["x"].median().to_dict()
    assert got == pytest.approx(want)


def test_fill_gaps_follows_first_time_grid(spark):
    cols = "symbol string, timestamp bigint, open double, high double, low double, close double, volume double"
    # Made-up series with one present time off the grid of the first time.
    rows = [("S", 0, 1.0, 1.0, 1.0, 1.0, 1.0), ("S", 90, 2.0, 2.0, 2.0, 2.0, 1.0), ("S", 240, 3.0, 3.0, 3.0, 3.0, 1.0)]
    got = sorted((r.timestamp, r.close, r.is_filled) for r in gaps.fill_gaps(spark.createDataFrame(rows, cols)).collect())
    assert got == [(0, 1.0, False), (60, 1.0, True), (120, 2.0, True), (180, 2.0, True), (240, 3.0, False)]


def test_long_gaps_are_filled_in_many_tasks(spark):
    cols = "symbol string, timestamp bigint, open double, high double, low double, close double, volume double"
    # A made-up series with one gap of 45,678 minutes.
    rows = [("S", 7, 1.0, 1.0, 1.0, 1.0, 1.0), ("S", 7 + 45_679 * 60, 2.0, 2.0, 2.0, 2.0, 1.0)]
    filled = gaps.fill_gaps(spark.createDataFrame(rows, cols)).where("is_filled").withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.timestamp for r in filled) == [7 + 60 * n for n in range(1, 45_679)] and {r.close for r in filled} == {1.0}
    assert len({r.task for r in filled}) > 1


def test_fill_gaps_leaves_out_rows_without_key_or_time(spark):
    cols = "symbol string, timestamp bigint, open double, high double, low double, close double, volume double"
    # A made-up series with a gap of one minute, and rows that lack the symbol, the time or the close.
    rows = [("S", 0, *[1.0] * 5), ("S", 120, *[2.0] * 3, None, 1.0), ("S", 240, *[3.0] * 5), ("S", None, *[9.0] * 5), (None, 60, *[9.0] * 5), (None, 240, *[9.0] * 5)]
    got = sorted((r.symbol, r.timestamp, r.close, r.is_filled) for r in gaps.fill_gaps(spark.createDataFrame(rows, cols)).collect())
    assert got == [("S", 0, 1.0, False), ("S", 60, 1.0, True), ("S", 120, None, False), ("S", 180, None, True), ("S", 240, 3.0, False)]
