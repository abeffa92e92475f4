"""Personal data in texts with very long runs; the addresses are made up for the test."""

from __future__ import annotations

import time

from candleflow.llm import personal_data


def test_long_runs_neither_fail_nor_stall(spark):
    texts = ["1.2.3." + "0" * 10_000 + "4", "1.2.3." + "0" * 9_000, "1.2.3." + "9" * 9_000, "me@example.com " + "a" * 1_000_000, "+1" * 200_000]
    began = time.monotonic()
    assert [personal_data.certain_spans(t) for t in texts[:3]] == [[(1, 0, 10_007)], [(1, 0, 9_006)], []]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == len(texts)
    assert time.monotonic() - began < 60
