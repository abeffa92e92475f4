"""Repetitions within texts against brute force, on texts that the test makes up."""

from __future__ import annotations

import random
import re

import numpy as np

from candleflow.llm import repetitions

WORD = re.compile("[^ \t\n\x0b\x0c\r]+")


def plain_runs(words, copies, least):
    """Every maximal stretch of a period, by comparing all pairs of words at that distance."""
    runs = {}
    for p in range(1, len(words) // copies + 1):
        at = 0
        while at + p < len(words):
            end = at
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end - at + p
            if end > at and length >= max(least, copies * p):
                # The first period to claim a stretch is its smallest.
                inside = any(s <= at and at + length <= s + n for s, n in runs)
                if not inside:
                    runs[at, length] = p
            at = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def random_texts(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(6)):
            unit = [rng.choice("abAé") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 17, 40]))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 200)] + [rng.choice("abc")] * rng.randrange(3)
        yield words


def test_runs_equal_all_pairs_compared():
    for copies, least in ((4, 6), (2, 2), (3, 1)):
        for words in random_texts(copies, 400):
            hashed = np.array([hash(("w", w)) & (2**64 - 1) for w in words], np.uint64)
            assert repetitions.find_runs(hashed, len(words), copies, least) == plain_runs(words, copies, least), words


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(i, " ".join(words)) for i, words in enumerate(random_texts(9, 200))]
    rows += [(None, "x " * 7), (1, None), (2, ""), (3, " \n"), (1, "a b " * 4 + "a"), (1, "a b " * 4 + "a"), (5, "A a " * 3), (6, "no\xa0no " * 5)]
    docs = spark.createDataFrame([(i, t, "clash", 2) for i, t in rows], "doc_id long, text string, runs string, n_words int")
    want = []
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = plain_runs(words, 4, 6)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        want.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in repetitions.collapse_repetitions(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repetitions.collapse_repetitions(docs.limit(0)).count() == 0
    digests = repetitions.document_repetitions(docs).where("doc_id IS NULL").first()
    assert (digests["n_runs"], digests["start"], digests["length"], digests["period"], digests["exponent_milli"]) == (1, 0, 7, 1, 7000)


def test_a_million_words_take_seconds():
    one = np.zeros(1_000_000, np.uint64) + np.uint64(5)
    assert repetitions.find_runs(one, len(one)) == [(0, 1_000_000, 1)]
    rng = np.random.default_rng(1)
    unit = rng.integers(0, 2**63, 100_000).astype(np.uint64)
    assert repetitions.find_runs(np.tile(unit, 5)[:-7], 500_000) == [(0, 499_993, 100_000)]
