"""Removal of repeated passages against brute force, on texts that the test makes up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from candleflow.llm import repeated_passages

WORD = re.compile("[^ \t\n\x0b\x0c\r]+")
SCHEMA = "doc_id long, text string, n_words string, window long, windows string, owner int"


def plain(rows, n):
    """The words left of every row, by comparing all windows."""
    owner = {}
    split = [(i, WORD.findall(t or "")) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - n + 1):
            if i is not None:
                key = tuple(words[k : k + n])
                owner[key] = min(i, owner.get(key, i))
    left = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - n + 1):
            if i is not None and owner[tuple(words[k : k + n])] < i:
                gone.update(range(k, k + n))
        left.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(left, key=str)


def made_up_texts(seed):
    rng = random.Random(seed)
    prose = lambda size: " ".join(rng.choice("abcdefghijKLMNé") + str(rng.randrange(40)) for _ in range(size))
    shared = [prose(size) for size in (13, 14, 30, 60, 12)]
    rows = []
    for i in range(120):
        parts = [prose(rng.randrange(1, 40)), rng.choice(shared), prose(rng.randrange(1, 40)), rng.choice(shared)]
        rows.append((i * 3, rng.choice([" ", "\n", " \t"]).join(rng.sample(parts, rng.randint(1, 4)))))
    copies = [(1000 + k, rows[5][1]) for k in range(300)]
    odd = [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "same words " * 40), (2005, "same words " * 9),
           (2006, shared[2].upper()), (2007, shared[3] + "\xa0" + prose(3)), (3, rows[7][1]), (3, rows[7][1]), (None, shared[3]), (-4, shared[2])]
    return rows + copies + odd


def result(spark, rows, n=13):
    docs = spark.createDataFrame([(i, t, "clash", 1, "clash", 2) for i, t in rows], SCHEMA).repartition(5)
    return sorted((tuple(r) for r in repeated_passages.remove_repeated_passages(docs, n).collect()), key=str)


def test_removes_what_all_windows_compared_say(spark):
    rows = made_up_texts(1)
    assert result(spark, rows) == plain(rows, 13)
    assert result(spark, rows[:60], 4) == plain(rows[:60], 4)


def test_the_sketch_never_loses_a_repeated_window(spark):
    docs = spark.createDataFrame([(t,) for _, t in made_up_texts(2)], "text string").repartition(6)
    table = repeated_passages.unpacked(repeated_passages.repeated_cells(docs, 13))
    seen, twice = set(), set()
    for _, text in made_up_texts(2):
        data = np.frombuffer((text or "").encode(), np.uint8)
        anchors = set(repeated_passages.text_windows(data, np.array([0, len(data)]), 13)[1].tolist())
        twice |= seen & anchors
        seen |= anchors
    assert repeated_passages.maybe_repeated(table, np.array(sorted(twice), np.uint64)).all()
    once = np.array(sorted(seen - twice), np.uint64)
    assert repeated_passages.maybe_repeated(table, once).mean() < 0.01


def test_a_very_long_text_and_an_empty_table(spark):
    long = " ".join(f"w{k}" for k in range(400_000))
    got = result(spark, [(1, "w7 " * 3 + " ".join(f"w{k}" for k in range(100, 150))), (2, long)])
    assert [r[:3] for r in got] == [(1, 53, 0), (2, 400_000, 50)]
    assert hashlib.sha256(got[1][3].encode()).hexdigest() == hashlib.sha256(
        " ".join(f"w{k}" for k in range(400_000) if not 100 <= k < 150).encode()).hexdigest()
    assert result(spark, []) == []
