"""Lines that share most of their text, against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from candleflow.llm import line_dedup


def hash_of(text: str) -> int:
    return zlib.crc32(text.encode())


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("crowd", [3, 50])
def test_crowds_lose_no_link(spark, work_dir, monkeypatch, crowd):
    monkeypatch.setattr(line_dedup, "CROWD", crowd)
    rng = random.Random(5)
    ways = ["The invoice with the number {} has been paid in full", "{} is the reference of this order, which is now closed.",
            "ä{} {} stands on both sides of this long line of text {}"]
    lines = sorted({w.replace("{}", str(rng.randrange(10 ** rng.choice([2, 5])))) for w in ways for _ in range(110)} | {"", "x", "xy"})
    want = {(a, b) for i, a in enumerate(lines) for b in lines[i + 1:] if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}
    table = spark.createDataFrame([(t,) for t in lines + lines[:50]], "line string").withColumn("name", F.xxhash64("line"))
    names = {r["name"]: r["line"] for r in table.collect()}
    got = [tuple(sorted((names[r.a], names[r.b]))) for r in line_dedup.close_pairs(table, 2, os.path.join(work_dir, "lines")).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_numbered_lines_seldom_meet(spark, work_dir):
    numbers = random.Random(6).sample(range(100_000, 1_000_000), 3000)
    table = spark.createDataFrame([(f"Ticket {n} was closed by the support desk on request",) for n in numbers], "line string")
    folder = os.path.join(work_dir, "lines")
    got = line_dedup.close_pairs(table.withColumn("name", F.xxhash64("line")), 2, folder).count()
    alike = sum(sum(x != y for x, y in zip(str(a), str(b))) <= 2 for i, a in enumerate(numbers) for b in numbers[i + 1:])
    assert got >= alike > 0
    assert line_dedup.pairs_within(spark.read.parquet(f"{folder}/met-1")).count() < 500_000


def test_lines_with_words_put_in_meet_only_their_like(spark, work_dir):
    rng = random.Random(7)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    base = " ".join(word(rng.randrange(2, 9)) for _ in range(20))
    lines = set()
    for _ in range(400):
        at = rng.randrange(len(base))
        lines.add(base[:at] + word(6) + base[at:])
    lines |= {t[:70] + "#" + t[71:] for t in sorted(lines)[:40]} | {t[:30] + t[31:] for t in sorted(lines)[20:60]}
    lines = sorted(lines)
    table = spark.createDataFrame([(t,) for t in lines], "line string").withColumn("name", F.xxhash64("line"))
    names, folder = {r["name"]: r["line"] for r in table.collect()}, os.path.join(work_dir, "lines")
    got = {tuple(sorted((names[r.a], names[r.b]))) for r in line_dedup.close_pairs(table, 2, folder).collect()}
    compared = spark.read.parquet(f"{folder}/candidates").count()
    # Lines with different words of six letters are seldom close; a sample is compared in full.
    some = lines[::8]
    assert {p for p in got if set(p) <= set(some)} == {(a, b) for i, a in enumerate(some) for b in some[i + 1:] if distance(a, b) <= 2}
    assert len(got) >= 80 and compared < 10 * len(lines)


def test_copies_with_usual_words_put_in_meet_in_proportion(spark, work_dir):
    """Made-up copies of one line: what sets them apart are words that all of them have."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
    lines = set()
    while len(lines) < 1200:
        copy = list(words)
        for _ in range(3):
            copy.insert(rng.randrange(len(copy)), rng.choice(words))
        lines.add(" ".join(copy))
    compared = []
    for n in (300, 1200):
        some, folder = sorted(lines, key=hash_of)[:n], os.path.join(work_dir, str(n))
        table = spark.createDataFrame([(t,) for t in some], "line string").withColumn("name", F.xxhash64("line"))
        names = {r["name"]: r["line"] for r in table.collect()}
        got = {tuple(sorted((names[r.a], names[r.b]))) for r in line_dedup.close_pairs(table, 2, folder).collect()}
        assert all(distance(a, b) <= 2 for a, b in got)
        compared.append(spark.read.parquet(f"{folder}/candidates").count())
    assert compared[1] < 8 * max(compared[0], 300)
