"""A large family of near copies against brute force; the texts are made up by the test."""

from __future__ import annotations

import random

from candleflow.llm import near_duplicates


def test_a_large_family_equals_brute_force(spark):
    rng = random.Random(11)
    words = [f"w{rng.randrange(5000)}" for _ in range(150)]
    edited = [rng.sample(range(150), 3) for _ in range(6)]
    rows = []
    for i in range(500):
        copy = list(words)
        for _ in range(rng.choice([1, 3, 4, 5, 6, 9])):
            at, kind = rng.randrange(len(copy)), rng.random()
            if kind < 0.6:
                copy[at] = f"x{rng.randrange(10**6)}"
            elif kind < 0.8:
                del copy[at]
            else:
                copy.insert(at, f"x{rng.randrange(10**6)}")
        for at in rng.choice([[], [], *edited]):
            copy[min(at, len(copy) - 1)] = f"shared{at}"
        rows.append((i, " ".join(copy[rng.choice([0, 0, 15, 40]):])))
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if 100 * both >= 85 * (len(one) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    want = {i: root(i) for i in range(len(rows))}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(docs, 3, 85).collect()}
    assert got == want
    assert len(set(want.values())) > 20
