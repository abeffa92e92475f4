"""The tree of shared conversation beginnings against brute force, on invented turns."""

from __future__ import annotations

import hashlib
import random

from candleflow.llm import prefix_tree


def plain(rows):
    """Every node of the tree, computed from whole conversations held in memory."""
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, [])
            if turn is not None:
                turns[conv].append((turn, role or "", text or ""))
    paths = {c: [t[1:] for t in sorted(found)] for c, found in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    below = {}
    for node in members:
        for d in range(len(node) + 1):
            below.setdefault(node[:d], []).append(node)
    parents = {node[:-1] for node in members if node}
    found = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        found.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below[node]), sum(x not in parents for x in below[node]),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def invented_turns(seed):
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(-5, 4000), 150):
        for turn in range(rng.choice([0, 1, 2, 4, 9])):
            rows.append((conv, turn * 2, rng.choice(["user", "user", None]), rng.choice(["héllo", "so", "", None]) if turn else "hi"))
        if rng.random() < 0.3:
            rows.append((conv, None, "no turn", "ignored"))
    tied = [(9001, 1, "b", "x"), (9001, 1, "a", "y"), (9002, 1, "a", "y"), (9002, 1, "b", "x"), (9002, 1, "b", "x")]
    return rows + tied + [(None, 1, "user", "nobody"), (9003, 5, "user", "long " * 50_000)] + [(9004, k, "user", "on") for k in range(300)]


def result(spark, rows, shard):
    turns = spark.createDataFrame([(*r, 7, "clash", 1) for r in rows], "conv_id long, turn long, role string, text string, depth int, root string, owner int")
    return sorted((tuple(r) for r in prefix_tree.prefix_tree(turns.repartition(3), shard).collect()), key=str)


def test_equals_whole_conversations_compared(spark):
    rows = invented_turns(1)
    for shard in (3, 1000):
        assert result(spark, rows, shard) == plain(rows)
    assert result(spark, [], 10) == []


def test_queue_hands_out_messages_in_order_after_spilling():
    rng = random.Random(2)
    queue, waiting = prefix_tree.SpillingQueue(limit=20), []
    for _ in range(3000):
        if waiting and rng.random() < 0.4:
            waiting.sort()
            assert queue.first() == waiting[0] and queue.pop() == waiting.pop(0)
        else:
            waiting.append((rng.randrange(50), rng.randrange(9)))
            queue.push(waiting[-1])
    assert [queue.pop() for _ in waiting] == sorted(waiting) and queue.first() is None
