"""The tree of shared beginnings of conversations, with totals for every subtree.

Each distinct sequence of first turns is a node, and the sequence without its last turn is the parent. Totals of a
subtree are found by time-forward processing: nodes are sorted so that deeper ones come first, and each sends its total
to its parent through a priority queue that hands it over when the parent's turn comes.

A tree is cut into shards before that, because one beginning may be shared by most conversations. The topmost node
of a path that at most SHARD conversations share is the root of a shard, so a shard has no more than SHARD nodes at any depth.
What shards' roots pass on is summed per parent, and the nodes above them, shared by up to SHARD**2
conversations, are cut in the same way, and so on: a billion conversations need three steps.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleflow.session import new_work_dir

SHARD = 1000
#: Messages that a queue keeps in memory; more go to a file in the folder that Spark gives its workers for spilling.
QUEUED = 1_000_000
NODE = ["depth", "one", "two"]
TOTALS = "n_children long, n_leaves long, saved_tokens long"


class SpillingQueue:
    """A priority queue that moves its messages to sorted files when it holds too many."""

    def __init__(self, limit: int = QUEUED):
        self.limit, self.held, self.files = limit, [], []

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        file.seek(0)
        while True:
            try:
                yield from pickle.load(file)
            except EOFError:
                return

    def push(self, message: tuple) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.limit:
            folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            file = tempfile.TemporaryFile(dir=folder)
            ordered = sorted(self.held)
            for at in range(0, len(ordered), 10_000):
                pickle.dump(ordered[at : at + 10_000], file)
            rest = self._read(file)
            heapq.heappush(self.files, (next(rest), len(self.files), rest))
            self.held = []

    def first(self) -> tuple | None:
        """The smallest message, which stays in the queue."""
        heads = [*self.held[:1], *(head for head, _, _ in self.files[:1])]
        return min(heads) if heads else None

    def pop(self) -> tuple:
        if not self.files or (self.held and self.held[0] <= self.files[0][0]):
            return heapq.heappop(self.held)
        message, name, rest = self.files[0]
        following = next(rest, None)
        if following is None:
            heapq.heappop(self.files)
        else:
            heapq.heapreplace(self.files, (following, name, rest))
        return message


def pass_totals_up(batches: Iterator[pa.RecordBatch], limit: int = QUEUED) -> Iterator[pa.RecordBatch]:
    """Totals of each node's subtree; rows come shard by shard, deeper nodes first."""
    shard, queue = None, SpillingQueue(limit)
    for batch in batches:
        found = []
        for root, depth, one, two, up_one, up_two, own, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
            if root != shard:
                shard, queue = root, SpillingQueue(limit)
            saved += own
            # Nodes and messages have the same order: by depth from the deepest, then by name.
            while (message := queue.first()) is not None and message[:3] == (-depth, one, two):
                _, _, _, more_leaves, more_saved = queue.pop()
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            found.append((depth, one, two, children, leaves, saved))
            if (root["depth"], root["one"], root["two"]) != (depth, one, two):
                queue.push((1 - depth, up_one, up_two, leaves, saved))
        if found:
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, [*NODE, "n_children", "n_leaves", "saved_tokens"])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """conv_id, depth, one and two (the name of the first `depth` turns), up_one and up_two (its parent's), size (of the last text).

    Depth 0 is the beginning without any turn.
    """
    real = turns.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = real.withColumn("depth", F.row_number().over(in_order).cast("long"))
    named = placed.select(
        "conv_id", "depth", F.length("text").cast("long").alias("size"),
        F.xxhash64("depth", "role", "text").alias("a"), F.xxhash64("text", "role", "depth", F.lit(1)).alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    named = named.withColumn("one", F.bit_xor("a").over(so_far)).withColumn("two", F.bit_xor("b").over(so_far))
    paths = named.select("conv_id", *NODE, F.col("one").bitwiseXOR(F.col("a")).alias("up_one"), F.col("two").bitwiseXOR(F.col("b")).alias("up_two"), "size")
    none = F.lit(0).cast("long")
    starts = turns.where("conv_id IS NOT NULL").select("conv_id").distinct().select("conv_id", *(none.alias(c) for c in [*NODE, "up_one", "up_two", "size"]))
    return starts.unionByName(paths)


def _sequence_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined conv_ids, which arrive in order, so none are gathered."""
    node, digest = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([x], pa.int64()) for x in node), pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])

    for batch in batches:
        for *name, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if name != node:
                if node is not None:
                    yield result()
                node, digest = name, hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
    if node is not None:
        yield result()


def prefix_tree(turns: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations in `turns` (conv_id, turn, role, text).

    Returns conv_id (the smallest that begins so), depth (number of turns), parent_conv_id (the parent's conv_id, NULL
    at the root), n_convs, n_children, n_leaves (childless nodes in the subtree), saved_tokens (characters that need no second
    reading if each node's last text is kept once, summed over the subtree) and ends_sha256 (of the comma-joined,
    ascending conv_ids that end here).

    Turns are ordered by `turn`, equal ones by role and text; each row is a turn of its own, repeated rows too.
    A row whose `turn` is NULL names a conversation without adding a turn, so that empty ones take part. A NULL role
    or text is empty. Rows without a conv_id are left out. No rows give no nodes. Other columns are ignored.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "prefix-tree")
    conversation_paths(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    stats = paths.groupBy(*NODE).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"))
    most = stats.agg(F.max("n_convs")).first()[0] or 0
    steps = 1
    while shard**steps < most:
        steps += 1

    # Along a conversation fewer and fewer others take part, so the first node within a limit heads all that follow.
    along = Window.partitionBy("conv_id")
    step = sum((F.when(F.col("n_convs") > shard**k, 1).otherwise(0) for k in range(1, steps)), F.lit(1))

    def head(at: int) -> Column:
        return F.min(F.when(F.col("n_convs") <= shard**at, F.struct(*NODE))).over(along)

    placed = paths.join(stats, NODE).withColumn("step", step).withColumn("root", F.element_at(F.array(*(head(k) for k in range(1, steps + 1))), F.col("step")))
    placed = placed.withColumn("parent_conv_id", F.lag("owner").over(along.orderBy("depth")))
    placed.where("conv_id = owner").drop("owner").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    names = ", ".join(f"{c} long" for c in NODE)
    done = spark.createDataFrame([], f"{names}, {TOTALS}")
    for at in range(1, steps + 1):
        here = nodes.where(F.col("step") == at)
        below = done.join(nodes.where((F.col("step") < at) & (F.col("root") == F.struct(*NODE))).select(*NODE, "up_one", "up_two"), NODE)
        heard = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two")).agg(
            F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ["n_children", "n_leaves", "saved_tokens"]]
        own = ((F.col("n_convs") - 1) * F.col("size")).alias("own")
        ordered = here.join(heard, NODE, "left").select("root", *NODE, "up_one", "up_two", own, *sums).repartition("root").sortWithinPartitions(
            "root", F.desc("depth"), "one", "two")
        ordered.mapInArrow(lambda batches: pass_totals_up(batches), f"{names}, {TOTALS}").write.parquet(f"{folder}/totals/at={at}")
        done = spark.read.parquet(f"{folder}/totals").drop("at")

    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv_id")
    ends = last.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(_sequence_digests, f"{names}, ends_sha256 string")
    return nodes.join(done, NODE).join(ends, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
