"""Pack documents into as few training sequences of a fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest. What is left is a bin packing
problem with at most `capacity` different lengths, however many documents there are, so it is solved on
the histogram of lengths: as a configuration linear program, whose variables say how often each way to
fill a sequence (a configuration) is used. Multiplicative weights price the lengths, a knapsack dynamic
program finds the best configuration at those prices, and amounts are rounded to whole
sequences. Configurations without waste come first, then those that leave room. Best fit places the rest, or
everything if that takes fewer sequences. Only the histogram and one number per task reach
the driver.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.encoding import word_encoder
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
ROUNDS = 60
RATE = 0.02
SHARE = 0.25
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

Packing = list[tuple[tuple[int, ...], int]]


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every capacity: the best total price of lengths that fit, and the length to take first (0: none).

    `prices[n]` is what one item of length n is worth; an item may be taken again and again.
    Of equally good lengths the longest is taken, because short ones find a place more easily later.
    """
    size = len(prices)
    best, first = np.zeros(size), np.zeros(size, np.int64)
    for room in range(1, size):
        values = prices[1 : room + 1] + best[room - 1 :: -1][:room]
        k = room - 1 - int(values[::-1].argmax())
        if values[k] > best[room - 1]:
            best[room], first[room] = values[k], k + 1
        else:
            best[room], first[room] = best[room - 1], -1
    return best, first


def _filled(first: np.ndarray, room: int) -> list[int]:
    """The lengths that the knapsack takes for a room."""
    taken = []
    while room > 0 and first[room]:
        if first[room] > 0:
            taken.append(int(first[room]))
            room -= taken[-1]
        else:
            room -= 1
    return taken


def configurations(counts: np.ndarray, spare: int = 0, rounds: int = ROUNDS, rate: float = RATE, share: float = SHARE) -> tuple[Packing, np.ndarray]:
    """Sequences with at most `spare` free places by multiplicative weights over the configuration program; and the counts they leave.

    A length's price starts at its share of a sequence, so that configurations without waste are best.
    Each round uses, for every length, the best configuration that holds it, for the part `share` of what
    is left of all its lengths, in whole sequences and at least one; then lengths that lag behind gain weight and the others lose it.
    """
    capacity = len(counts) - 1
    left, demand = counts.copy(), np.maximum(counts, 1)
    weights, found = np.ones(capacity + 1), []
    for _ in range(rounds):
        prices = np.where(left > 0, np.arange(capacity + 1) * weights, -1.0)
        _, first = knapsack(prices)
        before = left.copy()
        for length in range(capacity, 0, -1):
            if left[length] <= 0:
                continue
            taken = Counter([length, *_filled(first, capacity - length)])
            if sum(k * n for k, n in taken.items()) < capacity - spare:
                continue
            most = int(min(left[k] // n for k, n in taken.items()))
            copies = max(int(share * most), min(most, 1))
            if copies > 0:
                for k, n in taken.items():
                    left[k] -= n * copies
                found.append((tuple(sorted(taken.elements(), reverse=True)), copies))
        lag = left / demand
        weights *= np.exp(rate * (lag - (left.sum() / demand.sum())))
        weights /= weights[1:].max()
        if (before == left).all():
            break
    return found, left


def best_fit(counts: np.ndarray) -> Packing:
    """Place lengths from long to short, each where the least room stays; alike sequences are placed at once."""
    capacity = len(counts) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        waiting, room = int(counts[length]), length
        while waiting and room < capacity:
            if not by_room[room]:
                room += 1
                continue
            held, copies = by_room[room].pop()
            used = min(copies, waiting)
            if used < copies:
                by_room[room].append((held, copies - used))
            by_room[room - length].append(((*held, length), used))
            waiting -= used
        each = capacity // length
        for n, copies in ((each, waiting // each), (waiting % each, 1)):
            if n and copies:
                by_room[capacity - n * length].append(((length,) * n, copies))
    return [group for groups in by_room.values() for group in groups]


def pack_lengths(counts: np.ndarray) -> Packing:
    """Groups of alike sequences (their lengths in order, number of sequences) for `counts[n]` items of each length n."""
    full, left = configurations(counts)
    roomy, rest = configurations(left, spare=len(counts) - 1)
    return min(full + best_fit(left), full + roomy + best_fit(rest), best_fit(counts), key=lambda packing: sum(n for _, n in packing))


def _slots(packing: Packing) -> dict[str, np.ndarray]:
    """Runs of places for items of one length, in order of length: first place's number, sequence and offset."""
    runs, sequence = [], 0
    for lengths, copies in packing:
        offset = 0
        for length in lengths:
            runs.append((length, sequence, offset, copies))
            offset += length
        sequence += copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return {"first": np.cumsum(table[:, 3]) - table[:, 3], "sequence": table[:, 1], "offset": table[:, 2]}


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most `capacity` tokens of every document, each ended by `end_id`, without their ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = SEPARATOR_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    A NULL text is empty: its end id alone. Repeated rows and NULL doc_ids are packed like any other row.
    Other columns of `docs` are ignored. Pieces of one sequence never overlap and leave no gap between them.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    cut_documents(docs, tokenizer_path, capacity, end_id).write.parquet(f"{folder}/pieces")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            places = pa.array(np.arange(at, at + len(batch)))
            yield batch.append_column("part", pa.array(np.full(len(batch), part, np.int32))).append_column("at", places)
            at += len(batch)

    order = ["length", "doc_id", "piece"]
    ranked = spark.read.schema(PIECES).parquet(f"{folder}/pieces").repartitionByRange(*order).sortWithinPartitions(*order)
    ranked.mapInArrow(number, PIECES + ", part int, at long").write.parquet(f"{folder}/ranked")
    ranked = spark.read.schema(PIECES + ", part int, at long").parquet(f"{folder}/ranked")

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():
        counts[length] = n
    parts = dict(sorted(map(tuple, ranked.groupBy("part").count().collect())))
    before = dict(zip(parts, np.cumsum([0, *parts.values()]).tolist()))
    slots = spark.sparkContext.broadcast((_slots(pack_lengths(counts)), before))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, firsts = slots.value
        for batch in batches:
            if not len(batch):
                continue
            number = batch["at"].to_numpy() + np.array([firsts[p] for p in batch["part"].to_pylist()])
            run = np.searchsorted(runs["first"], number, "right") - 1
            sequence = runs["sequence"][run] + number - runs["first"][run]
            yield batch.select(PIECES_COLUMNS).append_column("sequence_id", pa.array(sequence)).append_column(
                "offset", pa.array(runs["offset"][run]))

    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")


PIECES_COLUMNS = [field.split()[0] for field in PIECES.split(", ")]


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of SEQUENCE_TOKENS tokens with little padding."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
