"""Remove passages that another document already holds.

A window is a run of a few consecutive words. Nearly all windows of a corpus occur once, so a count-min sketch
tells first which ones may occur in two documents, and only those are grouped exactly.

To keep the sketch small, it does not count each window but its anchor: of the shorter runs inside the window, the
one with the smallest hash. Equal windows have equal anchors and neighbouring windows mostly share theirs, so
there are about four times fewer anchors than windows. The count of an anchor is never below that of a window that
it stands for, hence no repeated window is lost.

The sketch has DEPTH rows of cells, cut into SEGMENTS. Each task sends the cells that its texts touch, two bytes
each; cells are added up segment by segment, and one bit a cell says whether two documents may have met there.
These bits (SEGMENTS * DEPTH * 8 KiB, which is 64 MiB, whatever the corpus) travel to every worker, compressed, since few
are set in all but the largest corpora. As a corpus outgrows them, more unrepeated windows reach the exact grouping, which changes its cost but not its result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.words import mix, rows_of, sequence_hashes, span_hashes, text_chunks, word_hashes, word_spans
from candleflow.sources.tables import read_table

WINDOW_WORDS = 13
DEPTH = 2
SEGMENTS = 4096
SEGMENT_CELLS = 1 << 16
#: A task sends its cells each time it has gathered this many anchors.
GATHERED = 1_000_000


def text_windows(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor and row of every window of `n` words that lies within one row."""
    words, firsts = word_hashes(data, offsets, fold_case=False)
    row = rows_of(firsts)
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = max(1, (2 * n) // 3)
    inner = sequence_hashes(words, short)
    anchors = inner[: len(words) - n + 1].copy()
    for k in range(1, n - short + 1):
        np.minimum(anchors, inner[k : k + len(anchors)], out=anchors)
    whole = row[n - 1 :] == row[: len(row) - n + 1]
    return sequence_hashes(words, n)[whole], anchors[whole], row[: len(row) - n + 1][whole]


def cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segment of every anchor, and its cell in each of the segment's rows (one column a row)."""
    spread = mix(anchors + np.uint64(0x9E3779B97F4A7C15))
    places = np.stack([(spread >> np.uint64(16 * k)).astype(np.uint16) for k in range(DEPTH)], axis=1)
    return ((spread >> np.uint64(32)) % np.uint64(SEGMENTS)).astype(np.int32), places


def _partition_sketches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    waiting, held = [], 0

    def flush() -> pa.RecordBatch:
        # The third occurrence of an anchor says no more than the second.
        anchors, counts = np.unique(np.concatenate(waiting), return_counts=True)
        segment, places = cells(np.repeat(anchors, np.minimum(counts, 2)))
        order = np.argsort(segment, kind="stable")
        segment, places = segment[order], places[order]
        cuts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        packed = [part.tobytes() for part in np.split(places, cuts[1:])]
        return pa.RecordBatch.from_arrays([pa.array(segment[cuts], pa.int32()), pa.array(packed, pa.binary())], ["segment", "cells"])

    for batch in batches:
        for _, _, data, offsets in text_chunks(batch["text"]):
            _, anchors, row = text_windows(data, offsets, n)
            if not len(anchors):
                continue
            order = np.lexsort((anchors, row))
            anchors, row = anchors[order], row[order]
            waiting.append(anchors[np.r_[True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])]])
            held += len(waiting[-1])
            if held >= GATHERED:
                yield flush()
                waiting, held = [], 0
    if waiting:
        yield flush()


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each cell that was touched twice, for segments that have any.

    Rows arrive ordered by segment, so one segment is held at a time.
    """
    current, counts, done = None, np.zeros((DEPTH, SEGMENT_CELLS), np.uint8), []

    def results() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.int32()), pa.array([x for _, x in done], pa.binary())], ["segment", "bits"])

    def finish() -> None:
        bits = np.packbits(counts >> 1, bitorder="little").tobytes()
        if bits.count(0) < len(bits):
            done.append((current, zlib.compress(bits, 1)))
        counts[:] = 0

    for batch in batches:
        segments = batch["segment"].to_numpy()
        cuts = np.flatnonzero(np.r_[True, segments[1:] != segments[:-1]]) if len(segments) else []
        for first, last in zip(cuts, [*cuts[1:], len(segments)]):
            if segments[first] != current:
                if current is not None:
                    finish()
                current = int(segments[first])
            places = np.frombuffer(b"".join(batch["cells"].slice(first, last - first).to_pylist()), np.uint16).reshape(-1, DEPTH)
            for k in range(DEPTH):
                touched, times = np.unique(places[:, k], return_counts=True)
                counts[k, touched] = np.minimum(2, counts[k, touched] + times)
        yield results()
        done = []
    if current is not None:
        finish()
        yield results()


def repeated_cells(docs: DataFrame, n: int) -> dict[int, bytes]:
    """The merged sketch of all texts: for each segment, a bit a cell, set if two documents may have met there."""
    parts = docs.select("text").mapInArrow(lambda batches: _partition_sketches(batches, n), "segment int, cells binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge_segments, "segment int, bits binary")
    return {row["segment"]: bytes(row["bits"]) for row in merged.toLocalIterator()}


def unpacked(sketch: dict[int, bytes]) -> np.ndarray:
    """The bits of a merged sketch, one row a segment."""
    table = np.zeros((SEGMENTS, DEPTH * SEGMENT_CELLS // 8), np.uint8)
    for segment, bits in sketch.items():
        table[segment] = np.frombuffer(zlib.decompress(bits), np.uint8)
    return table


def maybe_repeated(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether the sketch's smallest count of each anchor is two or more."""
    segment, places = cells(anchors)
    held = np.ones(len(anchors), bool)
    for k in range(DEPTH):
        at = places[:, k].astype(np.int64) + k * SEGMENT_CELLS
        held &= (table[segment, at >> 3] >> (at & 7).astype(np.uint8)) & np.uint8(1) == 1
    return held


def candidate_windows(docs: DataFrame, sketch: Broadcast, n: int) -> DataFrame:
    """doc_id and window (hash) of all windows that may occur in two documents, once for each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = unpacked(sketch.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                windows, anchors, row = text_windows(data, offsets, n)
                keep = maybe_repeated(table, anchors)
                windows, row = windows[keep], row[keep]
                order = np.lexsort((windows, row))
                windows, row = windows[order], row[order]
                new = np.r_[True, (windows[1:] != windows[:-1]) | (row[1:] != row[:-1])] if len(row) else keep[:0]
                ids = batch["doc_id"].slice(first, last - first).take(pa.array(row[new]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(windows[new].view(np.int64))], ["doc_id", "window"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, window long")


def _without(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch["text"]):
            starts, ends, firsts = word_spans(data, offsets)
            windows = sequence_hashes(span_hashes(data, starts, fold_case=False), n)
            raw, texts, removed = data.tobytes(), [], []
            for k, gone in enumerate(batch["windows"].slice(first, last - first)):
                a, b = firsts[k], firsts[k + 1]
                keep = np.ones(b - a, bool)
                if gone.is_valid and b - a >= n:
                    hits = np.flatnonzero(np.isin(windows[a : b - n + 1], gone.values.to_numpy().view(np.uint64)))
                    edges = np.zeros(b - a + 1, np.int64)
                    np.add.at(edges, hits, 1)
                    np.add.at(edges, hits + n, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                spans = zip(starts[a:b][keep].tolist(), ends[a:b][keep].tolist())
                texts.append(b" ".join([raw[x:y] for x, y in spans]).decode())
                removed.append(len(keep) - int(keep.sum()))
            columns = [batch["doc_id"].slice(first, last - first), pa.array(np.diff(firsts)), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and text (the words left, joined by single spaces) of every row of `docs`.

    A word goes if it lies in a window of `words` consecutive words that also occurs in a document with a smaller
    doc_id. Windows are judged on the texts as given, so what one removal leaves never matters to another.
    Words are compared as written. A NULL or empty text has no words; a text shorter than a window stays whole. Rows
    that share a doc_id are one document, which loses nothing to itself. A row without a doc_id has no place in the order:
    it stays whole and removes nothing. Columns of `docs` other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    placed = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(placed, words))
    found = candidate_windows(placed, sketch, words)
    owners = found.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    gone = found.join(owners.drop("last"), "window").where("doc_id > owner").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    return docs.join(gone, "doc_id", "left").mapInArrow(
        lambda batches: _without(batches, words), "doc_id long, n_words long, n_removed long, text string")


def document_new_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop passages that earlier documents hold, so that training sees each once; lists what is left of every document."""
    left = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
