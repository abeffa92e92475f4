"""Stretches in which a text repeats itself, word for word, again and again.

A run is a stretch of words with a period: each word equals the one a period before it. Runs are found as texts
are appended, by catchers for squares (a sequence of words twice in a row). A catcher sits on a completed block of words
whose length is a power of two, and watches whether the block comes again one period later, for all periods between
about twice and four times its length; each period so falls to the blocks of one length. A catch is compared word by word
to both sides, until it is known how far the repetition reaches: new squares of a known run merge into it.

Texts are appended one after the other with a mark between them that equals no word, and all catchers of
one block length compare their next words in one vector operation. Work grows with n log n for n words, whatever they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.llm.words import mix, rows_of, span_hashes, text_chunks, word_spans

COPIES = 4
LEAST_WORDS = 6
#: Words of one block length that are compared at once, to bound memory.
COMPARED = 1 << 22


def _agreement(one: np.ndarray, two: np.ndarray) -> int:
    """How many words from the start on are equal."""
    at, step, size = 0, 16, min(len(one), len(two))
    while at < size:
        differs = one[at : at + step] != two[at : min(at + step, size)] if at + step <= size else one[at:size] != two[at:size]
        if differs.any():
            return at + int(differs.argmax())
        at, step = min(at + step, size), step * 2
    return size


def _catches(words: np.ndarray, blocks: np.ndarray, size: int, shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks of `size` words and the periods after which each comes again, `shifts` times in a row."""
    least, most = 2 * size - 1, 4 * size - 2
    starts = np.arange(0, len(blocks) - most, size)
    found = []
    for at in range(0, len(starts), max(1, COMPARED // (2 * size))):
        some = starts[at : at + max(1, COMPARED // (2 * size))]
        later = sliding_window_view(blocks, 2 * size)[some + least]
        row, period = np.nonzero(later == blocks[some][:, None])
        found.append(np.stack([some[row], period + least]))
    # Blocks near the end cannot look ahead over all periods.
    for start in range(len(starts) * size, len(blocks) - least, size):
        period = np.flatnonzero(blocks[start + least : start + most + 1] == blocks[start]) + least
        found.append(np.stack([np.full(len(period), start), period]))
    start, period = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    for k in range(2, shifts + 1):
        inside = start + k * period < len(blocks)
        start, period = start[inside], period[inside]
        again = blocks[start + k * period] == blocks[start]
        start, period = start[again], period[again]
    return start, period


def find_runs(words: np.ndarray, longest: int, copies: int = COPIES, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run of at least `copies` periods and `least_words` words, in that order.

    `words` are hashes; no run is longer than `longest`. `copies` is 2 or more. A run reaches as far as its period holds.
    """
    runs, covered = [], np.zeros(len(words), np.int64)
    # `covered` holds, for every word, where the last run that contains it ends.
    size, blocks = 1, words
    while copies * (2 * size - 1) <= longest and len(blocks) > 2 * size - 1:
        start, period = _catches(words, blocks, size, max(1, copies - 2))
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        cuts = np.flatnonzero(np.r_[True, period[1:] != period[:-1]]) if len(period) else []
        for first, last in zip(cuts, [*cuts[1:], len(period)]):
            p = int(period[first])
            # Within a run of a smaller period, its multiples are no periods of their own.
            caught = start[first:last]
            caught = caught[covered[caught] < caught + 2 * p]
            at = 0
            while at < len(caught):
                s = int(caught[at])
                end = s + p + _agreement(words[s:], words[s + p :])
                begin = s - _agreement(words[:s][::-1], words[: s + p][::-1])
                if end - begin >= max(least_words, copies * p) and covered[begin] < end:
                    runs.append((begin, end - begin, p))
                    covered[begin:end] = np.maximum(covered[begin:end], end)
                at = max(at + 1, int(np.searchsorted(caught, end - p - size, "right")))
        blocks = mix(blocks[:-size] * np.uint64(0x9E3779B97F4A7C15) + blocks[size:])
        size *= 2
    return sorted(runs)


def _collapse(batches: Iterator[pa.RecordBatch], copies: int, least_words: int) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch["text"]):
            starts, ends, firsts = word_spans(data, offsets)
            sizes = np.diff(firsts)
            # Each text is followed by a mark of its own.
            words = mix(np.arange(len(starts) + len(sizes), dtype=np.uint64) + np.uint64(0xABCD << 40))
            words[np.arange(len(starts)) + rows_of(firsts)] = span_hashes(data, starts, fold_case=False)
            begins = firsts[:-1] + np.arange(len(sizes))
            runs, keep = [[] for _ in sizes], np.ones(len(words), bool)
            for start, length, period in find_runs(words, int(sizes.max(initial=0)), copies, least_words):
                row = int(np.searchsorted(begins, start, "right")) - 1
                runs[row].append((start - int(begins[row]), length, period))
                keep[start + period : start + length] = False
            raw, texts = data.tobytes(), []
            for a, b, begin in zip(firsts[:-1], firsts[1:], begins):
                kept = keep[begin : begin + b - a]
                texts.append(b" ".join([raw[x:y] for x, y in zip(starts[a:b][kept].tolist(), ends[a:b][kept].tolist())]).decode())
            found = pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], kind)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, last - first), pa.array(sizes), found, pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "runs", "text"])


def collapse_repetitions(docs: DataFrame, copies: int = COPIES, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_words, runs and text of every row of `docs` (doc_id, text; other columns are ignored).

    runs lists start (word number from 0), length and period in words of each stretch that repeats at least `copies`
    times with no smaller period, at least `least_words` long, and as long as the period holds; they are ordered by start,
    then length, and may overlap. text keeps the first period of each run and all words outside, joined by single spaces; a
    word that another run repeats goes too. Words are compared as written. A NULL or empty text has no words and no runs.
    Rows are independent, so repeated rows and a NULL doc_id are answered like any other.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _collapse(batches, copies, least_words),
        "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def document_repetitions(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = collapse_repetitions(docs)
    ordered = F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    lines = F.transform(F.array_sort(ordered), lambda r: F.concat_ws(",", r.start, r.length, r.period))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    return found.select("doc_id", "n_words", "text", F.size("runs").cast("long").alias("n_runs"), best.alias("b"), lines.alias("lines")).select(
        "doc_id", "n_runs", "b.start", "b.length", "b.period", F.floor(1000 * F.col("b.length") / F.col("b.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join("lines", "\n"), F.when(F.size("lines") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
