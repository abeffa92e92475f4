"""Find test items of benchmarks inside training documents.

Test items are cut into entries of a few dozen words and kept in an inverted index with BM25 weights. Every passage
of every document is a query, and all entries that score above a threshold are retrieved. As in block-max WAND,
upper bounds decide what is scored: first the passage's words' highest weights anywhere in the index, then their
highest weights in each block of entries. Bounds are summed for many passages at once with NumPy, so nothing
above the threshold is missed. A retrieved item counts as leaked only if the document holds most of
its question and most of its answer, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.words import rows_of, sequence_hashes, text_chunks, word_hashes
from candleflow.sources.tables import read_table

ENTRY_WORDS = 48
#: Passages start every STEP words and have twice that length, so each run of STEP words lies in one as a whole.
STEP = 48
BLOCK = 8
K1, B = 1.2, 0.75
#: Part of an entry's own score that a passage must reach.
THRESHOLD = 0.6
SHINGLE = 5
OVERLAP = 0.8
#: Items in one index; a larger benchmark is searched in several passes.
INDEX_ITEMS = 50_000
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def plain_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of a string column's words in lower case without ASCII punctuation: first and last row, hashes, first words."""
    for first, last, data, offsets in text_chunks(pc.utf8_lower(texts)):
        yield (first, last, *word_hashes(_PLAIN[data], offsets))


def _words(text: str) -> np.ndarray:
    return next(plain_words(pa.array([text])))[2]


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is its last sentence or line, and its question all before; a single sentence is both."""
    parts = [p for p in re.split(r"(?<=[.!?])\s+|\n+", text) if re.search(r"\w", p)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _shingles(words: np.ndarray) -> np.ndarray:
    return np.unique(sequence_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places start, start + 1, ... of runs with the given counts."""
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class ItemIndex:
    """Inverted index of test items; weights are parts of an entry's own score, so one threshold fits all."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, terms, entries, owners = [], [], [], []
        for item_id, text in items:
            words = _words(text or "")
            if not len(words):
                continue
            question, answer = (_words(part) for part in question_and_answer(text))
            for part in np.array_split(words, -(-len(words) // ENTRY_WORDS)):
                terms.append(part)
                entries.append(np.full(len(part), len(owners)))
                owners.append(len(self.items))
            self.items.append((item_id, _shingles(question), min(SHINGLE, len(question)), _shingles(answer), min(SHINGLE, len(answer))))
        self.owners = np.array(owners, np.int64)
        if not owners:
            return
        pairs, often = np.unique(np.array([np.concatenate(terms), np.concatenate(entries).astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term, spread = np.unique(pairs[0], return_inverse=True, return_counts=True)
        entry = pairs[1].astype(np.int64)
        size = np.bincount(entry, often)
        rarity = np.log(1 + (len(owners) - spread + 0.5) / (spread + 0.5))[term]
        weight = rarity * often * (K1 + 1) / (often + K1 * (1 - B + B * (size / size.mean())[entry]))
        weight /= np.bincount(entry, weight)[entry]
        self.first = np.r_[0, np.cumsum(spread)]
        self.entry, self.weight = entry, weight
        self.highest = np.maximum.reduceat(weight, self.first[:-1])
        blocks = np.flatnonzero(np.r_[True, (np.diff(term) > 0) | (np.diff(entry // BLOCK) > 0)])
        self.block_first = np.searchsorted(blocks, self.first)
        self.block, self.block_highest = entry[blocks] // BLOCK, np.maximum.reduceat(weight, blocks)

    def search(self, words: np.ndarray, rows: np.ndarray) -> dict[tuple[int, int], float]:
        """Best score of every (row, item) with a passage above the threshold."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        found = np.flatnonzero(self.terms[at] == words)
        row, place, term = rows_of(rows)[found], found, at[found]
        steps = -(-np.diff(rows) // STEP)
        before = np.r_[0, np.cumsum(steps + 1)]
        step = before[row] + 1 + (place - rows[row]) // STEP
        # Passage p holds steps p and p + 1; a gap between rows keeps them apart.
        bound = np.bincount(step, self.highest[term], before[-1] + 2)
        likely = bound[:-1] + bound[1:] >= THRESHOLD
        passage, term = np.r_[step - 1, step], np.r_[term, term]
        kept = likely[passage]
        both = np.unique(passage[kept] * len(self.terms) + term[kept])
        passage, term = both // len(self.terms), both % len(self.terms)
        sums = self._sums(passage, self.block_first[term], self.block_first[term + 1], self.block, self.block_highest)
        if not len(sums[0]):
            return {}
        # Entries are scored for passages with a block whose bound reaches the threshold, and in those blocks only.
        chosen = np.isin(passage, sums[0])
        passage, term = passage[chosen], term[chosen]
        passage, entry, score = self._sums(passage, self.first[term], self.first[term + 1], self.entry, self.weight, sums[:2])
        row = np.searchsorted(before, passage, "right") - 1
        best: dict[tuple[int, int], float] = {}
        for key, value in zip(zip(row.tolist(), self.owners[entry].tolist()), score.tolist()):
            best[key] = max(value, best.get(key, 0))
        return best

    @staticmethod
    def _sums(passage, first, last, place, weight, within=None):
        """Passages, places and summed weights of those sums that reach the threshold."""
        runs, passage = _runs(first, last - first), np.repeat(passage, last - first)
        size = int(place.max()) + 1
        if within is not None:
            blocks = size // BLOCK + 1
            kept = np.isin(passage * blocks + place[runs] // BLOCK, within[0] * blocks + within[1])
            runs, passage = runs[kept], passage[kept]
        names, group = np.unique(passage * size + place[runs], return_inverse=True)
        total = np.bincount(group, weight[runs], len(names))
        names, total = names[total >= THRESHOLD - 1e-9], total[total >= THRESHOLD - 1e-9]
        return names // size, names % size, total

    def leaks(self, words: np.ndarray, rows: np.ndarray) -> list[list[dict]]:
        """For every row the items that it holds, with score and overlaps."""
        out: list[list[dict]] = [[] for _ in range(len(rows) - 1)]
        held: dict[tuple[int, int], np.ndarray] = {}
        for (row, number), score in sorted(self.search(words, rows).items()):
            item_id, question, q, answer, a = self.items[number]
            for n in (q, a):
                if (row, n) not in held:
                    held = {k: v for k, v in held.items() if k[0] == row}
                    held[row, n] = np.unique(sequence_hashes(words[rows[row] : rows[row + 1]], n))
            overlaps = [float(np.isin(part, held[row, n]).mean()) for part, n in ((question, q), (answer, a))]
            if min(overlaps) >= OVERLAP:
                out[row].append({"item_id": item_id, "score": min(score, 1.0), "question_overlap": overlaps[0], "answer_overlap": overlaps[1]})
        return out


LEAK = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks") -> DataFrame:
    """`docs` with a column that lists the items of `benchmark` (item_id, text) found in each row's text.

    Everything else in `docs` stays as it is; a column that has the new one's name is replaced. A NULL or empty
    text holds no item, and an item without words is never found. Repeated rows and items are each answered.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // INDEX_ITEMS))
    docs = docs.drop(column)
    plain = docs.schema
    docs = docs.withColumn(column, F.array().cast(LEAK))
    place = docs.columns.index("text")
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        index = spark.sparkContext.broadcast(ItemIndex(sorted(map(tuple, part.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = batch.column(len(plain)).to_pylist()
                if len(index.value.owners):
                    for first, last, words, rows in plain_words(batch.column(place)):
                        for row, leaks in enumerate(index.value.leaks(words, rows), first):
                            found[row] = found[row] + leaks
                kind = pa.list_(pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))]))
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(plain)], pa.array(found, kind)], [*batch.schema.names[: len(plain)], column])

        docs = docs.mapInArrow(search, docs.schema)
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List every benchmark item that a document gives away, so that it is not trained on.

    One row per document and item: doc_id, item_id, score, question_overlap, answer_overlap.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
