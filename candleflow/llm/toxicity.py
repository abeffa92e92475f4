"""Toxicity scores from two language models of words' spelling, one for toxic texts and one for ordinary ones.

Both are Kneser-Ney models over the bytes of words. Each has its own counts for the longest contexts; shorter
contexts are shared between them, so an expression that neither has seen speaks for neither. A text's
score compares its log-likelihoods per word, over the whole text and in its most suspicious window, and is
turned into a probability by a logistic function that is fitted on labelled texts of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.words import rows_of, span_hashes, text_chunks, word_spans
from candleflow.sources.tables import read_table

#: Labelled texts that are learned from: at most so many of each label, those with the smallest hash of doc_id.
SAMPLE = 8_000
CONTEXT = 7
DISCOUNT = 0.75
WINDOW = 64
MARGINS = (1, 2, 3)
THRESHOLD = 0.3
CHUNK = 4_000_000
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the given words, and an end mark for each: its context and itself as one number; first places.

    The lowest byte is the symbol (0 marks the end), the CONTEXT bytes above it are what precedes it in the word.
    """
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    symbol = _LOWER[data[np.minimum(np.repeat(starts, sizes) + place, len(data) - 1)]]
    symbol[first + sizes - 1] = 0
    code = symbol.copy()
    for k in range(1, CONTEXT + 1):
        before = np.zeros_like(symbol)
        before[k:] = symbol[:-k]
        code |= np.where(place >= k, before, np.uint64(1)) << np.uint64(8 * k)
    return code, first


def _distinct_words(data: np.ndarray, offsets: np.ndarray):
    """For every word the number of its spelling; each spelling's start and end in `data`; each row's first word."""
    starts, ends, rows = word_spans(data, offsets)
    _, at, kind = np.unique(span_hashes(data, starts), return_index=True, return_inverse=True)
    return kind, starts[at], ends[at], rows


def highest_window(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For every row with words the highest sum of its values over `size` words in a row, else 0."""
    sums, row, some = np.r_[0, np.cumsum(values)], rows_of(rows), np.diff(rows) > 0
    last = np.minimum(np.arange(len(values)) + size, rows[row + 1])
    window = sums[last] - sums[np.maximum(last - size, rows[row])]
    highest = np.zeros(len(some))
    highest[some] = np.maximum.reduceat(window, rows[:-1][some])
    return highest


class SpellingModels:
    """Log-likelihood ratios of bytes in their contexts, from counts of both classes."""

    def __init__(self, codes: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray):
        order = np.argsort(codes)
        self.codes, counts = codes[order], np.array([toxic[order], ordinary[order]], np.float64)
        context = self.codes >> np.uint64(8)
        self.contexts, row = np.unique(context, return_inverse=True)
        total = np.array([np.bincount(row, c, len(self.contexts)) for c in counts])
        kinds = np.array([np.bincount(row, c > 0, len(self.contexts)) for c in counts])
        free = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        shared = self._shared(self.codes)
        known = np.maximum(counts - DISCOUNT, 0) / np.maximum(total[:, row], 1) + free[:, row] * shared
        self.ratio = (np.log(known[0]) - np.log(known[1])).astype(np.float32)
        self.unseen = (np.log(free[0]) - np.log(free[1])).astype(np.float32)

    @staticmethod
    def _shared(codes: np.ndarray) -> np.ndarray:
        """Kneser-Ney probabilities of shorter contexts: in how many longer contexts a symbol was seen."""
        chance = np.full(len(codes), 1 / 256)
        for length in range(CONTEXT):
            short = codes & np.uint64(256 ** (length + 1) - 1)
            kinds, row, seen = np.unique(short, return_inverse=True, return_counts=True)
            contexts, group = np.unique(kinds >> np.uint64(8), return_inverse=True)
            total, followers = np.bincount(group, seen), np.bincount(group)
            group = group[row]
            chance = np.maximum(seen[row] - DISCOUNT, 0) / total[group] + DISCOUNT * followers[group] / total[group] * chance
        return chance

    def _find(self, table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return at, table[at] == values

    def word_ratios(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood ratio of every word (positive: likelier in toxic texts), and each row's first word."""
        kind, starts, ends, rows = _distinct_words(data, offsets)
        if not len(kind):
            return np.zeros(0), rows
        code, first = spelling(data, starts, ends)
        at, known = self._find(self.codes, code)
        place, open_ = self._find(self.contexts, code >> np.uint64(8))
        ratio = np.where(known, self.ratio[at], np.where(open_, self.unseen[place], 0))
        return np.add.reduceat(ratio.astype(np.float64), first)[kind], rows

    def features(self, texts: pa.Array) -> np.ndarray:
        """What the logistic function weighs, a row for each text.

        The mean ratio per word, over the text and over its highest window; and, for each of MARGINS, by how much
        words exceed the text's own level by more than that margin: per word, and in the highest window.
        """
        out = [np.zeros((0, 2 + 2 * len(MARGINS)))]
        for _, _, data, offsets in text_chunks(texts, CHUNK):
            words, rows = self.word_ratios(data, offsets)
            found, counts = np.zeros((len(offsets) - 1, out[0].shape[1])), np.diff(rows)
            if len(words):
                row, each = rows_of(rows), np.maximum(counts, 1)
                level = np.bincount(row, words, len(counts)) / each
                found[:, 0], found[:, 1] = level, highest_window(words, rows, WINDOW) / WINDOW
                for k, margin in enumerate(MARGINS):
                    excess = np.maximum(words - np.minimum(level, 0)[row] - margin, 0)
                    found[:, 2 + 2 * k] = np.bincount(row, excess, len(counts)) / each
                    found[:, 3 + 2 * k] = np.log1p(highest_window(excess, rows, WINDOW))
            out.append(found)
        return np.concatenate(out)


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Weights and intercept of a logistic regression, by Newton's method."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - ridge * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[SpellingModels, np.ndarray]:
    """Models and logistic weights from labelled rows (`labels`: doc_id, toxic); a quarter of them fits the weights."""
    spark = docs.sparkSession
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("known")).agg(F.max("toxic").alias("toxic"))
    chosen = [r for toxic in (0, 1) for r in known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("known"), "known").limit(sample).collect()]
    chosen = spark.createDataFrame(chosen, "known long, toxic int").withColumn("part", F.pmod(F.xxhash64("known", F.lit(1)), F.lit(4)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("known")).select("text", "toxic", "part")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                rows = batch.filter(pc.equal(batch["toxic"], toxic))
                for _, _, data, offsets in text_chunks(rows["text"], CHUNK):
                    if len(data):
                        kind, starts, ends, _ = _distinct_words(data, offsets)
                        code, first = spelling(data, starts, ends)
                        times = np.repeat(np.bincount(kind, minlength=len(first)), np.diff(first, append=len(code)))
                        codes, row = np.unique(code, return_inverse=True)
                        yield pa.RecordBatch.from_pydict({"code": codes.astype(np.int64), "toxic": np.full(len(codes), toxic, np.int32),
                                                          "n": np.bincount(row, times, len(codes)).astype(np.int64)})

    of = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    counts = texts.where("part <> 0").mapInArrow(count, "code long, toxic int, n long").groupBy("code").agg(of(1).alias("t"), of(0).alias("o")).toArrow()
    if not len(counts):
        return SpellingModels(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1)), np.zeros(3 + 2 * len(MARGINS))
    models = SpellingModels(counts["code"].to_numpy().astype(np.uint64), counts["t"].to_numpy(), counts["o"].to_numpy())
    shared = spark.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(shared.value.features(batch["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([found, batch["toxic"]], ["found", "toxic"])

    rest = texts.where("part = 0").mapInArrow(measure, "found array<double>, toxic int").toArrow()
    features = np.array(rest["found"].to_pylist()).reshape(-1, 2 + 2 * len(MARGINS))
    return models, fit_logistic(features, rest["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, models: SpellingModels, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (0 to 1, higher: likelier toxic) and predicted for every row of `docs`.

    A text that is NULL or has no words gets the score that the logistic function gives to no evidence. Repeated
    rows get equal scores. Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, weights = shared.value
        for batch in batches:
            x = models.features(batch["text"])
            chance = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the documents, chosen by their id, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, *learn(docs, labels.where(~held_out)))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
