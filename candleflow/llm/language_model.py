"""Score texts with a bigram model whose counts lie in Bloom filters on every worker.

Counts are rounded down to powers of BASE. An n-gram with the rounded count BASE**(k-1) puts the entries
(n-gram, 1) to (n-gram, k) into the filter; a reader probes level after level until one is missing. So common
n-grams, which are few, use most entries each, and no n-gram's name or count is stored. The filters, one for
words and one for pairs, consist of segments, as many as the counted entries need. If they outgrow what a worker should
hold, texts are read in several passes, each with a part of the segments, and each adds up the tokens it can answer.

Exact counts of words serve as the baseline. The most frequent words (at most EXACT_WORDS) travel with the
filters; other words of a text are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.words import mix, rows_of, sequence_hashes, text_chunks, word_hashes
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table

EXACT_WORDS = 400_000
BASE = 2.0
SEGMENT_BITS = 20
SEGMENT_BYTES = 2**SEGMENT_BITS // 8
PROBES = 3
#: With so much room for each entry, about one missing entry in 200 seems to be there.
ENTRY_BITS = 16
#: The most segments of one filter that a pass holds in a part.
PART_SEGMENTS = 1024
BIGRAM_SHARE = 0.2
END = np.uint64(0x5EED0FE2D)
_EVEN = np.uint64(2**64 - 2)


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and an end mark for each text, the pairs of each with what stands before it, and each one's row.

    Names of words are even and those of pairs odd. The first word of a text follows an end mark.
    """
    words, rows = word_hashes(data, offsets)
    tokens = np.full(len(words) + len(rows) - 1, END)
    row = rows_of(rows)
    tokens[np.arange(len(words)) + row] = words
    place = np.zeros(len(tokens), np.int64)
    place[rows[1:-1] + np.arange(1, len(rows) - 1)] = 1
    pairs = sequence_hashes(np.r_[END, tokens], 2)
    return tokens & _EVEN, pairs | np.uint64(1), np.cumsum(place)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """gram and n: how often each word and pair of words occurs in the texts of `docs`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for _, _, data, offsets in text_chunks(batch["text"]) for x in text_tokens(data, offsets)[:2]]
            if found:
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    # Batches are summed already, so rows are shuffled first and summed once.
    return docs.select("text").mapInArrow(count, "gram long, n long").repartition("gram").groupBy("gram").agg(F.sum("n").alias("n"))


def is_word(gram: str = "gram") -> Column:
    return F.col(gram).bitwiseAND(F.lit(1)) == 0


def level(n: Column) -> Column:
    """The number of filter entries of a count."""
    return F.floor(F.log(n) / np.log(BASE) + 1e-9).cast("int") + 1


class FilterPart(NamedTuple):
    """Neighbouring segments of a filter."""

    segments: int
    """How many the whole filter has."""
    first: int
    table: np.ndarray

    def places(self, grams: np.ndarray) -> np.ndarray:
        """The segment of every n-gram, counted from this part's first."""
        return (((grams >> np.uint64(32)) * np.uint64(self.segments)) >> np.uint64(32)).astype(np.int64) - self.first

    def holds(self, grams: np.ndarray) -> np.ndarray:
        """Whether this part is the one that answers for each n-gram."""
        places = self.places(grams)
        return (places >= 0) & (places < len(self.table) // SEGMENT_BYTES)


def _bits(grams: np.ndarray, at: int) -> Iterator[np.ndarray]:
    """Places of an entry's bits within its segment, one probe after the other."""
    for probe in range(PROBES):
        spread = mix(grams * np.uint64(0x9E3779B97F4A7C15) + np.uint64(at * 64 + probe))
        yield (spread >> np.uint64(64 - SEGMENT_BITS)).astype(np.int64)


def build_part(counts: DataFrame, segments: int, first: int, last: int) -> FilterPart:
    """Segments `first` to `last` - 1 of the filter for `counts` (gram, n)."""
    def fill(rows: pa.Table) -> pa.Table:
        bits = np.zeros(2**SEGMENT_BITS, bool)
        grams, levels = rows["gram"].to_numpy().view(np.uint64), rows["level"].to_numpy()
        for at in range(1, int(levels.max()) + 1):
            for places in _bits(grams[levels >= at], at):
                bits[places] = True
        return pa.table({"segment": rows["segment"][:1].cast(pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    segment = F.shiftright(F.shiftrightunsigned("gram", 32) * F.lit(segments).cast("long"), 32)
    parts = counts.select("gram", level(F.col("n")).alias("level"), segment.alias("segment")).where(F.col("segment").between(first, last - 1))
    table = np.zeros((last - first, SEGMENT_BYTES), np.uint8)
    for row in parts.groupBy("segment").applyInArrow(fill, "segment int, bits binary").toLocalIterator():
        table[row["segment"] - first] = np.frombuffer(row["bits"], np.uint8)
    return FilterPart(segments, first, table.ravel())


def probe_counts(part: FilterPart, grams: np.ndarray) -> np.ndarray:
    """The rounded count of every n-gram, 0 where the part has none."""
    levels, active, at = np.zeros(len(grams)), np.flatnonzero(part.holds(grams)), 1
    starts = part.places(grams) << SEGMENT_BITS
    while len(active):
        held = np.ones(len(active), bool)
        for places in _bits(grams[active], at):
            places += starts[active]
            held &= (part.table[places >> 3] >> (places & 7).astype(np.uint8)) & np.uint8(1) == 1
        active = active[held]
        levels[active] = at
        at += 1
    return np.where(levels > 0, BASE ** (levels - 1), 0)


def _lowest_level(sizes: list[tuple[int, int]], room: int) -> int:
    """The lowest level from which all n-grams have room; `sizes` has each level's weight."""
    lowest = max((at for at, _ in sizes), default=0) + 1
    for at, weight in sorted(sizes, reverse=True):
        room -= weight
        if room < 0:
            break
        lowest = at
    return lowest


def score_texts(docs: DataFrame, training: Column, exact_words: int = EXACT_WORDS, part_segments: int = PART_SEGMENTS) -> DataFrame:
    """Log10 probabilities of every row's text, learned from the rows where `training` is true.

    Returns doc_id, n_tokens (words and one end mark), n_known (tokens that occur in training texts), train_tokens,
    base_score (from single words' exact counts with half a count added) and score (the bigram model's). A
    NULL or empty text is an end mark alone. Repeated rows are scored row by row. Without any training
    text, every token is equally unknown. Columns of `docs` other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    count_ngrams(docs.where(training)).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("gram long, n long").parquet(f"{folder}/counts")
    words = counts.where(is_word())
    sizes = counts.groupBy(is_word().alias("word"), level(F.col("n")).alias("level")).agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).collect()
    total, kinds = (sum(r[c] for r in sizes if r["word"]) for c in ("n", "kinds"))
    exact = _lowest_level([(r["level"], r["kinds"]) for r in sizes if r["word"]], exact_words)
    rare_words = words.where(level(F.col("n")) < exact)
    stored = [sum(r["level"] * r["kinds"] for r in sizes if r["word"] == word and not (word and r["level"] >= exact)) for word in (True, False)]
    word_parts, pair_parts = (_parts(entries, part_segments) for entries in stored)
    frequent = words.where(level(F.col("n")) >= exact).toArrow()
    names, n = frequent["gram"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(names)
    frequent_words = names[order], n[order], total + 0.5 * (kinds + 1)

    partial_schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    passes = list(product(word_parts, word_parts, pair_parts))
    if len(passes) > 1:
        # Rows keep their numbers from pass to pass.
        texts.write.parquet(f"{folder}/texts")
        texts = spark.read.schema("row long, doc_id long, text string").parquet(f"{folder}/texts")
    for k, (before, after, pair) in enumerate(passes):
        held = {part: build_part(rare_words, *part) for part in {before, after}}
        model = spark.sparkContext.broadcast((*frequent_words, held[before], held[after], build_part(counts.where(~is_word()), *pair)))
        scored = texts.mapInArrow(_scorer(model), partial_schema)
        (scored.select("row", "score") if k else scored).write.parquet(f"{folder}/scored-{k}")
        model.unpersist()
    scored = spark.read.schema(partial_schema).parquet(f"{folder}/scored-0")
    if len(passes) > 1:
        others = reduce(DataFrame.union, [spark.read.schema("row long, score double").parquet(f"{folder}/scored-{k}") for k in range(1, len(passes))])
        scored = scored.join(others.groupBy("row").agg(F.sum("score").alias("others")), "row").withColumn("score", F.col("score") + F.col("others"))
    all_mass = total + 0.5 * (kinds + 1)
    rare = (
        scored.select("row", F.explode("rare").alias("gram")).join(words, "gram", "left").groupBy("row")
        .agg(F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / all_mass)).alias("more"), F.count("n").alias("known"))
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score",
    )


def _parts(entries: int, most: int) -> list[tuple[int, int, int]]:
    """Number of segments, first and end of every part of a filter with so many entries."""
    segments = max(1, -(-entries * ENTRY_BITS // 2**SEGMENT_BITS))
    return [(segments, first, min(first + most, segments)) for first in range(0, segments, most)]


def _scorer(model):
    """Scores batches of texts; words outside the exact table are returned for the join.

    The bigram score adds up the tokens for which the parts at hand answer: the word before, the word and the pair.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, n, mass, words_before, words, pairs_seen = model.value
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch["text"]):
                tokens, pairs, row = text_tokens(data, offsets)
                size = last - first
                kinds, kind = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(names, kinds), max(len(names) - 1, 0))
                exact = names[at] == kinds if len(names) else np.zeros(len(kinds), bool)
                count = np.where(exact, n[at] if len(names) else 0, 0).astype(float)
                count[~exact] = probe_counts(words, kinds[~exact])
                if words_before.first != words.first:
                    count[~exact] += probe_counts(words_before, kinds[~exact])
                chance = (count + 0.5) / mass
                # A rounded count may stand for almost BASE times as much.
                context = np.where(exact, count, np.maximum(count * BASE, 1))
                end = np.searchsorted(kinds, END & _EVEN)
                before = np.r_[end, kind[:-1]]
                together = np.minimum(probe_counts(pairs_seen, pairs) / np.maximum(context[before], 1), 1)
                smoothed = BIGRAM_SHARE * together + (1 - BIGRAM_SHARE) * chance[kind]
                answered = words_before.holds(kinds)[before] & words.holds(kinds)[kind] & pairs_seen.holds(pairs)
                known = exact[kind]
                others = tokens[~known].view(np.int64)
                splits = np.r_[0, np.cumsum(np.bincount(row[~known], minlength=size))].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["row"].slice(first, size), batch["doc_id"].slice(first, size), pa.array(np.bincount(row, minlength=size)),
                    pa.array(np.bincount(row[known], minlength=size)),
                    pa.array(np.bincount(row, np.where(known, np.log10(chance[kind]), 0), size)),
                    pa.array(np.bincount(row, np.where(answered, np.log10(smoothed), 0), size)), pa.ListArray.from_arrays(pa.array(splits), pa.array(others)),
                ], ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    return score


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's fluency; a fifth of the documents, chosen by their id, is never learned from."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    scored = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
