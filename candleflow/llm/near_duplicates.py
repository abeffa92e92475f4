"""Groups of documents that share most of their word sequences.

A document is the set of its distinct runs of a few words (shingles). Documents with the same set are one from
the start. Bands of MinHash values propose pairs of different sets. Each set also has an odd sketch: a small bitmap
that holds, for every bit, whether an odd number of its MinHash samples fell there. The number of bits in
which two sketches differ tells high similarities precisely, so only promising pairs have their
full sets compared, and only compared pairs are linked.

A family of near copies may hold a large part of the corpus, so its pairs are not all formed. Every large family has a
centre: the shingles that more than half of its members have. A member that lacks r of the centre's shingles and adds n of
its own weighs 100 r + percent * n. Two members that share s of these differences are linked exactly if they weigh
(100 - percent) * |centre| + (100 + percent) * s or less together. Linking each one with the lightest where s may be 0 settles
most links. Most other pairs would need more shared differences than the smaller r, hence a shingle that
both have added: these meet over the rarest of such shingles. What is left, members of a bucket that are still apart, is
compared pair by pair, so no proposed link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleflow.llm.components import connected_components
from candleflow.llm.words import mix, sequence_hashes, text_chunks, word_hashes
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table

WORDS = 5
PERCENT = 80
BANDS = 28
BAND_ROWS = 5
SKETCH_BITS = 256
#: Smaller families have too few pairs to need a centre.
FAMILY = 8
_rng = np.random.Generator(np.random.PCG64(8))
_FACTORS = _rng.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) | np.uint32(1)
_TERMS = _rng.integers(0, 2**32, (BANDS * BAND_ROWS, 1), dtype=np.uint32)
_PLACES = np.arange(BANDS * BAND_ROWS, dtype=np.uint64) << np.uint64(32)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `n` words; of the whole text if it has fewer; none without words."""
    return np.unique(sequence_hashes(words, min(n, len(words)))) if len(words) else words


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch (as 64-bit integers) of a set that is not empty."""
    short, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(_TERMS), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 8192):
        least = np.minimum(least, (short[at : at + 8192] * _FACTORS + _TERMS).min(axis=1))
    samples = mix(least + _PLACES)
    bits = np.bincount((samples >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
    bands = sequence_hashes(samples, BAND_ROWS)[::BAND_ROWS]
    return bands.view(np.int64), np.packbits(bits.astype(bool)).view(np.int64)


def most_differing_bits(percent: int) -> int:
    """Bits in which sketches of two sets at the similarity limit differ, with five standard deviations to spare."""
    samples, share = BANDS * BAND_ROWS, percent / 100
    share = max(0.0, share - 5 * (share * (1 - share) / samples) ** 0.5)
    flips = 2 * samples * (1 - share)
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return int(np.ceil(expected + 2 * expected**0.5))


def _each_text(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch["text"]):
            words, rows = word_hashes(data, offsets)
            yield batch["doc_id"].slice(first, last - first).to_pylist(), [words[a:b] for a, b in zip(rows[:-1], rows[1:])]


def profile_documents(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets), bands and sketch of every row."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _each_text(batches):
            rows = []
            for doc_id, words in zip(ids, texts):
                shingles = shingle_set(words, n)
                bands, sketch = signature(shingles) if len(shingles) else ([], [])
                rows.append((doc_id, len(shingles), int(mix(shingles).sum().view(np.int64)) if len(shingles) else 0, bands, sketch))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_key long, bands array<long>, sketch array<long>")


def shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id and shingles: the full set of every row."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _each_text(batches):
            sets = pa.array([shingle_set(words, n).view(np.int64) for words in texts], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), sets], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(full, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least `percent` of their union."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("two"))
    shared = pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size(F.array_intersect("one", "two")).alias("both"), (F.size("one") + F.size("two")).alias("sum"))
    return shared.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def families(buckets: DataFrame) -> DataFrame:
    """doc and family: documents whose buckets overlap mostly get the same one, named after its smallest document.

    Names spread over two steps only. Families serve to save comparisons, so one cut in two costs nothing else.
    """
    named = buckets.select("doc", "bucket", F.col("doc").alias("family"))
    for _ in range(2):
        least = named.groupBy("bucket").agg(F.min("family").alias("family"))
        found = buckets.select("doc", "bucket").join(least, "bucket").groupBy("doc").agg(F.min("family").alias("family"))
        named = buckets.select("doc", "bucket").join(found, "doc")
    return found


def differences(members: DataFrame, sets: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """How members of large families differ from their centre.

    The first result has family, doc, centre (its size), lacks and adds; the second the added shingles (family, doc, shingle).
    """
    spark = members.sparkSession
    large = members.groupBy("family").agg(F.count("*").alias("members")).where(F.col("members") >= FAMILY)
    sets.join(members, F.col("doc_id") == F.col("doc")).join(large, "family").select(
        "family", "members", "doc", F.explode("shingles").alias("shingle")).write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")
    centre = held.groupBy("family", "shingle").agg(F.count("*").alias("n"), F.first("members").alias("members")).where("2 * n > members")
    sizes = centre.groupBy("family").agg(F.count("*").alias("centre"))
    marked = held.join(centre.select("family", "shingle", F.lit(True).alias("central")), ["family", "shingle"], "left")
    counts = marked.groupBy("family", "doc").agg(F.count("central").alias("common"), F.count_if(F.col("central").isNull()).alias("adds"))
    found = counts.join(sizes, "family", "left").withColumn("centre", F.coalesce("centre", F.lit(0))).withColumn("lacks", F.col("centre") - F.col("common"))
    found.select("family", "doc", "centre", "lacks", "adds").write.parquet(f"{folder}/differences")
    marked.where("central IS NULL").select("family", "doc", "shingle").write.parquet(f"{folder}/added")
    return spark.read.parquet(f"{folder}/differences"), spark.read.parquet(f"{folder}/added")


def central_links(found: DataFrame, percent: int) -> DataFrame:
    """Certain links (a, b) of each large family's members to its lightest one, b."""
    weighed = found.select("family", "doc", "centre", (100 * F.col("lacks") + percent * F.col("adds")).alias("weight"))
    lightest = weighed.groupBy("family").agg(F.min(F.struct("weight", "doc")).alias("l"))
    near = F.col("weight") + F.col("l.weight") <= (100 - percent) * F.col("centre")
    return weighed.join(lightest, "family").where(near & (F.col("doc") != F.col("l.doc"))).select(F.col("doc").alias("a"), F.col("l.doc").alias("b"))


def least_shared_additions(one: str, two: str, percent: int) -> Column:
    """The fewest added shingles (times 100 + percent) that two members of a family share if they are linked."""
    weight = sum(100 * F.col(f"{m}.lacks") + percent * F.col(f"{m}.adds") for m in (one, two))
    lacks = F.least(F.col(f"{one}.lacks"), F.col(f"{two}.lacks"))
    return weight - (100 - percent) * F.col(f"{one}.centre") - (100 + percent) * lacks


def rarest_additions(added: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """family, doc and shingle: those of a member's additions over which it meets every member that it must share some with.

    A member with c shingles of the centre and n additions shares at least (percent * n - (100 - percent) * c) / 100 additions, and
    one, with each of them. So one of those is left if that many, less one, are put aside, the most common ones first.
    """
    common = added.groupBy("family", "shingle").agg(F.count("*").alias("n"))
    needed = F.ceil((percent * F.col("adds") - (100 - percent) * (F.col("centre") - F.col("lacks"))) / 100)
    kept = found.select("doc", (F.col("adds") - F.greatest(needed, F.lit(1)) + 1).alias("kept"))
    place = F.row_number().over(Window.partitionBy("family", "doc").orderBy("n", "shingle"))
    ranked = added.join(common, ["family", "shingle"]).withColumn("place", place)
    return ranked.join(kept, "doc").where("place <= kept AND n > 1").select("family", "doc", "shingle")


def group_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text; other columns are ignored).

    Documents are linked if their sets of `words`-word shingles share at least `percent` of their union.
    component_id is the smallest doc_id that links reach; kept marks that document. A text that is NULL or
    has no words is linked with nothing. Rows that share a doc_id are one document, with links of each. A
    row without a doc_id is kept and has no component.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    profile_documents(docs, words).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    linkable = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
    names = linkable.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc"))
    first = linkable.join(names, ["set_key", "n_shingles"]).where("doc_id = doc").dropDuplicates(["set_key", "n_shingles"])
    entries = first.select("doc", "sketch", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    entries.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    members = families(buckets).checkpoint()
    asked = docs.where("doc_id IS NOT NULL").join(members.select(F.col("doc").alias("asked")), F.col("doc_id") == F.col("asked"), "left_semi")
    shingle_sets(asked, words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    found, added = differences(members, sets, folder)
    central_links(found, percent).write.parquet(f"{folder}/links/part=1")
    central = spark.read.schema("a long, b long").parquet(f"{folder}/links/part=1")
    labels = members.select("doc").join(central.withColumnRenamed("a", "doc"), "doc", "left").select("doc", F.coalesce("b", "doc").alias("label"))

    def differing(one: str, two: str) -> Column:
        return sum((F.bit_count(F.col(one)[k].bitwiseXOR(F.col(two)[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))

    placed = labels.join(found.select("doc", F.struct("family", "centre", "lacks", "adds").alias("m")), "doc", "left")
    named = buckets.join(placed, "doc")
    main = named.groupBy("bucket", "label").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    left = named.join(main, "bucket")
    one = left.where("label <> main").select("bucket", F.col("doc").alias("a"), F.col("label").alias("x"), F.col("sketch").alias("s"), F.col("m").alias("m1"))
    two = left.select("bucket", F.col("doc").alias("b"), F.col("label").alias("y"), F.col("sketch").alias("t"), F.col("m").alias("m2"))
    by_addition = F.coalesce((F.col("m1.family") == F.col("m2.family")) & (least_shared_additions("m1", "m2", percent) > 0), F.lit(False))
    close = one.join(two, (one["bucket"] == two["bucket"]) & (F.col("x") != F.col("y")) & ~by_addition & (differing("s", "t") <= most_differing_bits(percent)))

    adding = rarest_additions(added, found, percent).join(placed.select("doc", "label", "m"), "doc")
    apart = adding.where("label = doc").select("family", "shingle", F.col("doc").alias("a"), F.col("label").alias("x"), F.col("m").alias("m1"))
    others = adding.select(F.col("family").alias("f"), F.col("shingle").alias("g"), F.col("doc").alias("b"), F.col("label").alias("y"), F.col("m").alias("m2"))
    possible = least_shared_additions("m1", "m2", percent) <= (100 + percent) * F.least("m1.adds", "m2.adds")
    meeting = apart.join(others, (F.col("family") == F.col("f")) & (F.col("shingle") == F.col("g")) & (F.col("x") != F.col("y")) & possible)
    pairs = close.select("a", "b").unionByName(meeting.select("a", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    confirmed(pairs, sets, percent).write.parquet(f"{folder}/links/part=2")
    links = spark.read.schema("a long, b long").parquet(f"{folder}/links/part=1", f"{folder}/links/part=2")
    labels = connected_components(links).select(F.col("node").alias("doc"), F.col("component").alias("label"))

    grouped = names.join(labels, "doc", "left").select("set_key", "n_shingles", F.coalesce("label", "doc").alias("found"))
    answered = profiles.select("doc_id", "n_shingles", "set_key").join(grouped, ["set_key", "n_shingles"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return answered.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near copies among all documents, so that training sees one of each."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
