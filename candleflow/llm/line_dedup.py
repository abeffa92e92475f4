"""Remove lines that repeat, exactly or with a few typing differences, anywhere in the corpus.

Two lines within `edits` edits of each other share at least one of the edits + 1 segments into which the shorter
is cut, at nearly the same place. So each line's segments are indexed under its length, and each line
looks up those of its own substrings that could be such a segment of a line as long or slightly shorter. Pairs
that meet are compared in full, by how far one line is matched with 0, 1, ... edits for each shift between the two. What
is equal is skipped at once, so only edits cost steps. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.components import connected_components
from candleflow.llm.expressions import let
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table

EDITS = 2
#: Where more lines share a segment, they are compared by what they do not all share. The limit then doubles with each of the next
#: four cuts, as another cut then saves less than it costs.
CROWD = 4
#: From so many lines of a crowd those are chosen that the others are laid beside.
SAMPLES = 8
#: Places in a crowd's lines are told apart by so many letters, or by a part of the line if that is more.
CELL, CELLS = 3, 40
#: Up to so many names of lines (8 bytes each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_NAMES = 1_000_000
#: Shorter lines are compared for equality alone.
MIN_CHARS = 40
#: Short lines with fewer words, such as headings and list marks, repeat for good reasons and stay.
MIN_WORDS = 3
#: A word has a letter. Where a script has no spaces, two letters count as one.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{2}|\p{L}\S*"


def segment(length: Column, i: int, edits: int) -> tuple[Column, Column]:
    """First place (from 0) and size of segment `i` of a line of that length.

    The outer segments of long lines are shorter than the inner ones: an outer one that many lines share can be cut off.
    """
    def start(i: int) -> Column:
        if i in (0, edits + 1):
            return length if i else F.lit(0)
        return F.floor(F.when(length < MIN_CHARS, length * i / (edits + 1)).otherwise(length * (2 * i - 1) / (2 * edits))).cast("int")

    return start(i), start(i + 1) - start(i)


def lookup_keys(line: Column, size: Column, edits: int) -> list[Column]:
    """Keys of the substrings that can equal a segment of a line up to `edits` characters shorter.

    A segment can only have moved by as much as the edits before it and after it allow. The first `edits` + 1 keys
    are those of the line's own segments, under which it is found.
    """
    own, others = [], []
    for shorter in range(edits + 1):
        other = size - shorter
        for i in range(edits + 1):
            at, n = segment(other, i, edits)
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                key = F.xxhash64(F.substr(line, at + move + 1, n), F.lit(i), other)
                (others if shorter or move else own).append(key)
    return own + others


def common_start(a: Column, b: Column) -> Column:
    """The number of characters with which both strings begin, found by halving steps."""
    most = F.least(F.length(a), F.length(b))
    fits = lambda n, step: (n + step <= most) & (F.substr(a, n + 1, step) == F.substr(b, n + 1, step))
    steps = lambda k: F.array(*[F.lit(2**k) for k in range(k, -1, -1)])
    # Most strings soon differ.
    return F.aggregate(F.when(fits(F.lit(0), F.lit(16)), steps(24)).otherwise(steps(3)), F.lit(0), lambda n, step: F.when(
        fits(n, step), n + step).otherwise(n))


def matched(text: Column, guide: Column, edits: int, first: Column) -> Column:
    """How many letters of `guide` are within `edits` edits of a beginning of `text`, for each difference of their lengths from -edits to edits.

    `first` is the number of letters with which both begin.
    """
    def step(state: Column) -> Column:
        def further(at: Column) -> Column:
            moved = F.greatest(F.get(state, at) + 1, F.get(state, at - 1), F.get(state, at + 1) + 1)
            start = F.when(moved.isNotNull(), F.least(moved, F.length(guide), F.length(text) - at + edits))
            return let(start, lambda n: let(
                F.struct(F.substr(text, n + at - edits + 1).alias("one"), F.substr(guide, n + 1).alias("two")),
                lambda left: n + common_start(left.one, left.two)))
        return F.transform(state, lambda _, at: further(at))

    state = F.array(*[first if d == edits else F.lit(None).cast("int") for d in range(2 * edits + 1)])
    for _ in range(edits):
        state = let(state, step)
    return state


def close(one: Column, two: Column, edits: int) -> Column:
    """Whether two strings are at most `edits` edits apart."""
    apart = F.length(one) - F.length(two)
    state = let(common_start(one, two), lambda first: matched(one, two, edits, first))
    return (F.abs(apart) <= edits) & (F.get(state, apart + edits) == F.length(two))


def meetings(looked: DataFrame) -> DataFrame:
    """Which lines look up a key that another line has; `looked` has key, name, own (whether the line is found under that key), cut and laid.

    Returns its columns with n, the lines found there, and one of them. Lines that meet only themselves give no row, so most
    lines leave here.
    """
    found = looked.where("own").groupBy("key").agg(
        F.count("*").alias("n"), F.min("name").alias("one"), F.min("cut").alias("cut"), F.min("laid").alias("laid"))
    return found.join(looked.select("key", "name", "own"), "key").where("n > 1 OR name <> one")


def segment_rows(keyed: DataFrame, edits: int) -> DataFrame:
    """The rows for `meetings` of lines with name, keys (see `lookup_keys`) and cut."""
    return keyed.select("name", "cut", F.lit(False).alias("laid"), F.posexplode("keys").alias("place", "key")).withColumn("own", F.col("place") <= edits)


def pairs_within(met: DataFrame) -> DataFrame:
    """The pairs that meet under a key."""
    many = met.where("n > 1")
    pairs = many.where("own").select("key", F.col("name").alias("x")).join(many.select("key", F.col("name").alias("y")), "key").select("x", "y")
    return pairs.union(met.where("n = 1").select("one", "name")).where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def cut_groups(crowded: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """name, rest, key, frame, cut and way for the lines of crowded keys: rest lacks the beginning and the end that all lines of the key share.

    The edit distance of two such lines is that of their rests. `frame` stands for what is cut, so lines that share
    several segments meet once. `way` tells how to part them: "lay" long rests beside one of them, or "cut" them into
    segments, if more was cut off than when that was done last (`cut` letters); otherwise "pair" them.
    """
    members = crowded.select("key", "name", F.col("cut").alias("before"), "laid").distinct().join(texts, "name")
    back = F.reverse("line")
    shared = members.groupBy("key").agg(
        common_start(F.min("line"), F.max("line")).alias("start"), common_start(F.min(back), F.max(back)).alias("end"), F.min(F.length("line")).alias("least"))
    ends = shared.select("key", "start", F.least("end", F.col("least") - F.col("start")).alias("end"), "least")
    both = F.col("start") + F.col("end")
    way = F.when(~F.col("laid") & (F.col("least") - both >= MIN_CHARS), "lay").when(both > F.col("before"), "cut").otherwise("pair")
    # Lines that have little more in common than a full stop are no crowd.
    alone = F.when(both < MIN_CHARS // (edits + 1), F.col("key"))
    return members.join(ends, "key").select(
        "key", "name", F.expr("substr(line, start + 1, length(line) - start - end)").alias("rest"),
        F.xxhash64("start", "end", F.expr("left(line, start)"), F.expr("right(line, end)"), alone, way).alias("frame"),
        F.when(way == "lay", F.col("before")).otherwise(both).alias("cut"), way.alias("way"))


def reach(text: Column, guide: Column, edits: int) -> Column:
    """How many letters of `guide` begin `text` (first), and how many at most are within `edits` edits of a beginning of it (last)."""
    return let(common_start(text, guide), lambda first: F.struct(
        first.alias("first"), F.array_max(matched(text, guide, edits, first)).alias("last")))


def laid_rows(rests: DataFrame, edits: int) -> DataFrame:
    """The rows for `meetings` of lines that are laid beside a guide, one of their frame; `rests` has frame, name, rest and cut.

    Where one line leaves the guide, each line close to it has left it already or does so before `edits` more edits. The same
    holds from the end. So each line has a span of places at either side, and the spans of close lines overlap. A line with
    a few words of its own leaves the guide for good at once, so its spans are short and it meets only lines
    that differ from the guide at the same places.
    """
    few = F.array_distinct(F.array(*[F.min_by("rest", F.xxhash64("name", F.lit(i))) for i in range(SAMPLES)]))

    def guide(texts: Column) -> Column:
        """The text that has most in common with the beginnings of the others."""
        like = lambda a: F.aggregate(texts, F.lit(0), lambda n, b: n + F.when(a == b, 0).otherwise(common_start(a, b)))
        return F.array_max(F.transform(texts, lambda a: F.struct(like(a).alias("n"), a.alias("text")))).text

    guides = rests.groupBy("frame").agg(few.alias("few")).select(
        "frame", guide(F.col("few")).alias("ahead"), guide(F.transform("few", F.reverse)).alias("behind"))
    # Few lines can be much work, so they are dealt to all tasks.
    tasks = int(rests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = rests.join(guides, "frame").repartition(tasks, "name").select(
        "frame", "name", "cut", F.greatest(F.lit(CELL), F.ceil(F.length("ahead") / CELLS)).alias("size"),
        reach(F.col("rest"), F.col("ahead"), edits).alias("start"), reach(F.reverse("rest"), F.col("behind"), edits).alias("end"))
    cells = lambda span: F.sequence(F.floor(F.col(span).first / F.col("size")), F.floor(F.col(span).last / F.col("size")))
    keys = F.flatten(F.transform(cells("start"), lambda i: F.transform(cells("end"), lambda j: F.xxhash64("frame", i, j))))
    return spans.select("name", "cut", F.lit(True).alias("laid"), F.explode(keys).alias("key"), F.lit(True).alias("own"))


def close_pairs(lines: DataFrame, edits: int, folder: str | None = None) -> DataFrame:
    """Pairs (a, b) of names of different lines at most `edits` edits apart; `lines` has name and line.

    What is found on the way is kept in `folder`, by default a new one below the checkpoint folder.

    Where many lines share a segment, what all of them share is cut off. Long rests are parted by the places where they differ
    from one of them, short ones are cut into segments in turn, until few lines meet or nothing more can be cut. So lines
    with a word put in meet only if it stands at the same place, and lines that differ in a number only if their numbers are alike.
    """
    spark = lines.sparkSession
    folder = folder or new_work_dir(spark, "lines")
    keys = lookup_keys(F.col("line"), F.length("line"), edits)
    # Copies of a line have equal keys; numbers are cheaper to group than texts.
    once = lines.groupBy("name").agg(*[F.min(k).alias(f"k{i}") for i, k in enumerate(keys)])
    keyed = once.select("name", F.array(*[f"k{i}" for i in range(len(keys))]).alias("keys"), F.lit(0).alias("cut"))
    meetings(segment_rows(keyed, edits)).write.parquet(f"{folder}/met-0")
    met = spark.read.parquet(f"{folder}/met-0")
    asked = met.select("name").union(met.select("one")).distinct()
    if asked.count() <= BROADCAST_NAMES:
        asked = F.broadcast(asked)
    lines.join(asked, "name", "left_semi").groupBy("name").agg(F.first("line").alias("line")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    pairs, depth, limit = pairs_within(met.where(F.col("n") <= CROWD)), 0, CROWD
    while not (crowded := met.where(F.col("n") > limit)).isEmpty():
        depth += 1
        limit = CROWD * 2 ** min(depth - 1, 4)
        cut_groups(crowded, texts, edits).write.parquet(f"{folder}/cut-{depth}")
        rests = spark.read.parquet(f"{folder}/cut-{depth}")
        pairs = pairs.union(pairs_within(crowded.join(rests.where("way = 'pair'").select("key", "name"), ["key", "name"], "left_semi")))
        inner = [F.xxhash64(k, "frame") for k in lookup_keys(F.col("rest"), F.length("rest"), edits)]
        framed = rests.dropDuplicates(["frame", "name"])
        short = segment_rows(framed.where("way = 'cut'").select("name", F.array(*inner).alias("keys"), "cut"), edits)
        laid_rows(framed.where("way = 'lay'"), edits).write.parquet(f"{folder}/laid-{depth}")
        laid = spark.read.parquet(f"{folder}/laid-{depth}")
        meetings(short.select(laid.columns).union(laid)).write.parquet(f"{folder}/met-{depth}")
        met = spark.read.parquet(f"{folder}/met-{depth}")
        pairs = pairs.union(pairs_within(met.where(F.col("n") <= limit)))
    pairs.distinct().write.parquet(f"{folder}/candidates")
    one = spark.read.parquet(f"{folder}/candidates").join(texts.toDF("a", "one"), "a")
    both = one.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "b").join(texts.toDF("b", "two"), "b")
    return both.where(close(F.col("one"), F.col("two"), edits)).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """For every doc_id of `docs` (doc_id, text; other columns are ignored) what its lines repeat.

    Returns doc_id, n_lines, n_links (its lines' close pairs with different lines) and repeated: places (from 0)
    of lines of at least `min_chars` characters that equal or nearly equal an earlier one, and of shorter lines of at
    least MIN_WORDS words that equal an earlier one. Of each group of lines that are equal or that close pairs connect, the one with the smallest doc_id and place is not repeated. A NULL text has no
    lines. Rows that share a doc_id are one document whose lines share places; rows without one are left out.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    lines = known.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).select(
        "doc_id", "place", F.trim("line").alias("line")).where(
        (F.length("line") >= min_chars) | (F.regexp_count("line", F.lit(WORD)) >= MIN_WORDS)).withColumn("name", F.xxhash64("line"))
    lines.select("doc_id", "place", "name").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    close_pairs(lines.where(F.length("line") >= min_chars).select("name", "line"), edits, folder).write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs")

    degree = pairs.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name").agg(F.count("*").alias("links"))
    groups = connected_components(pairs).withColumnRenamed("node", "name").join(degree, "name")
    first = places.groupBy("name").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("times")).join(groups, "name", "left")
    first = first.withColumn("group", F.coalesce("component", "name"))
    heads = first.groupBy("group").agg(F.min("first").alias("head"), F.sum("times").alias("all")).where("all > 1")
    named = first.join(heads, "group").select("name", "head", F.coalesce("links", F.lit(0)).alias("links"))
    found = places.join(named, "name").groupBy("doc_id").agg(
        F.sum("links").alias("n_links"),
        F.sort_array(F.collect_set(F.when(F.struct("doc_id", "place") != F.col("head"), F.col("place")))).alias("repeated"))
    sizes = known.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n")).groupBy("doc_id").agg(
        F.max(F.greatest("n", F.lit(0))).alias("n_lines"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"))


def without_repeated_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """`docs` with the lines that `repeated` names cut from text; other columns stay as they are."""
    cuts = repeated.where(F.size("repeated") > 0).select(F.col("doc_id").alias("_cut_id"), F.col("repeated").alias("_cut"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_cut", i)), "\n")
    joined = docs.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")
    return joined.withColumn("text", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(kept)).drop("_cut_id", "_cut")


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the lines of every document that repeat earlier ones, such as licences, menus and copied paragraphs."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
