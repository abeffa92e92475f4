"""Quality rules: counts that mark junk, and how far a text's statistics lie from those of its language.

Each language has two references, learned from all documents: the shares of character classes, and the
shares of its common words. A document is rejected if the Jensen-Shannon distance between its own
histogram and the reference is large. Short texts have noisy histograms, so a distance counts only from a
minimum length on. Everything runs as DataFrame expressions, without a shuffle of texts or words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.expressions import let
from candleflow.llm.frequent import frequent_items
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A common word makes at least this share of its language's words: at most 100 words a language.
COMMON_SHARE = 0.01
#: A language has references of its own from this share of all words on: at most 100 languages.
LANGUAGE_SHARE = 0.01
GUARD_CHARS = 200
GUARD_WORDS = 100
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.40

WHITE = r"[\x20\x09-\x0D]+"
#: Character classes; each is counted in what the ones before have left, and "other" is the rest.
CLASSES = {"lower": r"[\p{Ll}\p{Lo}\p{M}]+", "white": WHITE, "upper": r"[\p{Lu}\p{Lt}]+", "digit": r"\p{N}+",
           "symbol": r"[#*$%&|<>]+"}


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE), "")


def class_counts(text: Column) -> Column:
    """Struct with the number of characters of every class of CLASSES, and `other`."""
    def step(rest: Column, names: list[str], counts: list[Column]) -> Column:
        if not names:
            return F.struct(*counts, F.length(rest).cast("long").alias("other"))
        name = names[0]
        return let(F.regexp_replace(rest, CLASSES[name], ""), lambda left: step(
            left, names[1:], [*counts, (F.length(rest) - F.length(left)).cast("long").alias(name)]))

    return step(text, list(CLASSES), [])


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in `words`."""
    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h))
        places = let(ordered, lambda s: F.sort_array(twice(s).i))
        steps = lambda p: F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        total = let(places, lambda p: F.aggregate(steps(p), F.lit(0), lambda a, b: a + b))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(total)

    last = F.slice(words, 3, F.greatest(F.size(words), F.lit(1)))
    return let(F.transform(last, lambda w, i: F.xxhash64(words[i], words[i + 1], w)), covered).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def value_counts(values: Column) -> Column:
    """Map of each value of an array to its number, for arrays with few distinct values."""
    def runs(s: Column) -> Column:
        starts = F.filter(F.transform(s, lambda v, i: F.when((i == 0) | (F.get(s, i - 1) != v), i)), lambda i: i.isNotNull())
        return let(starts, lambda b: F.map_from_entries(F.transform(b, lambda i, k: F.struct(
            s[i].alias("k"), (F.coalesce(F.get(b, k + 1), F.size(s)) - i).cast("long").alias("v")))))

    return let(F.sort_array(values), runs)


def text_statistics(docs: DataFrame, common: list[str]) -> DataFrame:
    """doc_id, lang, the counts of the base rules, character classes, and counts of the `common` words."""
    text = F.coalesce("text", F.lit(""))

    def measure(words: Column) -> Column:
        small = F.transform(words, F.lower)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            value_counts(F.filter(small, lambda w: w.isin(common))).alias("common"),
        )

    measured = docs.select(
        F.col("doc_id").cast("long"), "lang", F.length(text).cast("long").alias("n_chars"),
        repeated_lines(text).alias("n_dup_lines"), class_counts(text).alias("classes"), let(words_of(text), measure).alias("w"),
    )
    return measured.select(
        "doc_id", "lang", "w.n_words", (F.col("n_chars") - F.col("classes.white")).alias("word_chars"),
        F.col("classes.symbol").alias("n_symbols"), "n_dup_lines", "w.n_repeat_words", "n_chars", "classes", "w.common",
    )


def common_words(docs: DataFrame) -> list[str]:
    """Candidates for the common words of every language with a fair share of the corpus."""
    words = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.explode(words_of(F.lower("text"))).alias("word"))
    k = int(2 / COMMON_SHARE)
    return sorted({r["item"] for r in frequent_items(words, F.col("word"), k, 40 * k, by="lang").select("item").distinct().collect()})


def divergence(counts: Column, shares: Column, keys: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of a map of counts from a map of shares, over `keys` of the latter."""
    def distance(total: Column) -> Column:
        def term(key: Column) -> Column:
            p, q = F.coalesce(F.try_element_at(counts, key), F.lit(0)) / total, F.try_element_at(shares, key)
            return let(F.struct(p.alias("p"), q.alias("q"), ((p + q) / 2).alias("m")), lambda x: F.when(
                x.m > 0, F.when(x.p > 0, x.p * F.log2(x.p / x.m)).otherwise(0.0)
                + F.when(x.q > 0, x.q * F.log2(x.q / x.m)).otherwise(0.0)).otherwise(0.0))
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.transform(keys, term), F.lit(0.0), lambda a, b: a + b) / 2))

    total = F.aggregate(F.map_values(counts), F.lit(0).cast("long"), lambda a, b: a + b)
    return let(total, lambda n: F.when(n > 0, distance(n)))


def language_references(statistics: DataFrame) -> DataFrame:
    """lang, class_shares and word_shares: of every language with LANGUAGE_SHARE of all words, and of all others as ''.

    The common words are those with COMMON_SHARE of the words; the key '' of a map stands for all others.
    """
    names = [*CLASSES, "other"]
    sizes = statistics.groupBy("lang").agg(F.sum("n_words").alias("n"))
    large = [r["lang"] for r in sizes.where("lang IS NOT NULL AND lang <> ''").join(
        F.broadcast(sizes.agg(F.sum("n").alias("all"))), F.col("n") >= LANGUAGE_SHARE * F.col("all")).collect()]
    lang = F.when(F.col("lang").isin(large), F.col("lang")).otherwise(F.lit(""))
    totals = statistics.groupBy(lang.alias("lang")).agg(
        F.sum("n_words").alias("n_words"), *[F.sum(f"classes.{n}").alias(n) for n in names])
    chars = sum((F.col(n) for n in names), F.lit(0))
    classes = totals.select("lang", "n_words", F.create_map(*[x for n in names for x in (F.lit(n), F.col(n) / chars)]).alias("class_shares"))
    words = (
        statistics.select(lang.alias("lang"), F.explode("common").alias("word", "n")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
        .join(F.broadcast(totals.select("lang", "n_words")), "lang").where(F.col("n") >= COMMON_SHARE * F.col("n_words"))
        .groupBy("lang").agg(F.collect_list(F.struct("word", (F.col("n") / F.col("n_words")).alias("share"))).alias("found"))
    )
    return classes.join(words, "lang", "left").select("lang", "class_shares", F.map_from_entries(
        F.coalesce("found", F.array().cast("array<struct<word:string,share:double>>"))).alias("word_shares"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """The rules' counts and verdict for every row of `docs` (doc_id, text, lang; other columns are ignored).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    class_distance and word_distance. A NULL or empty text has no words and is rejected. A document
    without a language, or of a rare one, is compared with all such documents. Repeated rows are judged
    row by row. A distance is NULL where there is nothing to compare.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "text-statistics")
    text_statistics(docs, common_words(docs)).write.parquet(folder)
    statistics = spark.read.parquet(folder)
    references = language_references(statistics)
    known = F.broadcast(references.withColumnRenamed("lang", "known"))
    named = statistics.join(F.broadcast(references.select(F.col("lang").alias("own"))), F.col("lang") == F.col("own"), "left")
    joined = named.join(known, F.coalesce("own", F.lit("")) == F.col("known"), "left")
    classes = F.create_map(*[x for n in [*CLASSES, "other"] for x in (F.lit(n), F.col(f"classes.{n}"))])
    rest = F.col("n_words") - F.aggregate(F.map_values("counted"), F.lit(0).cast("long"), lambda a, b: a + b)
    measured = (
        joined.withColumn("counted", F.map_filter("common", lambda w, _: F.map_contains_key("word_shares", w)))
        .withColumn("class_distance", divergence(classes, F.col("class_shares"), F.map_keys("class_shares")))
        .withColumn("word_distance", divergence(
            F.map_concat("counted", F.create_map(F.lit(""), rest)), with_rest(F.col("word_shares")),
            F.map_keys(with_rest(F.col("word_shares")))))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strange = ((F.col("n_chars") >= GUARD_CHARS) & (F.coalesce("class_distance", F.lit(0.0)) > MAX_CLASS_DISTANCE)) | (
        (F.col("n_words") >= GUARD_WORDS) & (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & ~strange).alias("kept"), "class_distance", "word_distance",
    )


def with_rest(shares: Column) -> Column:
    """Shares of common words, with what is left for all other words under the key ''."""
    return F.map_concat(shares, F.create_map(F.lit(""), 1 - F.aggregate(F.map_values(shares), F.lit(0.0), lambda a, b: a + b)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document before training: junk and texts unlike their language are not kept."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
