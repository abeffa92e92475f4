"""Corpus operators against brute force on small texts that the tests make up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from candleflow.llm import decontamination, language_model, line_dedup, near_duplicates, packing, personal_data
from candleflow.llm import quality_rules, token_counts, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, leaks string, score double"
SYLLABLES = ["ba", "ko", "mé", "ri", "tu", "zan", "el", "or"]


def word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, near copies, odd and missing texts."""
    rng = random.Random(5)
    prose = [" ".join(word(rng) for _ in range(rng.choice([60, 90, 200]))) + ".\n" + " ".join(word(rng) for _ in range(12)) for _ in range(40)]
    near = [p.replace(" ", " x ", 1) for p in prose[:10]]
    odd = [None, "", " \t\n", "one", "One two", "a\n\na\nb", "### $$$ " * 40, "same words here " * 50, "é" * 5000]
    return list(enumerate(prose + near + prose[:5] + odd))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 3 else None, "clash", 1.0) for i, t in texts]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().lower().split()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, 100).collect()}
    assert all(got[i] == len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts)


def test_token_files_round_trip(spark, docs, work_dir):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, work_dir, path)
    rows = sorted(token_files.read_documents(spark, work_dir, files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, *range(len(rows) - 1)]
    sizes = {r["doc_id"]: len(library.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    at = 0
    for r in rows:
        assert (r["start"], r["n_tokens"]) == (at, sizes[r["doc_id"]])
        at += r["n_tokens"]


def test_packing_leaves_no_gap_and_little_room(docs):
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=256).collect()
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 256 + 1


def test_packing_of_lengths_without_exact_fill():
    counts = np.zeros(2049, np.int64)
    counts[[900, 600, 500]] = 12_000
    packing_of = packing.pack_lengths(counts)
    held = Counter()
    for lengths, copies in packing_of:
        assert sum(lengths) <= 2048
        for length in lengths:
            held[length] += copies
    assert held == {900: 12_000, 600: 12_000, 500: 12_000}
    assert sum(copies for _, copies in packing_of) == 12_000


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts:
        w = split(t)
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    group[i] = min(group[i], group[j])
    got = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(docs, 3, 85).collect()}
    assert all(got[i]["component_id"] == group[i] and got[i]["n_shingles"] == len(sets[i]) for i in sets)
    assert got[None]["component_id"] is None and got[None]["kept"]


def test_language_model_baseline_is_exact(docs, texts):
    from pyspark.sql import functions as F

    training = Counter(w for i, t in texts if i % 2 == 0 for w in [*split(t), None])
    total, kinds = sum(training.values()), len(training)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))).collect()}
    for i, t in texts:
        tokens = [*split(t), None]
        want = sum(math.log10((training[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert rows[i]["n_tokens"] == len(tokens) and rows[i]["n_known"] == sum(w in training for w in tokens)
        assert math.isclose(rows[i]["base_score"], want, rel_tol=1e-9)
        assert rows[i]["score"] <= 0


def test_language_model_keeps_all_ngrams_in_several_passes(spark):
    from pyspark.sql import functions as F

    words = [f"w{k}" for k in range(70_000)]
    rows = [(k, " ".join(words[k * 10_000 : (k + 1) * 10_000])) for k in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    one, many = ({r["doc_id"]: r for r in language_model.score_texts(docs, F.lit(True), 0, most).collect()} for most in (1024, 1))
    for i, text in rows:
        assert math.isclose(one[i]["score"], many[i]["score"], rel_tol=1e-9)
        assert math.isclose(one[i]["base_score"], many[i]["base_score"], rel_tol=1e-9)


def test_word_pairs_seen_once_count(spark):
    rows = [(0, "rare pair"), (1, "other words"), (2, "rare pair"), (3, "rare words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, docs.doc_id < 2).collect()}
    assert score[2] > score[3] + 0.1


def test_quality_counts(docs, texts):
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    for i, t in texts:
        words = [w for w in re.split("[\x20\x09-\x0d]+", t or "") if w]
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + d for k in range(len(words) - 2) for d in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_close_lines_equal_brute_force(spark):
    rng = random.Random(3)
    lines = {""}
    for _ in range(12):
        base = "".join(rng.choices("abé ", k=rng.randint(5, 14)))
        for _ in range(6):
            changed = list(base)
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(changed))
                changed[at : at + rng.randint(0, 1)] = rng.choices("abé ", k=rng.randint(0, 1))
                changed = changed or ["a"]
            lines.add("".join(changed))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    lines = sorted(x for x in lines if len(x) > 3)
    want = {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines)) if distance(lines[i], lines[j]) <= 2}
    frame = spark.createDataFrame(list(enumerate(lines)), "name long, line string")
    assert {tuple(r) for r in line_dedup.close_pairs(frame, 2).collect()} == want


def test_repeated_lines_are_cut_but_the_first(spark):
    line = "a line that is long enough to be compared with others"
    rows = [(2, f"own words\n{line}"), (1, f"{line}\nshort"), (3, line.replace("long", "lonk")), (4, None), (None, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert {r["doc_id"]: r["repeated"] for r in found.collect()} == {1: [], 2: [1], 3: [0], 4: []}
    texts = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs, found).collect()}
    assert texts == {1: f"{line}\nshort", 2: "own words", 3: "", 4: None, None: line}


def test_short_lines_repeat_if_equal(spark):
    rows = [(1, "All rights reserved.\nContents\n- - -"), (2, "Contents\n- - -\nAll rights reserved."), (3, "All rights reserves."),
            (4, "保留所有权利\n目录"), (5, "目录\n保留所有权利")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["repeated"] for r in found.collect()} == {1: [], 2: [2], 3: [], 4: [], 5: [1]}


def test_personal_data_spreads_to_other_forms(spark):
    # Invented numbers and addresses.
    text = "mail ann.b@mail.example.com or ann.b at mail.example.com, call +1 (603) 555-0142 or (603) 555-0142, 999.1.1.1 10.0.0.7"
    rows = [(1, text), (2, None), (3, "pin 4111 1111 1111 1111 and 4111 1111 1111 1112"), (None, "")]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[1][f"n_{k}"] for k in personal_data.KINDS] == [1, 1, 0, 1]
    marked = [text[int(s) : int(e)] for _, s, e in (x.split(":") for x in got[1]["spans"].split(","))]
    assert "(603) 555-0142" in marked and "ann.b at mail.example.com" in marked
    assert got[3]["n_card"] == 1 and got[2]["spans"] == got[None]["spans"] == ""


@pytest.mark.parametrize("trust", [-0.5, -3.0])
def test_personal_data_reaches_every_repeat(trust):
    # An invented number.
    repeats = " or ".join(["(603) 555-0142"] * 50)
    for text in (f"call +1 (603) 555-0142 or {repeats}", f"call {repeats} or +1 (603) 555-0142"):
        certain = personal_data.certain_spans(text)
        possible = personal_data.possible_spans(text, certain)
        shapes = {personal_data.mention_shape(k, text[s:e]): trust for k, s, e in possible}
        assert len(personal_data.spread_labels(certain, possible, text, shapes)) == 50


def test_leaked_items_are_found_in_other_case_and_marks(spark, docs, texts):
    rng = random.Random(9)
    items = [(k, " ".join(word(rng) for _ in range(n)).capitalize() + ". " + " ".join(word(rng) for _ in range(6)) + ".") for k, n in enumerate((15, 40, 130))]
    held = [(100 + k, texts[k][1] + " " + t.upper().replace(".", "!") + " " + texts[k + 1][1]) for k, t in items]
    held.append((200, items[1][1][: len(items[1][1]) // 2]))
    more = spark.createDataFrame([(i, t, None, None, None) for i, t in held], SCHEMA)
    benchmark = spark.createDataFrame([*items, (7, None), (8, "")], "item_id long, text string")
    rows = decontamination.with_leaks(docs.union(more), benchmark).collect()
    assert {(r["doc_id"], x["item_id"]) for r in rows for x in r["leaks"]} == {(100 + k, k) for k, _ in items}


def test_toxicity_on_texts_not_learned_from(spark):
    rng = random.Random(2)
    rude = ["grubnik", "vlotzer"]  # Invented insults.

    def text(toxic):
        words = [word(rng) for _ in range(80)]
        return " ".join(words[:40] + (rng.choices([r + e for r in rude for e in ("", "a", "en")], k=4) if toxic else []) + words[40:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([*rows, (9999, None, None)], "doc_id long, text string, toxic int")
    models, weights = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, models, weights).collect()}
    right = sum(got[i]["predicted"] == t for i, _, t in rows if i >= 600)
    assert right >= 190 and 0 <= got[9999]["score"] <= 1


def test_empty_tables_give_empty_results(spark, empty, work_dir):
    from pyspark.sql import functions as F

    ids = tokenizer_path("word_bpe_49k.json")
    benchmark, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        token_counts.count_tokens(empty, tokenizer_path("byte_bpe_50k.json")), packing.pack_documents(empty, ids),
        near_duplicates.group_near_duplicates(empty), language_model.score_texts(empty, F.lit(True)), quality_rules.judge_documents(empty),
        line_dedup.repeated_lines(empty), personal_data.find_personal_data(empty), decontamination.with_leaks(empty, benchmark),
        toxicity.score_toxicity(empty, *toxicity.learn(empty, labels)),
        token_files.read_documents(spark, work_dir, token_files.write_token_files(empty, work_dir, ids)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
