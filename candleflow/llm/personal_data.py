"""Personal data in texts: certain patterns, and mentions that repeat them in another form.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are written in full. The same
number or address often comes again in a shorter or disguised form ("(603) 555-8791", "ann at
mail.example"), which no pattern can tell from harmless text. A skip-chain conditional random field
labels all mentions of a document together: neighbouring mentions share a chain potential, and mentions
with the same or similar content share a skip potential however far apart they stand. Loopy belief
propagation carries the labels of certain mentions to the others.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
#: The local part is taken as a whole, so that a part without a domain is passed over in one step.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Possible other forms of a number or an address.
NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
#: A local part only starts where its run of characters does: tried at every letter, a long run would take the square of its length.
DISGUISED = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]?(?:@|\bat\b)[)\]]? ?[A-Za-z0-9-]+(?: ?[(\[]?(?:\.|\bdot\b)[)\]]? ?[A-Za-z0-9-]+)+")

SIMILAR_DIGITS = 7
SKIP_WEIGHT = 4.0
CHAIN_WEIGHT = 0.2
ROUNDS = 10
Span = tuple[int, int, int]


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Kind (place in KINDS), start and end of every full match, leftmost first within a kind."""
    spans = []
    if "@" in text:
        spans += [(0, m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        spans += [(1, m.start(), m.end()) for m in IP.finditer(text)
                  if m[1] and all(len(p) <= 3 and int(p or "0") <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, m.start(), m.end()))
    if "+" in text:
        spans += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _content(kind: int, mention: str) -> str:
    """What makes two mentions alike: an address without disguise, or a number's last digits."""
    if kind == 0:
        return re.sub(r"[\[\]() ]", "", re.sub(r"\b(at|dot)\b", lambda m: "@" if m[0] == "at" else ".", mention)).lower()
    digits = re.sub(r"[^0-9]", "", mention)
    return digits[-SIMILAR_DIGITS:] if kind == 3 else digits


def possible_spans(text: str, certain: list[Span]) -> list[Span]:
    """Other mentions that may be of a kind which the document surely has, clear of the certain ones."""
    kinds = {kind for kind, _, _ in certain}
    taken = sorted((start, end) for _, start, end in certain)
    starts = [start for start, _ in taken]
    ends = np.maximum.accumulate([end for _, end in taken]) if taken else []
    free = lambda m: (k := int(np.searchsorted(starts, m.end()))) == 0 or ends[k - 1] <= m.start()
    found = [(0, m.start(), m.end()) for m in DISGUISED.finditer(text) if free(m)] if 0 in kinds else []
    if kinds & {2, 3}:
        numbers = [m for m in NUMBER.finditer(text) if free(m)]
        found += [(kind, m.start(), m.end()) for kind in kinds & {2, 3} for m in numbers]
    return found


def mention_shape(kind: int, mention: str) -> str:
    """The form of a mention's end, in which short and full forms of one kind agree."""
    return KINDS[kind] + ":" + re.sub(r"[^0-9]+", "-", mention)[-8:].translate(str.maketrans("0123456789", "9" * 10)) if kind else "email"


def spread_labels(certain: list[Span], possible: list[Span], text: str, trust: dict[str, float]) -> list[Span]:
    """The possible mentions that the random field labels as personal data.

    Every mention is a node that is either of its kind or harmless. Certain ones are fixed. `trust` has the
    log-odds of a mention's shape. Edges link neighbours, and each mention with the next of like content and with a
    certain one of like content, so that support does not fade however many repeats there are.
    """
    nodes = sorted([(s, e, k, True) for k, s, e in certain] + [(s, e, k, False) for k, s, e in possible])
    field = np.array([12.0 if sure else trust.get(mention_shape(k, text[s:e]), -3.0) for s, e, k, sure in nodes])
    fixed = np.array([sure for *_, sure in nodes])
    contents = [(k, _content(k, text[s:e])) for s, e, k, _ in nodes]
    supported = {alike: i for i, alike in enumerate(contents) if fixed[i]}
    last: dict[tuple[int, str], int] = {}
    edges = [(i, i + 1, CHAIN_WEIGHT) for i in range(len(nodes) - 1)]
    for i, alike in enumerate(contents):
        if alike in last:
            edges.append((last[alike], i, SKIP_WEIGHT))
        if not fixed[i] and alike in supported:
            edges.append((supported[alike], i, SKIP_WEIGHT))
        last[alike] = i
    one, two, weight = (np.array(x) for x in zip(*edges))
    source, target, weight = np.r_[one, two].astype(int), np.r_[two, one].astype(int), np.r_[weight, weight]
    back = np.r_[np.arange(len(one)) + len(one), np.arange(len(one))]
    message = np.zeros(len(source))
    for _ in range(ROUNDS):
        belief = field + np.bincount(target, message, len(nodes))
        inner = np.where(fixed[source], field[source], np.clip(belief[source] - message[back], -30, 30))
        message = np.logaddexp(weight + inner, 0) - np.logaddexp(weight, inner)
    belief = field + np.bincount(target, message, len(nodes))
    chosen = [(k, s, e) for (s, e, k, sure), b, alike in zip(nodes, belief, contents) if not sure and b > 0 and alike in supported]
    seen: dict[tuple[int, int], Span] = {}
    for span in chosen:
        seen.setdefault(span[1:], span)
    return list(seen.values())


def shape_trust(docs: DataFrame) -> dict[str, float]:
    """Log-odds that a mention of each shape is personal data, counted over all documents with a certain match.

    Shapes have at most eight characters, so their number does not grow with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                if certain := certain_spans(text):
                    seen.update((mention_shape(k, text[s:e]), True) for k, s, e in certain)
                    seen.update((mention_shape(k, text[s:e]), False) for k, s, e in possible_spans(text, certain))
        rows = [(shape, sure, n) for (shape, sure), n in seen.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["shape", "sure", "n"])

    counts = docs.select("text").mapInArrow(count, "shape string, sure boolean, n long")
    totals = counts.groupBy("shape").agg(F.sum(F.when(F.col("sure"), F.col("n")).otherwise(0)).alias("yes"), F.sum("n").alias("all"))
    return {r["shape"]: float(np.clip(np.log((r["yes"] + 0.5) / (r["all"] - r["yes"] + 0.5)), -3, -0.5)) for r in totals.collect()}


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of `docs` (doc_id, text; other columns are ignored).

    Returns doc_id, the number of certain matches of each kind, base_sha256 over those matches, and spans:
    kind:start:end of all mentions, in code points with the end exclusive, by kind and start. A NULL text is
    empty. Repeated rows are answered row by row. A document without a certain match has no spans.
    """
    trust = docs.sparkSession.sparkContext.broadcast(shape_trust(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                certain = certain_spans(text)
                possible = possible_spans(text, certain) if certain else []
                spans = certain + (spread_labels(certain, possible, text, trust.value) if possible else [])
                counts = Counter(k for k, _, _ in certain)
                rows.append([*(counts[k] for k in range(4)), hashlib.sha256(_listed(certain).encode()).hexdigest(), _listed(spans)])
            if rows:
                kinds = [pa.int64()] * 4 + [pa.string()] * 2
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document, so that it can be masked before training."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
