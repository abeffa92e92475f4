"""Token counts of every document without a shuffle of pre-tokens.

A sketch finds the pre-tokens that are frequent in the whole corpus. Their token counts go to all
workers as one small table (at most FREQUENT entries). A pre-token that is not in the table is encoded by
the worker that meets it and kept in that worker's cache.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.encoding import BYTE_LEVEL_PATTERN, length_table, load_tokenizer
from candleflow.llm.frequent import frequent_items
from candleflow.sources.tables import read_table

FREQUENT = 10_000
TOKEN_LIMIT = 512


def frequent_lengths(texts: DataFrame, tokenizer_path: str, k: int = FREQUENT) -> dict[str, int]:
    """Token counts of the corpus's `k` most frequent pre-tokens."""
    pieces = texts.select(F.explode(F.regexp_extract_all("text", F.lit(BYTE_LEVEL_PATTERN), F.lit(0))).alias("piece"))
    tokenizer = load_tokenizer(tokenizer_path)
    found = [r["item"] for r in frequent_items(pieces, F.col("piece"), k, 4 * k).collect()]
    return {piece: len(e.ids) for piece, e in zip(found, tokenizer.encode_batch(found, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) for every row of `docs`.

    A NULL text counts as empty and has 0 tokens. Repeated rows and NULL doc_ids are answered row
    by row. Columns of `docs` other than doc_id and text are ignored.
    """
    docs = docs.select("doc_id", "text")
    table, name = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path)), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = length_table(tokenizer_path, table, name)
        for batch in batches:
            counts = [lengths.count(text.as_py()) for text in batch["text"]]
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            columns = [batch["doc_id"], sizes, pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size every document for a byte-level vocabulary, to budget training tokens and route long texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
