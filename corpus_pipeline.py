"""Prepare a document corpus for training: filter, remove repetition and test items, and pack.

Every stage takes the documents that the one before kept. Its result is written before the next one starts, so a
lost executor costs one stage's work at most. Apply all of them with `run(spark, tables_dir)`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.llm.decontamination import with_leaks
from candleflow.llm.line_dedup import repeated_lines, without_repeated_lines
from candleflow.llm.near_duplicates import group_near_duplicates
from candleflow.llm.packing import pack_documents
from candleflow.llm.quality_rules import judge_documents
from candleflow.session import new_work_dir
from candleflow.sources.tables import read_table, table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `rejected`; NULL equals NULL."""
    ids = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject junk: of rows that share a doc_id, all go if one does."""
    return _without(docs, judge_documents(docs).where("NOT kept"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of all lines that repeat; a document with nothing left goes."""
    cut = without_repeated_lines(docs, repeated_lines(docs))
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest doc_id."""
    return _without(docs, group_near_duplicates(docs).where("NOT kept"))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold items of the benchmark table."""
    found = with_leaks(docs, read_table(spark, tables_dir, "benchmark"), "_leaks")
    return found.where(F.size("_leaks") == 0).drop("_leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked_tests),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `tables_dir`; returns the places of all pieces."""
    folder, docs = new_work_dir(spark, "corpus"), spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
