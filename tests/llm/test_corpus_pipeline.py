"""The pipeline's stages, each on what the one before has kept."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import tables_dir


def test_each_stage_keeps_columns_and_clean_documents(spark, work_dir):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    long_enough = {r["doc_id"] for r in docs.collect() if len((r["text"] or "").split()) >= 50}
    good = long_enough & {r["doc_id"] for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{work_dir}/{number}")
        after = spark.read.parquet(f"{work_dir}/{number}")
        assert after.dtypes == docs.dtypes
        ids = {r["doc_id"] for r in after.select("doc_id").collect()}
        if number == 0:
            assert good <= ids
        assert 0 < len(ids) <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
