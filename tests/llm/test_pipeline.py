"""The corpus pipeline from raw documents to packed sequences."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_return_documents_and_keep_most(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    assert 0.6 * before < docs.count() < before


def test_run_packs_what_is_kept(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert packed.where("ids is null or size(ids) != length").count() == 0 < packed.count()
