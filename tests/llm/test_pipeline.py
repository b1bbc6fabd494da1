"""The whole pipeline over a small corpus."""

from __future__ import annotations

import os

import corpus_pipeline
from llm.rows import ODD_TEXTS, documents, made_up_texts


def test_stages_keep_columns_and_drop_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    first, left = docs, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, root), "stage")
        assert docs.columns == first.columns and docs.exceptAll(first).count() == 0
        assert 0.4 * left < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.packed(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == left


def test_stages_take_odd_tables(spark, data_dir):
    """NULL and empty texts, repeated rows, NULL ids, clashing column names, and no rows at all."""
    root = os.path.join(data_dir, "sf0.001")
    odd = documents(spark, [*ODD_TEXTS, *made_up_texts(20), *made_up_texts(5)])
    for docs in (odd, odd.limit(0)):
        first = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.written(stage(spark, docs, root), "stage")
            assert docs.schema == first.schema and docs.exceptAll(first).count() == 0
        texts = [r.text for r in docs.collect()]
        assert len(texts) == len(set(texts)) and bool(texts) == (first.count() > 0)
        assert corpus_pipeline.packed(spark, docs, root).select("doc_id").distinct().count() == len(texts)
