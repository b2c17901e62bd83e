"""The whole pipeline: every stage keeps the columns of documents, and only kept documents are packed."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    assert before < 200
    packed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
