"""The stages of the document pipeline on a whole sample."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01).cache()
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before
        assert kept.join(docs, "doc_id", "left_anti").count() == 0
        docs, before = kept, kept.count()
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
