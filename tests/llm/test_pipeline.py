"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from shelfscope.llm.common import documents, stored


def test_stages_keep_their_columns_and_shrink_the_corpus(spark, sf0001):
    docs = documents(spark, sf0001)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns[:len(columns)] == columns
        after = docs.count()
        assert 0 < after <= before
        before = after
    assert docs.where("rate IS NULL OR rate <= 0").count() == 0
    assert docs.groupBy("doc_id").count().where("count > 1").count() == 0
