"""The stages run one after another over whole tables."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from recordsync.llm.segmentation import text_of_pieces
from recordsync.sources.tables import read_table


def test_stages(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    for name, stage in STAGES[:-1]:
        kept = stage(spark, docs, tiny)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert stage(spark, docs.limit(0), tiny).collect() == []


def test_result(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    texts = run(spark, tiny).select("doc_id", text_of_pieces("ids").alias("text"))
    assert 100 < texts.count() == texts.select("doc_id").distinct().count() < docs.count()
    assert texts.where("text rlike '[a-z0-9]@[a-z0-9]+[.]'").isEmpty()
