"""The stages of the corpus pipeline on a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose
from yardline.llm.workspace import new_folder


def test_stages_follow_each_other(spark):
    text, passage = prose(1, 300), prose(2, 40)
    texts = [text, text, text + " riverriver", passage, "123", None, f'{prose(3, 50)} token = "abcdefgh1234" end', prose(4, 3000)]
    folder = new_folder(spark, "tables")
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {1, 7, 8}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert "abcdefgh1234" not in "".join(r.text for r in docs.collect())
