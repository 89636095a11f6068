"""The corpus pipeline as a whole."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = prose(900, 30)
    rows = [(i, prose(i, 100), f"s{i % 2}") for i in range(60)]
    rows += [(100, rows[0][1], "s0"), (101, f"{prose(901, 50)} {item}", "s1")]
    root = str(tmp_path)
    documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    assert sorted(r.doc_id for r in docs.collect()) == list(range(60))
    got = corpus_pipeline.run(spark, root)
    assert got.columns == [*columns, "shard", "virtual_slot"] and 50 <= got.count() <= 70
