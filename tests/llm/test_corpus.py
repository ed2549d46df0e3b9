"""Stages that cut texts keep the other columns true."""

from __future__ import annotations

import corpus_pipeline


def test_lengths_follow_cut_texts(spark, tmp_path):
    passage = " ".join(f"w\u00f6rd{i}" for i in range(30))
    texts = [passage, f"before {passage} after"]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(texts)], "doc_id long, text string, n_chars long")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.cut_repeated_text, corpus_pipeline.cut_benchmark_text):
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert any(len(r.text) < len(texts[r.doc_id]) for r in rows)
        assert all(r.n_chars == len(r.text) for r in rows)
