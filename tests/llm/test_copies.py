"""One row of each near-duplicate group stays, whatever the ids."""

from __future__ import annotations

import corpus_pipeline
from oddsforge.llm import simhash


def test_one_row_of_each_group_stays(spark):
    same, other, third = ("alpha beta gamma delta " * 5, "one two three four five six", "red green blue black white grey")
    rows = [(1, same), (1, same), (2, same), (2, other), (None, same), (None, third), (None, third), (3, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, r.text) for r in simhash.keep_first_copies(docs).collect())
    assert kept == [(0, third), (1, same), (2, other)]


def test_rows_told_apart_by_their_place_in_files(spark, tmp_path):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, long), (1, "another text with the same id"), (None, "no id"), (None, "no id"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert corpus_pipeline.place_in_files(docs) is not None
    assert corpus_pipeline.place_in_files(spark.createDataFrame(rows, "doc_id long, text string")) is None
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(left, key=str) == sorted([(1, long), (1, "another text with the same id"), (None, "no id"), (3, None)], key=str)
