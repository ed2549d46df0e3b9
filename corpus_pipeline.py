"""Prepares the ``documents`` table for training, stage by stage.

Every stage is ``stage(spark, docs, tables_dir) -> DataFrame``.  It works on all
rows that the stage before it kept, and its result is stored as Parquet and read
back for the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge.llm import bpe, decontaminate, quality, simhash, substrings
from oddsforge.llm.jobs import table, vocabulary_path
from oddsforge.session import new_run_folder


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew, for texts that were cut."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the word rules and read like the trusted ones."""
    ratios = quality.fit_log_ratios(docs, quality.trusted_keys(table(spark, tables_dir, "labels")))
    return quality.quality(docs, ratios).filter("quality.kept").select(docs.columns)


def place_in_files(docs: DataFrame) -> Column | None:
    """What tells the rows of a stored table apart; None for rows that don't come from files."""
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    try:
        docs.select(place)
    except AnalysisException:
        return None
    return place


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_first_copies(docs, place_in_files(docs))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the text that documents with smaller ids have too."""
    return with_length(substrings.without_repeats(docs))


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of the ``benchmark`` items."""
    return with_length(decontaminate.remove_passages(docs, table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids and the text these stand for."""
    return bpe.encode_texts(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("benchmark passages", cut_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs, folder = table(spark, tables_dir, "documents"), new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
