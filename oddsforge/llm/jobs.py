"""Jobs over a folder of input tables: each applies one operator to a whole table.

Every job is ``job(spark, tables_dir) -> DataFrame``; ``tables_dir`` holds the
tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge.llm import bpe, decontaminate, html, jaccard, language_model, quality, sharding, simhash, substrings, urls

#: The vocabulary file in the tokenizer folder that the encoding job uses.
VOCABULARY = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, vocabulary_path())
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics, base rules and the likelihood-ratio verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = quality.fit_log_ratios(docs, quality.trusted_keys(table(spark, tables_dir, "labels")))
    return quality.quality(docs, ratios).select("doc_id", "quality.*")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat passages of which benchmark items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "passages.n_words", "passages.n_hit",
                        F.size("passages.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("passages.n_hit") > 0).alias("contaminated"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats documents with smaller ids, and a digest of what is left."""
    found = substrings.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    lengths = F.zip_with("removed.starts", "removed.stops", lambda a, b: b - a)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda s, x: s + x).alias("n_removed"),
                        F.size("removed.starts").cast("bigint").alias("n_spans"),
                        F.sha2("removed.kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html.extract_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


#: Hosts and paths that are decided whatever their reputation.
URL_RULES = (urls.Rule("block", "net", "/"), urls.Rule("allow", "example.net", "/en/"),
             urls.Rule("block", "example.com", "/de/"), urls.Rule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url; labels with a page's id tell whether it turned out bad."""
    labels = table(spark, tables_dir, "labels")
    judged = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    pages = table(spark, tables_dir, "pages").select("page_id", "url").join(judged, "page_id", "left")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """The training shard of every document."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return sharding.place(table(spark, tables_dir, "documents").select("doc_id"), names)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a language model of nine tenths of them."""
    return language_model.score_texts(table(spark, tables_dir, "documents"))


def documents_alike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct five-word shingles each document has, and the group it is linked with by them."""
    return jaccard.similar_texts(table(spark, tables_dir, "documents"))
