"""Scans of the pipeline's tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsforge import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (no inference, columns in declared order)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def odds_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "odds_snapshots")


def fct_odds_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fct_odds_snapshots")


def bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_files")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def processed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "processed_files")


def load_run_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_run_files")
