"""Streaming jobs over the source table: each reads the table's files as a stream,
processes everything available, stops, and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsforge.session import new_run_folder, prepare
from oddsforge.sources import tables
from oddsforge.sources.warehouse import Warehouse
from oddsforge.streaming import jobs as streams
from oddsforge.streaming import sources


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return sources.table_files(spark, tables_dir, "odds_snapshots")


def stream_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_latest_prices")
    streams.start_latest_prices(_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streams.read_latest_prices(spark, f"{root}/table")


def stream_line_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_line_movement")
    streams.start_line_movement(_source(spark, tables_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return streams.read_line_movement(spark, f"{root}/table")


def stream_hourly_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_hourly_line_counts")
    streams.start_hourly_line_counts(_source(spark, tables_dir), f"{root}/table",
                                     f"{root}/checkpoint").awaitTermination()
    return streams.read_hourly_line_counts(spark, f"{root}/table")


def stream_fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_folder(spark, "stream_fact_append")
    src = _source(spark, tables_dir)
    wh = Warehouse(spark, f"{root}/gold")
    wh.replace_fact(tables.fct_odds_snapshots(spark, tables_dir))
    streams.start_fact_append(spark, src, wh, f"{root}/checkpoint").awaitTermination()
    return wh.read_fact()
