"""Gold-layer jobs: staging, dimensions, fact loads and the full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge.plans import build, gold, quality
from oddsforge.session import new_run_folder, prepare
from oddsforge.sources import tables
from oddsforge.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(spark, new_run_folder(spark, job))


def stg_odds_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view over the source table."""
    prepare(spark)
    wh = _warehouse(spark, "stg_odds_snapshots")
    return wh.create_view(gold.stg_odds_snapshots(tables.odds_snapshots(spark, tables_dir)), "stg_odds_snapshots")


def dim_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    wh = _warehouse(spark, "dim_teams")
    return wh.replace_table(gold.dim_teams(tables.odds_snapshots(spark, tables_dir)), "dim_teams")


def dim_bookmakers(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    wh = _warehouse(spark, "dim_bookmakers")
    return wh.replace_table(gold.dim_bookmakers(tables.odds_snapshots(spark, tables_dir)), "dim_bookmakers")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar dimension (needs no input table)."""
    prepare(spark)
    wh = _warehouse(spark, "dim_date")
    return wh.replace_table(gold.dim_date(spark), "dim_date")


def fct_odds_snapshots_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the fact from the source table, partitioned by capture date."""
    prepare(spark)
    wh = _warehouse(spark, "fct_odds_snapshots_full")
    return wh.replace_fact(gold.fct_rows(tables.odds_snapshots(spark, tables_dir)))


def _adopt_fact(spark: SparkSession, tables_dir: str, job: str) -> Warehouse:
    """A warehouse holding the fact loaded by earlier runs, as a date-partitioned table."""
    wh = _warehouse(spark, job)
    wh.replace_fact(tables.fct_odds_snapshots(spark, tables_dir))
    return wh


def fct_odds_snapshots_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge source lines newer than the fact's mark into the fact; return the merged fact."""
    prepare(spark)
    wh = _adopt_fact(spark, tables_dir, "fct_odds_snapshots_incremental")
    build.load_fact_increment(wh, tables.odds_snapshots(spark, tables_dir))
    return wh.read_fact()


def fact_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return gold.high_water_mark(tables.fct_odds_snapshots(spark, tables_dir))


def late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return gold.late_rows_dropped(tables.odds_snapshots(spark, tables_dir),
                                  tables.fct_odds_snapshots(spark, tables_dir))


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: merge every source line into the fact by key, with no time cut-off."""
    prepare(spark)
    wh = _adopt_fact(spark, tables_dir, "upsert_by_key")
    wh.merge_fact(gold.fct_rows(tables.odds_snapshots(spark, tables_dir)), refuse_conflicts=False)
    return wh.read_fact()


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all gold models over the source table and the existing fact."""
    prepare(spark)
    wh = _adopt_fact(spark, tables_dir, "gold_build")
    return build.gold_build(spark, wh, tables.odds_snapshots(spark, tables_dir))


def gold_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build gold, then run the 22 column assertions on it."""
    prepare(spark)
    wh = _adopt_fact(spark, tables_dir, "gold_data_tests")
    build.gold_build(spark, wh, tables.odds_snapshots(spark, tables_dir))
    return build.gold_data_tests(spark, wh)


def staging_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split source lines into a valid table and a quarantine table; return both, with reasons."""
    prepare(spark)
    wh = _warehouse(spark, "staging_quarantine")
    checked = quality.with_quarantine_reasons(tables.odds_snapshots(spark, tables_dir))
    staged = wh.replace_table(checked, "_checked")
    wh.replace_table(staged.filter(F.col("status") == "valid"), "stg_valid")
    wh.replace_table(staged.filter(F.col("status") == "quarantined"), "stg_quarantined")
    return wh.read_table("stg_valid").unionByName(wh.read_table("stg_quarantined"))
