"""Bronze and silver jobs: landing captures, file inventories, flattening and the refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from oddsforge import schemas
from oddsforge.functions import keys
from oddsforge.plans import bronze, build, capture
from oddsforge.session import new_run_folder, prepare
from oddsforge.sources import bronze as bronze_io
from oddsforge.sources import tables
from oddsforge.sources.silver import SilverStore
from oddsforge.sources.warehouse import Warehouse

STAGE_REPORT = StructType([StructField("stage", StringType()), StructField("rows", LongType())])


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return tables.bronze_files(spark, tables_dir)


def bronze_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.inventory(_files(spark, tables_dir))


def bronze_key_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.key_mapping(_files(spark, tables_dir))


def pending_bronze_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir)
    return bronze.pending(files, tables.processed_files(spark, tables_dir))


def flatten_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.flatten(_files(spark, tables_dir))


def flatten_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.quarantined(_files(spark, tables_dir))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return bronze.quarantine_report(tables.load_run_files(spark, tables_dir))


def snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.snapshot_profile(_files(spark, tables_dir))


def empty_snapshot_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.empty_snapshot_files(_files(spark, tables_dir))


def feed_schema_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.feed_schema_history(_files(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.duplicate_payloads(_files(spark, tables_dir))


def bronze_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.arrival_lag(_files(spark, tables_dir))


def capture_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return capture.key_collisions(tables.captures(spark, tables_dir))


def land_captures(spark: SparkSession, captures: DataFrame, bronze_root: str,
                  existing_keys: DataFrame | None = None) -> DataFrame:
    """Land captures as JSON files under ``bronze_root``; return each capture's key, flag and games.

    The plan is staged before any file is written, so the report does not
    change once the files exist and a retried write lands the same bytes.
    """
    spark = prepare(spark)
    existing = bronze_io.list_keys(spark, bronze_root)
    if existing_keys is not None:
        existing = existing.unionByName(existing_keys.select("bronze_key"))
    plan_path = f"{new_run_folder(spark, 'landing_plan')}/plan"
    capture.landing_plan(captures, existing).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    bronze_io.land(plan, bronze_root)
    return plan.select("capture_id", "bronze_key", "written", "games")


def land_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    root = f"{new_run_folder(spark, 'land_snapshots')}/bronze"
    return land_captures(spark, tables.captures(spark, tables_dir), root)


def silver_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine pending bronze files into a fresh silver folder; return the run's manifest rows."""
    prepare(spark)
    store = SilverStore(spark, f"{new_run_folder(spark, 'silver_incremental_load')}/silver")
    return store.refine(tables.bronze_files(spark, tables_dir), tables.processed_files(spark, tables_dir))


def replay_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine every raw capture anew; its rows replace those the source table has of it."""
    prepare(spark)
    store = SilverStore(spark, f"{new_run_folder(spark, 'replay_bronze')}/silver")
    store.take_over(tables.odds_snapshots(spark, tables_dir))
    store.replay(tables.bronze_files(spark, tables_dir))
    return store.rows()


def silver_reprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the captures of all listed silver files once more; return what became of each."""
    prepare(spark)
    store = SilverStore(spark, f"{new_run_folder(spark, 'silver_reprocess')}/silver")
    listed = tables.processed_files(spark, tables_dir).select("silver_key")
    files = tables.bronze_files(spark, tables_dir)
    again = bronze.layout_files(files).withColumn("silver_key", keys.silver_key("bronze_key")).join(listed, "silver_key", "left_semi")
    handled = store.replay(again)
    return (listed.join(handled.select("silver_key", "bronze_key", "status", "row_count"), "silver_key", "left")
            .select("silver_key", "bronze_key", F.coalesce("status", F.lit("no_source")).alias("status"), "row_count"))


def refresh(spark: SparkSession, root: str, captures: DataFrame, listed_files: DataFrame,
            listed_silver_keys: DataFrame) -> DataFrame:
    """One scheduled refresh over the folder ``root`` (bronze/, silver/, gold/).

    Lands new captures (refusing keys already landed or listed), refines every
    pending bronze file into silver and rebuilds gold.  The source of gold is
    the silver store's committed rows, after those of ``gold/odds_snapshots``
    where that table exists (lines loaded before the store did), so a refresh
    that failed at any step is completed by the next one.  Returns rows per
    stage.  A rerun with no new captures changes nothing.
    """
    bronze_root = f"{root}/bronze"
    landed = land_captures(spark, captures, bronze_root, listed_files.select("bronze_key"))
    files = listed_files.unionByName(bronze_io.read_folder(spark, bronze_root))
    store = SilverStore(spark, f"{root}/silver")
    handled = store.refine(files, listed_silver_keys)
    new_rows = store.last_run_rows.select(*schemas.SILVER_COLUMNS)
    wh = Warehouse(spark, f"{root}/gold")
    source = store.rows()
    if wh.exists("odds_snapshots"):
        source = wh.read_table("odds_snapshots", schemas.ODDS_SNAPSHOTS).unionByName(source)
    build.gold_build(spark, wh, source)
    counts = [
        ("land", landed.filter(F.col("written")).count()),
        ("refine", handled.count()),
        ("quarantine", handled.filter(F.col("status") == "quarantined").count()),
        ("silver", new_rows.count()),
        ("fact", wh.read_fact().count()),
    ]
    return spark.createDataFrame(counts, STAGE_REPORT)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A refresh over a new folder seeded with the given source table and fact."""
    prepare(spark)
    root = new_run_folder(spark, "end_to_end_refresh")
    wh = Warehouse(spark, f"{root}/gold")
    wh.append_table(tables.odds_snapshots(spark, tables_dir), "odds_snapshots")
    wh.replace_fact(tables.fct_odds_snapshots(spark, tables_dir))
    return refresh(spark, root, tables.captures(spark, tables_dir), tables.bronze_files(spark, tables_dir),
                   tables.processed_files(spark, tables_dir))
