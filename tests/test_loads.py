"""Fact loads and the silver load: reruns add nothing, and merges keep their laws."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from oddsforge.jobs import bronze as bronze_jobs
from oddsforge.plans import build, gold
from oddsforge.session import prepare
from oddsforge.sources import tables
from oddsforge.sources.warehouse import Warehouse

from .compare import as_counter
from .conftest import data_dir


def _warehouse(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    wh.replace_fact(tables.fct_odds_snapshots(spark, folder))
    return wh


def test_incremental_rerun_adds_nothing(spark):
    prepare(spark)
    folder = data_dir("odd")
    wh = _warehouse(spark, folder)
    odds = tables.odds_snapshots(spark, folder)
    build.load_fact_increment(wh, odds)
    once = as_counter(wh.read_fact().collect())
    build.load_fact_increment(wh, odds)
    assert as_counter(wh.read_fact().collect()) == once


def test_upsert_twice_equals_once(spark):
    prepare(spark)
    folder = data_dir("odd")
    wh = _warehouse(spark, folder)
    rows = gold.fct_rows(tables.odds_snapshots(spark, folder))
    wh.merge_fact(rows, refuse_conflicts=False)
    once = as_counter(wh.read_fact().collect())
    wh.merge_fact(rows, refuse_conflicts=False)
    assert as_counter(wh.read_fact().collect()) == once


def test_late_rows_are_not_loaded(spark):
    prepare(spark)
    folder = data_dir("odd")
    wh = _warehouse(spark, folder)
    odds = tables.odds_snapshots(spark, folder)
    build.load_fact_increment(wh, odds)
    late = gold.late_rows_dropped(odds, tables.fct_odds_snapshots(spark, folder)).select("snapshot_id")
    assert wh.read_fact().join(late, "snapshot_id", "left_semi").count() == 0


def test_refresh_rerun_changes_nothing(spark):
    prepare(spark)
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    wh = Warehouse(spark, f"{root}/gold")
    wh.append_table(tables.odds_snapshots(spark, folder), "odds_snapshots")
    wh.replace_fact(tables.fct_odds_snapshots(spark, folder))
    args = (tables.captures(spark, folder), tables.bronze_files(spark, folder), tables.processed_files(spark, folder))
    first = {r.stage: r.rows for r in bronze_jobs.refresh(spark, root, *args).collect()}
    second = {r.stage: r.rows for r in bronze_jobs.refresh(spark, root, *args).collect()}
    assert second["land"] == 0 and second["refine"] == 0 and second["silver"] == 0
    assert second["fact"] == first["fact"]


def test_merge_empties_a_fully_replaced_partition(spark):
    prepare(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-"))
    # Made-up fact rows: one partition whose only row is replaced by a row of another day.
    rows = [("k1", "g", "h", "a", "b", "t", 2.0, "2025-01-02 10:00:00", "c"),
            ("k2", "g", "h", "a", "b", "t", 3.0, "2025-01-03 10:00:00", "c")]
    schema = "snapshot_id string, game_id string, home_team string, away_team string, bookmaker_key string, " \
             "team string, odds double, snapshot_time string, commence_time string"
    df = spark.createDataFrame(rows, schema).withColumn("snapshot_time", F.to_timestamp("snapshot_time"))
    wh.replace_fact(df)
    new = spark.createDataFrame([("k1", "g", "h", "a", "b", "t", 9.0, "2025-01-05 10:00:00", "c")], schema) \
        .withColumn("snapshot_time", F.to_timestamp("snapshot_time"))
    wh.merge_fact(new)
    got = sorted((r.snapshot_id, r.odds) for r in wh.read_fact().collect())
    assert got == [("k1", 9.0), ("k2", 3.0)]


@pytest.mark.parametrize("failing_write", [2, 3, 4])
def test_a_failed_merge_is_completed_by_the_next_load(spark, monkeypatch, failing_write):
    prepare(spark)
    folder = data_dir("odd")
    odds = tables.odds_snapshots(spark, folder)
    clean = _warehouse(spark, folder)
    build.load_fact_increment(clean, odds)

    broken = _warehouse(spark, folder)
    write, calls = DataFrameWriter.parquet, iter(range(100))

    def fail_once(self, path, *args, **kwargs):
        # Counts the merge's own writes: three staged tables, then new rows and kept rows.
        if next(calls) == failing_write:
            raise OSError("made-up failure")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(DataFrameWriter, "parquet", fail_once)
        build.load_fact_increment(broken, odds)
    build.load_fact_increment(broken, odds)
    assert as_counter(broken.read_fact().collect()) == as_counter(clean.read_fact().collect())


def test_a_refresh_that_failed_after_the_silver_load_is_completed_by_the_next(spark, monkeypatch):
    prepare(spark)
    folder = data_dir("odd")
    args = (tables.captures(spark, folder), tables.bronze_files(spark, folder), tables.processed_files(spark, folder))
    clean, broken = (tempfile.mkdtemp(prefix="run-") for _ in range(2))
    bronze_jobs.refresh(spark, clean, *args)

    def fail(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(build, "gold_build", fail)
        bronze_jobs.refresh(spark, broken, *args)
    bronze_jobs.refresh(spark, broken, *args)
    facts = [as_counter(Warehouse(spark, f"{root}/gold").read_fact().collect()) for root in (clean, broken)]
    assert facts[0] and facts[0] == facts[1]
