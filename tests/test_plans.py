"""Plan shape: pushdown to the scan, partial limits before shuffles, bucketed ordered scans."""

from __future__ import annotations

from oddsforge.jobs import analysis
from oddsforge.plans import gold, lines
from oddsforge.session import prepare
from oddsforge.sources import tables

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_each_group_before_the_shuffle(spark):
    prepare(spark)
    plan = _plan(lines.deduplicated(tables.odds_snapshots(spark, data_dir("odd"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fact_cut_off_reaches_the_scan(spark):
    prepare(spark)
    folder = data_dir("odd")
    mark = gold.mark_text(tables.fct_odds_snapshots(spark, folder))
    plan = _plan(gold.newer_than(tables.odds_snapshots(spark, folder), mark))
    assert f"GreaterThan(snapshot_time,{mark})" in plan


def test_as_of_bound_reaches_the_scan(spark):
    prepare(spark)
    plan = _plan(analysis.price_as_of(spark, data_dir("odd")))
    assert "LessThanOrEqual(snapshot_time,20250215T000000Z)" in plan


def test_ordered_scan_shuffles_on_key_and_day(spark):
    prepare(spark)
    plan = _plan(analysis.line_movement(spark, data_dir("odd")))
    # A series has few lines, so one shuffle by its key serves; a sport's captures are split by day.
    assert plan.count("hashpartitioning(game_id") == 1 and "__bucket" not in plan
    plan = _plan(analysis.capture_gaps(spark, data_dir("odd")))
    assert "hashpartitioning(sport_key" in plan and "__bucket" in plan


def test_scan_reads_only_needed_columns(spark):
    prepare(spark)
    plan = _plan(analysis.bookmaker_coverage(spark, data_dir("odd")))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "sport_title" not in scan and "home_team" not in scan
