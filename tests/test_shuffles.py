"""How often analyses of line series shuffle their rows, on made-up lines."""

from __future__ import annotations

from datetime import datetime

import pytest

from oddsforge import schemas
from oddsforge.plans import betting, gold, market
from oddsforge.session import prepare
from oddsforge.streaming import jobs, sources


def lines(spark):
    """One line per capture of a series that misses the second day's first capture."""
    prepare(spark)
    row = {"game_id": "g", "sport_key": "s", "commence_time": "2025-01-09T00:00:00Z", "bookmaker_key": "b", "market_key": "h2h"}
    rows = [{**row, "team": team, "odds": odds, "snapshot_time": at} for team, odds, at in (
        ("x", 2.0, "20250101T100000Z"), ("x", 2.5, "20250102T120000Z"), ("y", 3.0, "20250101T100000Z"),
        ("y", 3.0, "20250102T100000Z"), ("y", 3.5, "20250102T120000Z"))]
    return spark.createDataFrame([[r.get(c) for c in schemas.SILVER_COLUMNS] for r in rows], schemas.TABLES["odds_snapshots"])


@pytest.mark.parametrize(("job", "most"), [
    (market.steam_moves, 2),
    (betting.bookmaker_latency, 4),
    (betting.market_suspensions, 1),
    (market.closing_line_value, 3),
])
def test_rows_are_shuffled_no_more_than_needed(spark, job, most):
    plan = job(lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= most


def test_value_bets_never_broadcasts_quotes(spark):
    plan = betting.value_bets(lines(spark))._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the quotes; the others are of start times.
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") <= 3


def test_late_lines_are_shuffled_without_keys_or_sorting(spark):
    fact = spark.createDataFrame([("k", datetime(2025, 1, 2))], "snapshot_id string, snapshot_time timestamp")
    plan = gold.late_rows_dropped(lines(spark), fact)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "AS snapshot_id" not in plan.split("Exchange", 1)[1]


def test_movement_stream_keeps_only_what_movement_needs(spark, tmp_path):
    lines(spark).write.parquet(f"{tmp_path}/in")
    rows = sources.parquet_folder(spark, f"{tmp_path}/in")
    jobs.start_line_movement(rows, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    stored = spark.read.parquet(f"{tmp_path}/table/lines")
    assert stored.count() == 5 and "home_team" not in stored.columns and stored.filter("__ties IS NOT NULL").isEmpty()
    moves = jobs.read_line_movement(spark, f"{tmp_path}/table").filter("change IS NOT NULL")
    assert sorted((r.team, r.change) for r in moves.collect()) == [("x", 0.5), ("y", 0.0), ("y", 0.5)]
