"""The gold build and its assertions, against the reference statements of each model."""

from __future__ import annotations

from oddsforge.jobs import gold
from oddsforge.plans import reference_sql

from .compare import duck
from .conftest import data_dir

MODELS = {
    "stg_odds_snapshots": ("view", "stg_odds_snapshots"),
    "dim_teams": ("table", "dim_teams"),
    "dim_bookmakers": ("table", "dim_bookmakers"),
    "dim_date": ("table", "dim_date"),
    "fct_odds_snapshots": ("incremental", "fct_odds_snapshots_incremental"),
}

UNIQUE = {"stg_odds_snapshots": "stg_odds_snapshot_id", "dim_teams": "team_key", "dim_bookmakers": "bookmaker_key",
          "dim_date": "date_day", "fct_odds_snapshots": "snapshot_id"}
NOT_NULL = {"stg_odds_snapshots": ["stg_odds_snapshot_id", "game_id", "snapshot_time"],
            "dim_teams": ["team_key", "team_name", "sport_key"],
            "dim_bookmakers": ["bookmaker_key", "bookmaker_title", "is_active"],
            "dim_date": ["date_day", "day_of_week", "month", "quarter", "year"],
            "fct_odds_snapshots": ["snapshot_id", "game_id", "snapshot_time"]}


def _expected(folder):
    con = duck(folder)
    for model, (_, stmt) in MODELS.items():
        con.execute(f"CREATE TEMP TABLE m_{model} AS {reference_sql.statement(stmt)}")
    return con


def test_gold_build_counts(spark):
    folder = data_dir("odd")
    con = _expected(folder)
    got = {r.model: (r.kind, r.rows) for r in gold.gold_build(spark, folder).collect()}
    want = {m: (kind, con.execute(f"SELECT count(*) FROM m_{m}").fetchone()[0]) for m, (kind, _) in MODELS.items()}
    assert got == want


def test_gold_data_tests(spark):
    folder = data_dir("odd")
    con = _expected(folder)
    want = {}
    for m, c in UNIQUE.items():
        n = con.execute(f"SELECT count(*) FROM (SELECT {c} FROM m_{m} WHERE {c} IS NOT NULL "
                        f"GROUP BY {c} HAVING count(*) > 1)").fetchone()[0]
        want[(m, c, "unique")] = (n, n == 0)
    for m, cols in NOT_NULL.items():
        for c in cols:
            n = con.execute(f"SELECT count(*) FROM m_{m} WHERE {c} IS NULL").fetchone()[0]
            want[(m, c, "not_null")] = (n, n == 0)
    got = {(r.model, r.column_name, r.test): (r.failures, r.passed) for r in gold.gold_data_tests(spark, folder).collect()}
    assert got == want and len(got) == 22
