"""Team identity and name versions, against made-up renames and a plain statement of the rules."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.functions import times
from oddsforge.plans import teams
from oddsforge.plans.quality import normalize_name
from oddsforge.session import prepare
from oddsforge.sources import tables

from .compare import as_counter, diff
from .conftest import data_dir


def made_up_lines(spark, games):
    """Lines of made-up games: (game_id, home, away, day of March)."""
    rows = [{"game_id": g, "sport_key": "s", "home_team": h, "away_team": a, "snapshot_time": f"202503{d:02d}T000000Z"}
            for g, h, a, d in games]
    return spark.createDataFrame(rows, schemas.ODDS_SNAPSHOTS)


def test_a_rename_gives_two_versions_of_one_team(spark):
    prepare(spark)
    odds = made_up_lines(spark, [
        ("g1", "Old Town", "Rivals", 1), ("g1", "New Town", "RIVALS ", 5),       # renamed; the other only respelled
        ("", "Old Town", "Strangers", 1), ("", "Loners", "Strangers", 2),        # no game id: no evidence
        ("g2", "Hawks", "Doves", 1), ("g2", "Doves", "Hawks", 2)])               # swapped slots: opponents, not one team
    found = defaultdict(list)
    for row in sorted(teams.team_history(odds).collect(), key=lambda r: r.valid_from):
        found[row.team_id].append((row.team_name, row.valid_from.day, row.is_current))
    name = normalize_name
    assert found == {name("Old Town"): [(name("Old Town"), 1, False), (name("New Town"), 5, True)],
                     **{name(x): [(name(x), day, True)] for x, day in
                        [("Rivals", 1), ("Strangers", 1), ("Loners", 2), ("Hawks", 1), ("Doves", 1)]}}


def expected_lines(rows):
    """Lines with their teams' versions, worked out name by name."""
    def name(text):
        return normalize_name(text) or None if text else None

    slots, at, team = defaultdict(lambda: defaultdict(set)), defaultdict(set), {}
    for r in rows:
        for slot in ("home_team", "away_team"):
            if r.snapshot_ts and name(r[slot]):
                key = (r.sport_key, name(r[slot]))
                team[key] = key
                at[key].add(r.snapshot_ts)
                if r.game_id:
                    slots[r.sport_key, r.game_id][slot].add(key)
    for shown in slots.values():
        if not shown["home_team"] & shown["away_team"]:
            for names in shown.values():
                merged = {team[n] for n in names}
                for n in [n for n in team if team[n] in merged]:
                    team[n] = min(merged, key=lambda k: k[1])
    values = defaultdict(dict)
    for key, stamps in at.items():
        for ts in stamps:
            values[team[key]][ts] = min(key[1], values[team[key]].get(ts, key[1]))
    version = {}
    for key, by_time in values.items():
        first = current = None
        for ts in sorted(by_time):
            first = first or by_time[ts]
            if current is None or current[1] != by_time[ts]:
                current = (first, by_time[ts], ts)
            version[key, ts] = current
    for r in rows:
        found = [version[team[r.sport_key, name(r[s])], r.snapshot_ts] if r.snapshot_ts and name(r[s]) else (None,) * 3
                 for s in ("home_team", "away_team")]
        yield (*r, *found[0], *found[1])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_lines_carry_the_versions_of_their_teams(spark, folder):
    prepare(spark)
    odds = tables.odds_snapshots(spark, data_dir(folder))
    rows = odds.select(*schemas.SILVER_COLUMNS, times.capture_ts(F.col("snapshot_time")).alias("snapshot_ts")).collect()
    want = as_counter(expected_lines(rows))
    got = as_counter(teams.lines_with_team_as_of(odds).collect())
    assert got == want, diff(got, want)
