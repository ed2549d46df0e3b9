"""The stored team history equals one full build, whatever order lines arrive in."""

from __future__ import annotations

import tempfile

from oddsforge import schemas
from oddsforge.plans import teams
from oddsforge.session import prepare
from oddsforge.sources.team_history import TeamHistoryStore

from .compare import as_counter, diff


def line(game, day, home, away, sport="s"):
    """A made-up line that shows only what matters for teams."""
    values = {"game_id": game, "sport_key": sport, "home_team": home, "away_team": away, "snapshot_time": f"202501{day:02}T000000Z"}
    return tuple(values.get(c) for c in schemas.SILVER_COLUMNS)


#: Loads that rename a team, fill the gap before, link two teams through a late row, and undo that link.
LOADS = [
    [line("g1", 5, "Reds", "Blues"), line("g2", 6, "Greens", "Blues"), line("g9", 6, "Reds", None, None)],
    [line("g1", 8, "Red Stars", "Blues"), line("g3", 9, "Red Stars", "Golds"), line(None, 7, "Blacks", "")],
    [line("g1", 3, "Reds FC", "Blues"), line("g3", 4, "Greens", "Golds")],
    [line("g3", 10, "Golds", "Red Stars")],
]


def test_any_order_equals_a_full_build(spark):
    prepare(spark)
    for order in ([0, 1, 2, 2, 3], [3, 2, 1, 0]):
        store, so_far = TeamHistoryStore(spark, tempfile.mkdtemp(prefix="run-")), []
        for i in order:
            so_far += LOADS[i]
            store.load(spark.createDataFrame(LOADS[i], schemas.SILVER))
            got = as_counter(store.history().collect())
            want = as_counter(teams.team_history(spark.createDataFrame(so_far, schemas.SILVER)).collect())
            assert got == want, diff(got, want)
