"""Teams behind the names that the feed shows, and the versions of each team's name.

The feed knows teams by text only.  Spellings that differ in case, blanks or
Unicode form are one name.  Two names are one team if a game showed both in the
same slot, home or away, at different times; links chain.  A game that shows one
name in both slots had its slots swapped or mixed up, so it links nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.functions import times
from oddsforge.operators.graph import connected_components
from oddsforge.operators.history import change_versions
from oddsforge.operators.ordered import day_bucket, last_before
from oddsforge.plans.quality import name_norm
from oddsforge.session import work_root

SLOTS = ("home", "away")


def sport_text() -> Column:
    """The sport as a text that is never NULL, so that lines without a sport form a group of their own."""
    return F.coalesce(F.concat(F.lit("="), "sport_key"), F.lit(""))


def names_shown(odds: DataFrame) -> DataFrame:
    """Distinct ``sport, game_id, slot, spelling, name, snapshot_ts`` of lines with a valid capture time."""
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"{s}_team").alias("spelling")) for s in SLOTS])
    shown = (odds.select(sport_text().alias("sport"), "game_id", times.capture_ts("snapshot_time").alias("snapshot_ts"),
                         F.inline(slots))
             .filter("snapshot_ts IS NOT NULL AND spelling != ''").distinct())
    names = shown.select("spelling").distinct().withColumn("name", name_norm("spelling"))
    return shown.join(names.filter("name != ''"), "spelling")


def linked_names(shown: DataFrame) -> DataFrame:
    """Every name with the team it belongs to: ``sport, name, team`` (the team's smallest name)."""
    game = ["sport", "game_id"]
    seen = shown.filter("game_id != ''").select(*game, "slot", "name").distinct()
    mixed = seen.groupBy(*game, "name").count().filter("count > 1").select(*game).distinct()
    first = seen.groupBy(*game, "slot").agg(F.min("name").alias("other"))
    links = seen.join(mixed, game, "left_anti").join(first, [*game, "slot"]).select("sport", "name", "other")
    alone = shown.select("sport", "name", F.col("name").alias("other"))
    teams = connected_components(links.unionByName(alone).distinct(), ["sport"], "name", "other")
    return teams.select("sport", F.col("node").alias("name"), F.col("component").alias("team"))


@dataclass
class Teams:
    """Names as shown, the team of each, the name of each team per capture, and the versions of that."""

    shown: DataFrame
    members: DataFrame
    per_capture: DataFrame
    versions: DataFrame


def find_teams(shown: DataFrame) -> Teams:
    """Teams behind names as :func:`names_shown` gives them; a team's name at a capture is the smallest it is shown under then."""
    work_root(shown.sparkSession)
    shown = shown.checkpoint()
    members = linked_names(shown)
    per_capture = (shown.join(members, ["sport", "name"]).groupBy("sport", "team", "snapshot_ts")
                   .agg(F.min("name").alias("name")).checkpoint())
    versions = change_versions(per_capture, ["sport", "team"], "snapshot_ts", "name")
    ids = per_capture.groupBy("sport", "team").agg(F.min_by("name", "snapshot_ts").alias("team_id"))
    return Teams(shown, members, per_capture, versions.join(ids, ["sport", "team"]).checkpoint())


def history_columns(versions: DataFrame) -> DataFrame:
    """Team versions as readers see them."""
    sport = F.when(F.col("sport") != "", F.expr("substring(sport, 2)"))
    return versions.select(sport.alias("sport_key"), "team_id", F.col("name").alias("team_name"),
                           "valid_from", "valid_to", "is_current")


def team_history(odds: DataFrame) -> DataFrame:
    """Type 2 history of every team's name; ``team_id`` is the first name the team was shown under."""
    return history_columns(find_teams(names_shown(odds)).versions)


def lines_with_team_as_of(odds: DataFrame) -> DataFrame:
    """Every source line with the versions of its home and away team valid at its capture time.

    Versions are looked up once per spelling and capture, so each line needs one
    equality join per slot.  A slot without a name, or a line without a valid
    capture time, gets NULLs.
    """
    teams = find_teams(names_shown(odds))
    starts = teams.versions.select("sport", "team", F.col("valid_from").alias("snapshot_ts"),
                                   F.struct("team_id", F.col("name").alias("name_as_of"), "valid_from").alias("started"))
    captures = teams.per_capture.join(starts, ["sport", "team", "snapshot_ts"], "left")
    current = last_before(captures, ["sport", "team"], [F.col("snapshot_ts")], day_bucket("snapshot_ts"),
                          F.col("started"), "version", inclusive=True)
    lookup = (teams.shown.select("sport", "spelling", "name", "snapshot_ts").distinct()
              .join(teams.members, ["sport", "name"])
              .join(current.select("sport", "team", "snapshot_ts", "version"), ["sport", "team", "snapshot_ts"])
              .select("sport", "spelling", "snapshot_ts", "version").checkpoint())
    rows = odds.select(*schemas.SILVER_COLUMNS, times.capture_ts("snapshot_time").alias("snapshot_ts"),
                       sport_text().alias("sport"))
    for slot in SLOTS:
        found = lookup.withColumnsRenamed({"spelling": f"{slot}_team", "version": slot})
        rows = rows.join(found, ["sport", f"{slot}_team", "snapshot_ts"], "left")
    as_of = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in SLOTS for c in ("team_id", "name_as_of", "valid_from")]
    return rows.select(*schemas.SILVER_COLUMNS, "snapshot_ts", *as_of)
