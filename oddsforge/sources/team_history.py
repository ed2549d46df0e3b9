"""A stored type 2 history of team names that takes new and late captures.

Layout under the root:

* ``shown/load=N/`` -- which name each game showed in which slot and capture, as load N was the first to bring it;
* ``history/upto=N/members`` and ``.../versions`` -- the teams and their versions after load N.

A load only works out teams anew that its games can have changed, and copies the
others' few rows.  A history counts once its versions are written in full.  If a
load fails before that, the next one merges what both brought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge.plans import teams
from oddsforge.sources.bronze import path_exists

SHOWN = "sport string, game_id string, slot string, spelling string, name string, snapshot_ts timestamp"
MEMBERS = "sport string, name string, team string"
VERSIONS = ("sport string, team string, name string, valid_from timestamp, valid_to timestamp, is_current boolean, "
            "team_id string")
GAME, NAME, TEAM = ["sport", "game_id"], ["sport", "name"], ["sport", "team"]


class TeamHistoryStore:
    """Load lines in any order; the history equals one built from all of them at once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _last(self, pattern: str) -> int:
        """The highest number that stands for ``*`` in files of this pattern, 0 if there is none."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        before, after = pattern.split("*")
        paths = [x.getPath().toString().removesuffix(after) for x in found]
        return max((int(x.rsplit("=", 1)[1]) for x in paths), default=0)

    def _read(self, path: str, columns: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{path}"):
            return self.spark.createDataFrame([], columns)
        return self.spark.read.parquet(f"{self.root}/{path}")

    def _shown(self) -> DataFrame:
        return self._read("shown", f"{SHOWN}, load int")

    def load(self, odds: DataFrame) -> None:
        """Merge lines into the history; lines that were loaded before change nothing."""
        merged, load = self._last("history/upto=*/versions/_SUCCESS"), self._last("shown/load=*/_SUCCESS") + 1
        known = self._shown().drop("load")
        fresh = teams.names_shown(odds).select(*known.columns)
        # Set difference, as it takes NULLs for equal.
        fresh.subtract(known).write.mode("overwrite").parquet(f"{self.root}/shown/load={load}")
        self._merge(merged, load)

    def _merge(self, merged: int, load: int) -> None:
        """Work out the teams that loads after ``merged`` can have changed."""
        shown = self._shown()
        members = self._read(f"history/upto={merged}/members", MEMBERS)
        versions = self._read(f"history/upto={merged}/versions", VERSIONS)
        fresh = shown.filter(F.col("load") > merged)
        # A new row can link or part any names of its game, and with them all names of their teams.
        touched = shown.join(fresh.select(*GAME).distinct(), GAME, "left_semi").select(*NAME).union(fresh.select(*NAME)).distinct()
        changed = members.join(touched, NAME, "left_semi").select(*TEAM).distinct()
        names = members.join(changed, TEAM, "left_semi").select(*NAME).union(touched).distinct().checkpoint()
        # Whether a game links names depends on all it showed, also on names of other teams.
        games = shown.join(names, NAME, "left_semi").select(*GAME).distinct()
        near = shown.join(names, NAME, "left_semi").union(shown.join(games, GAME, "left_semi")).drop("load").distinct()
        found = teams.find_teams(near)
        again = found.members.join(names, NAME, "left_semi")
        target = f"{self.root}/history/upto={load}"
        members.join(names, NAME, "left_anti").unionByName(again).write.mode("overwrite").parquet(f"{target}/members")
        (versions.join(changed, TEAM, "left_anti")
         .unionByName(found.versions.join(again.select(*TEAM).distinct(), TEAM, "left_semi"))
         .write.mode("overwrite").parquet(f"{target}/versions"))

    def history(self) -> DataFrame:
        """One row per team and version, as :func:`oddsforge.plans.teams.team_history` gives."""
        last = self._last("history/upto=*/versions/_SUCCESS")
        return teams.history_columns(self._read(f"history/upto={last}/versions", VERSIONS))
