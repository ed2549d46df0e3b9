"""Streams read whole tables and every file; bodies and prices are taken only if they are what they should be."""

from __future__ import annotations

import os
from oddsforge.plans import gold
from oddsforge.streaming import sources


def streamed(spark, stream, tmp_path, name):
    """Everything a stream delivers in one run with one checkpoint."""
    out = str(tmp_path / name)
    (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{tmp_path}/marks")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out)


def test_table_of_part_files_is_streamed_whole(spark, odd, tmp_path):
    table = spark.read.parquet(f"{odd}/odds_snapshots.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/odds_snapshots.parquet")
    got = streamed(spark, sources.table_files(spark, str(tmp_path)), tmp_path, "got")
    assert got.count() == table.count()


def test_old_and_damaged_files_are_streamed(spark, tmp_path):
    root = tmp_path / "files"
    root.mkdir()
    (root / "a.json").write_bytes(b"[]")
    first = streamed(spark, sources.bronze_files(spark, str(root)), tmp_path, "got")
    assert first.count() == 1
    # Made up for the test: a copy dated 1970, cut off inside a character.
    (root / "b.json").write_bytes('["é'.encode()[:-1])
    os.utime(root / "b.json", (5, 5))
    rows = streamed(spark, sources.bronze_files(spark, str(root)), tmp_path, "got").collect()
    assert sorted((r.bronze_key, r.payload) for r in rows) == [("a.json", "[]"), ("b.json", None)]


def test_team_dimension(spark):
    lines = spark.createDataFrame([("s", "A", "B", "2"), ("s", "B", "A", "1"), ("t", "A", None, "3"), ("t", "", "a", "4")],
                                  "sport_key string, home_team string, away_team string, snapshot_time string")
    rows = gold.dim_teams(lines).collect()
    assert {(r.sport_key, r.team_name): r.valid_from for r in rows} == {
        ("s", "A"): "1", ("s", "B"): "1", ("t", "A"): "3", ("t", None): "3", ("t", ""): "4", ("t", "a"): "4"}
    assert len({r.team_key for r in rows}) == 5
