"""The registered stream jobs, on tables of one file and on tables of several part files."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from oddsforge.jobs import analysis, gold, streams
from oddsforge.sources import tables

from .compare import as_counter, diff
from .conftest import data_dir

SERIES = ["game_id", "bookmaker_key", "market_key", "team"]


@pytest.fixture(scope="module", params=["one file", "part files"])
def folder(request, spark):
    if request.param == "one file":
        return data_dir("odd")
    parts = tempfile.mkdtemp(prefix="run-")
    tables.odds_snapshots(spark, data_dir("odd")).repartition(3).write.parquet(f"{parts}/odds_snapshots.parquet")
    shutil.copy(os.path.join(data_dir("odd"), "fct_odds_snapshots.parquet"), parts)
    return parts


def same(got, want):
    g, w = as_counter(got.collect()), as_counter(want.collect())
    assert sum(g.values()) and g == w, diff(g, w)


def test_movement_and_latest_prices(spark, folder):
    moves = analysis.line_movement(spark, folder)
    same(streams.stream_line_movement(spark, folder), moves)
    last = moves.groupBy(*SERIES).agg(F.max(F.struct("snapshot_ts", "odds")).alias("last"))
    same(streams.stream_latest_prices(spark, folder), last.select(*SERIES, "last.*"))


def test_fact_append(spark, folder):
    same(streams.stream_fact_append(spark, folder), gold.fct_odds_snapshots_incremental(spark, folder))


def test_hourly_counts(spark, folder):
    counts = streams.stream_hourly_line_counts(spark, folder).agg(F.sum("lines")).first()[0]
    assert counts == analysis.silver_conformed(spark, folder).filter("snapshot_ts IS NOT NULL").count()
