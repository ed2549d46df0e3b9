"""Streams equal their batch jobs after all input is consumed, across restarts and arrival orders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oddsforge.jobs import analysis, gold
from oddsforge.session import prepare
from oddsforge.sources import tables
from oddsforge.sources.warehouse import Warehouse
from oddsforge.streaming import jobs as streams
from oddsforge.streaming import sources

from .compare import as_counter, diff
from .conftest import data_dir

PARTS = 4


def _arrivals(spark, folder):
    """Write the source rows as PARTS Parquet files in a scrambled order, returned as writers."""
    odds = tables.odds_snapshots(spark, folder)
    # Scrambled arrival: part k holds rows whose hash falls in k, written in reverse part order.
    part = F.pmod(F.xxhash64(*odds.columns), F.lit(PARTS))
    return [odds.filter(part == k) for k in reversed(range(PARTS))]


def _run_in_waves(spark, folder, start, read):
    inbox = tempfile.mkdtemp(prefix="run-")
    root = tempfile.mkdtemp(prefix="run-")
    parts = _arrivals(spark, folder)
    for i, df in enumerate(parts):
        df.coalesce(1).write.parquet(f"{inbox}/part{i}")
        if i % 2 == 1 or i == len(parts) - 1:
            src = sources.parquet_folder(spark, f"{inbox}/*", max_files_per_trigger=1)
            start(src, root).awaitTermination()
    return read(root)


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_latest_prices_stream(spark, folder):
    prepare(spark)
    got = _run_in_waves(spark, folder,
                        lambda src, r: streams.start_latest_prices(src, f"{r}/t", f"{r}/c"),
                        lambda r: streams.read_latest_prices(spark, f"{r}/t"))
    lt = analysis.line_trend(spark, folder)
    mv = analysis.line_movement(spark, folder)
    want = (mv.join(lt.select("game_id", "bookmaker_key", "market_key", "team", "last_ts"),
                    [mv[c].eqNullSafe(lt[c]) for c in ("game_id", "bookmaker_key", "market_key", "team")] +
                    [mv["snapshot_ts"] == lt["last_ts"]], "left_semi")
            .select("game_id", "bookmaker_key", "market_key", "team", "snapshot_ts", "odds"))
    g, w = as_counter(got.collect()), as_counter(want.collect())
    assert g == w, diff(g, w)


def test_line_movement_stream(spark, folder):
    prepare(spark)
    got = _run_in_waves(spark, folder,
                        lambda src, r: streams.start_line_movement(src, f"{r}/t", f"{r}/c"),
                        lambda r: streams.read_line_movement(spark, f"{r}/t"))
    g, w = as_counter(got.collect()), as_counter(analysis.line_movement(spark, folder).collect())
    assert g == w, diff(g, w)


def test_hourly_counts_stream(spark, folder):
    prepare(spark)
    got = _run_in_waves(spark, folder,
                        lambda src, r: streams.start_hourly_line_counts(src, f"{r}/t", f"{r}/c"),
                        lambda r: streams.read_hourly_line_counts(spark, f"{r}/t"))
    odds = tables.odds_snapshots(spark, folder)
    from oddsforge.functions import times
    v = odds.withColumn("ts", times.capture_ts("snapshot_time")).filter("ts is not null")
    want = (v.groupBy(F.date_trunc("hour", "ts").alias("window_start"), "sport_key")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("game_id").alias("games"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "sport_key", "lines", "games"))
    g, w = as_counter(got.collect()), as_counter(want.collect())
    assert g == w, diff(g, w)


def test_fact_append_stream(spark, folder):
    prepare(spark)
    wh_root = tempfile.mkdtemp(prefix="run-")
    wh = Warehouse(spark, f"{wh_root}/gold")
    wh.replace_fact(tables.fct_odds_snapshots(spark, folder))
    got = _run_in_waves(spark, folder,
                        lambda src, r: streams.start_fact_append(spark, src, wh, f"{r}/c"),
                        lambda r: wh.read_fact())
    want = gold.fct_odds_snapshots_incremental(spark, folder)
    g, w = as_counter(got.collect()), as_counter(want.collect())
    assert g == w, diff(g, w)
