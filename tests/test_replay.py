"""Refining captures again replaces their rows, and only theirs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oddsforge import schemas
from oddsforge.jobs import bronze as jobs
from oddsforge.plans import bronze
from oddsforge.session import prepare
from oddsforge.sources import tables

from .compare import as_counter, diff
from .conftest import data_dir

KEY = "bronze/odds/basketball_pro/2025-01-06/20250106T000000Z.json"
OTHER = KEY.replace("000000Z", "010000Z")


def body(*prices):
    """A made-up capture of one game with one outcome per price."""
    outcomes = ",".join(f'{{"name":"T","price":{p}}}' for p in prices)
    return f'[{{"id":"g","sport_key":"basketball_pro","bookmakers":[{{"key":"b","markets":[{{"key":"h2h","outcomes":[{outcomes}]}}]}}]}}]'


def files(spark, **bodies):
    rows = [(KEY if name == "first" else OTHER, None, len(text), text) for name, text in bodies.items()]
    return spark.createDataFrame(rows, schemas.BRONZE_FILES)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_source_table_after_replay(spark, folder):
    prepare(spark)
    raw, odds = tables.bronze_files(spark, data_dir(folder)), tables.odds_snapshots(spark, data_dir(folder))
    valid = [r[0].split("/") for r in bronze.checked(raw).filter("valid").select("bronze_key").collect()]
    captures = {(k[2], k[-1].removesuffix(".json")) for k in valid}
    want = as_counter(r for r in odds.collect() if (r.sport_key, r.snapshot_time) not in captures)
    want += as_counter(bronze.flatten(raw).drop("bronze_key").collect())
    got = as_counter(jobs.replay_bronze(spark, data_dir(folder)).collect())
    assert got == want, diff(got, want)


def test_reprocess_reports_every_listed_file(spark):
    prepare(spark)
    raw, listed = (t(spark, data_dir("odd")) for t in (tables.bronze_files, tables.processed_files))
    counts = {r[0]: r[1] for r in bronze.flatten(raw).groupBy("bronze_key").agg(F.count("*")).collect()}
    valid = {r.bronze_key: r.valid for r in bronze.checked(raw).collect()}
    got = jobs.silver_reprocess(spark, data_dir("odd")).collect()
    assert sorted(r.silver_key for r in got) == sorted(r.silver_key for r in listed.collect())
    for row in got:
        key = row.silver_key.replace("silver/odds/", "bronze/odds/", 1).removesuffix(".parquet") + ".json"
        if key not in valid:
            assert tuple(row)[1:] == (None, "no_source", None)
        else:
            assert tuple(row)[1:] == (key, *(("written", counts.get(key, 0)) if valid[key] else ("quarantined", None)))
