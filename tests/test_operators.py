"""Generic operators against plain single-window statements, on small made-up timelines."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from oddsforge.operators.history import change_versions
from oddsforge.operators.ordered import day_bucket, last_before, previous_row
from oddsforge.operators.ranking import sequence_number
from oddsforge.plans.capture import with_keys

from .compare import as_counter, diff


def _timeline(spark, n=400, keys=("a", "b", None)):
    rnd = random.Random(5)
    base = dt.datetime(2025, 1, 1)
    rows, seen = [], set()
    while len(rows) < n:
        k = rnd.choice(keys)
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9, 7))
        if (k, t) in seen:
            continue
        seen.add((k, t))
        rows.append((k, t, rnd.choice(["x", "y", None, "x"]), rnd.random()))
    return spark.createDataFrame(rows, "k string, ts timestamp, v string, p double")


def test_previous_row_equals_lag(spark):
    df = _timeline(spark)
    got = previous_row(df, ["k"], "ts", ["v", "p"], "prev").select(
        "k", "ts", F.col("prev.ts").alias("pts"), F.col("prev.v").alias("pv"), F.col("prev.p").alias("pp"))
    w = Window.partitionBy("k").orderBy("ts")
    want = df.select("k", "ts", F.lag("ts").over(w).alias("pts"), F.lag("v").over(w).alias("pv"),
                     F.lag("p").over(w).alias("pp"))
    g, e = as_counter(got.collect()), as_counter(want.collect())
    assert g == e, diff(g, e)


def test_forward_fill_equals_last_ignore_nulls(spark):
    df = _timeline(spark)
    got = last_before(df, ["k"], [F.col("ts")], day_bucket("ts"), F.col("v"), "fill", inclusive=True)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("fill", F.last("v", ignorenulls=True).over(w))
    g, e = as_counter(got.select("k", "ts", "fill").collect()), as_counter(want.select("k", "ts", "fill").collect())
    assert g == e, diff(g, e)


def test_next_value_with_hour_buckets(spark):
    df = _timeline(spark)
    got = last_before(df, ["k"], [F.col("ts")], day_bucket("ts", 3600), F.struct("ts"), "nxt", reverse=True)
    w = Window.partitionBy("k").orderBy("ts")
    want = df.withColumn("nxt", F.lead(F.struct("ts")).over(w))
    g, e = as_counter(got.select("k", "ts", "nxt").collect()), as_counter(want.select("k", "ts", "nxt").collect())
    assert g == e, diff(g, e)


def test_change_versions_tile_the_timeline(spark):
    df = _timeline(spark).filter("v is not null")
    versions = change_versions(df, ["k"], "ts", "v").collect()
    by_key = {}
    for r in versions:
        by_key.setdefault(r.k, []).append(r)
    for k, vs in by_key.items():
        vs.sort(key=lambda r: r.valid_from)
        assert sum(r.is_current for r in vs) == 1
        for a, b in zip(vs, vs[1:]):
            assert a.valid_to == b.valid_from and a.v != b.v
        assert vs[-1].valid_to is None


def test_sequence_number_is_global_rank_with_wide_rows_in_many_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    wide = F.repeat(F.md5(F.col("id").cast("string")), 10)
    spark.range(0, 60_000, 1, 7).select(F.sha1(F.col("id").cast("string")).alias("key"), wide.alias("body")).write.parquet(path)
    rows = sequence_number(spark.read.parquet(path), ["key"]).select("key", "seq").collect()
    assert [r.seq for r in sorted(rows, key=lambda r: r.key)] == [*range(1, 60_001)]


def test_every_capture_is_planned_once(spark, tmp_path):
    path = str(tmp_path / "captures")
    at = F.timestamp_seconds(F.lit(1_740_000_000) + (F.col("id") / 2).cast("int"))
    (spark.range(0, 40_000, 1, 6).select(F.col("id").alias("capture_id"), F.lit("sport").alias("sport"), at.alias("captured_at"),
                                         F.repeat(F.lit("[]  "), 100).alias("payload")).write.parquet(path))
    planned = with_keys(spark.read.parquet(path)).select("capture_id", "rank", "n").collect()
    assert sorted((r.capture_id, r.rank, r.n) for r in planned) == [(i, i % 2 + 1, 2) for i in range(40_000)]

