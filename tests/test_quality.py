"""Quality jobs that plain SQL cannot state, against plain-Python statements."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from oddsforge.jobs import analysis
from oddsforge.session import prepare
from oddsforge.sources import tables

from .conftest import data_dir


def _norm(s):
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


def test_team_name_variants_match_python(spark):
    prepare(spark)
    folder = data_dir("odd")
    rows = tables.odds_snapshots(spark, folder).select("sport_key", "home_team", "away_team", "team").collect()
    spellings = defaultdict(set)
    for r in rows:
        for n in (r.home_team, r.away_team, r.team):
            if n:
                spellings[(r.sport_key, _norm(n))].add(n)
    groups = {k: v for k, v in spellings.items() if len(v) >= 2}
    counts = defaultdict(int)
    for r in rows:
        seen = {(r.sport_key, _norm(n)) for n in (r.home_team, r.away_team, r.team) if n}
        for k in seen:
            if k in groups:
                counts[k] += 1
    want = {(k[0], k[1]): (sorted(v), counts[k]) for k, v in groups.items()}
    got = {(r.sport_key, r.norm): (list(r.variants), r.rows)
           for r in analysis.team_name_variants(spark, folder).collect()}
    assert got == want
    assert got


def test_approximate_statistics_within_bounds(spark):
    prepare(spark)
    folder = data_dir("sf0.01")
    odds = tables.odds_snapshots(spark, folder)
    from pyspark.sql import functions as F

    from oddsforge.functions import times
    exact = {r.d: r.g for r in odds.withColumn("ts", times.capture_ts("snapshot_time")).filter("ts is not null")
             .groupBy(F.to_date("ts").alias("d")).agg(F.count_distinct("game_id").alias("g")).collect()}
    for r in analysis.approx_distinct_games_per_day(spark, folder).collect():
        assert abs(r.games_estimate - exact[r.date_day]) <= max(0.05 * exact[r.date_day], 5)
    prices = defaultdict(list)
    for r in odds.select("bookmaker_key", "odds").collect():
        if r.bookmaker_key is not None and r.odds is not None and r.odds == r.odds and 1.0 < r.odds < float("inf"):
            prices[r.bookmaker_key].append(r.odds)
    import math
    for r in analysis.approx_price_quantiles(spark, folder).collect():
        vals = sorted(prices[r.bookmaker_key])
        n = len(vals)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        qs = [r.q05, r.q25, r.q50, r.q75, r.q95]
        assert qs == sorted(qs)
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), qs):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
