"""Model jobs against brute-force statements of the same quantities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oddsforge.jobs import analysis
from oddsforge.operators.graph import connected_components, star_round
from oddsforge.session import prepare
from oddsforge.sources import tables

from .conftest import data_dir


def test_components_match_union_find(spark):
    prepare(spark)
    folder = data_dir("sf0.01")
    got = {(r.sport_key, r.team_name): (r.component, r.component_size)
           for r in analysis.team_matchup_components(spark, folder).collect()}
    odds = tables.odds_snapshots(spark, folder).select("sport_key", "home_team", "away_team").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in odds:
        if r.sport_key is None or not r.home_team or not r.away_team:
            continue
        a, b = find((r.sport_key, r.home_team)), find((r.sport_key, r.away_team))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    want = {}
    for members in groups.values():
        root = min(m[1] for m in members)
        for m in members:
            want[m] = (root, len(members))
    assert got == want


def test_components_of_a_long_chain_take_few_rounds(spark):
    size = 10_000
    links = spark.range(1, size).select(F.col("id").alias("high"), (F.col("id") - 1).alias("low"))
    links, rounds = star_round(links, []).checkpoint(), 1
    while not links.filter("moved").isEmpty():
        links, rounds = star_round(links, []).checkpoint(), rounds + 1
    assert rounds < 30
    assert links.count() == size - 1 and links.filter("low != 0").isEmpty()


def test_components_per_group(spark):
    # A shuffled path, a star, a node linked with itself, and the same names in another group.
    path = [3, 9, 1, 7, 5, 8, 2]
    edges = [("s", a, b) for a, b in zip(path, path[1:])] + [("t", 9, n) for n in (1, 2, 4)] + [("t", 3, 3), ("t", 4, 9)]
    out = connected_components(spark.createDataFrame(edges, "g string, a int, b int"), ["g"], "a", "b").collect()
    want = {("s", n): 1 for n in path} | {("t", n): 1 for n in (1, 2, 4, 9)} | {("t", 3): 3}
    assert {(r.g, r.node): r.component for r in out} == want and len(out) == len(want)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int"), [], "a", "b").isEmpty()


def test_forecast_beats_opening_price_on_held_out_games(spark):
    prepare(spark)
    pred = analysis.closing_price_forecast(spark, data_dir("sf0.1")).filter(F.col("split") == "test").toPandas()
    assert len(pred) > 100
    model_err = np.mean(np.abs(1 / pred.predicted_closing_odds - 1 / pred.closing_odds))
    naive_err = np.mean(np.abs(1 / pred.opening_odds - 1 / pred.closing_odds))
    assert model_err <= naive_err


def test_anomaly_scores_cover_every_quote(spark):
    prepare(spark)
    folder = data_dir("odd")
    scores = analysis.price_anomaly_scores(spark, folder)
    quotes = analysis.best_price_by_outcome(spark, folder).agg(F.sum("bookmakers")).first()[0]
    assert scores.count() == quotes
