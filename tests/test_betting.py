"""Latency, value bets, reconciliation and quarantine reasons against plain statements of their rules."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from statistics import median

import pyarrow as pa
import pytest
from oddsforge.functions.json_paths import json_paths, paths
from oddsforge.functions.json_text import fault
from oddsforge.functions.parts import PART
from oddsforge.jobs import analysis
from oddsforge.jobs import bronze as jobs
from oddsforge.plans import betting, bronze, gold, lines, market
from oddsforge.session import prepare
from oddsforge.sources import tables
from .compare import as_counter, diff
from .conftest import data_dir


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, spark):
    prepare(spark)
    return data_dir(request.param)


@pytest.fixture(scope="module")
def outcomes(spark, folder):
    """Quotes as {outcome: {capture: {bookmaker: price}}}."""
    found = defaultdict(lambda: defaultdict(dict))
    for q in lines.quotes(tables.odds_snapshots(spark, folder)).collect():
        found[q.game_id, q.market_key, q.team][q.snapshot_ts][q.bookmaker_key] = q.odds
    return found


def same(got, want):
    got, want = as_counter(got.collect()), as_counter(want)
    assert got == want, diff(got, want)


def waves(captures):
    """For one outcome: {bookmaker: lag} of every wave, walking its captures in order."""
    last, found = {}, {1: [], -1: []}
    turned = {1: False, -1: False}
    for number, ts in enumerate(sorted(captures)):
        ways = {}
        for bookmaker, price in captures[ts].items():
            if price != last.get(bookmaker, price):
                ways[bookmaker] = 1 if price > last[bookmaker] else -1
            last[bookmaker] = price
        for way in (1, -1):
            turned[way] = turned[way] or -way in ways.values()
            movers = [b for b, w in ways.items() if w == way]
            if movers:
                if turned[way] or not found[way]:
                    found[way].append((number, {}))
                turned[way] = False
                first, lags = found[way][-1]
                for bookmaker in movers:
                    lags.setdefault(bookmaker, number - first)
    return [lags for way in found.values() for _, lags in way if len(lags) > 1]


def test_bookmaker_latency(spark, folder, outcomes):
    lags = defaultdict(list)
    for captures in outcomes.values():
        for wave in waves(captures):
            for bookmaker, lag in wave.items():
                lags[bookmaker].append(lag)
    assert lags
    same(analysis.bookmaker_latency(spark, folder), [(b, len(x), x.count(0), sum(x) / len(x), max(x)) for b, x in lags.items()])


def test_value_bets(spark, folder, outcomes):
    starts = {r.game_id: r.start for r in market.game_starts(tables.odds_snapshots(spark, folder)).collect()}
    offers = defaultdict(dict)
    for (game, kind, team), captures in outcomes.items():
        for ts, quotes in captures.items():
            for bookmaker, price in quotes.items():
                offers[game, kind, ts, bookmaker][team] = 1 / price
    want = []
    for (game, kind, team), captures in outcomes.items():
        fair = {}
        for ts, quotes in captures.items():
            sides = [offers[game, kind, ts, b] for b in quotes]
            probs = [x[team] / sum(x.values()) for x in sides if len(x) > 1]
            if starts.get(game) and ts < starts[game] and len(probs) >= 3:
                fair[ts] = median(probs)
        for ts, prob in fair.items():
            want += [(game, b, kind, team, ts, odds, prob, odds * prob - 1, odds * fair[max(fair)] - 1)
                     for b, odds in captures[ts].items() if len(offers[game, kind, ts, b]) > 1 and odds * prob - 1 > 0.000001]

    def rounded(rows):
        return Counter((*r[:6], *(round(x, 7) + 0.0 for x in r[6:])) for r in rows)

    got = rounded(analysis.value_bets(spark, folder).collect())
    assert want and got == rounded(want), diff(got, rounded(want))


def test_prices_are_the_quotes(spark, folder):
    odds = tables.odds_snapshots(spark, folder)
    columns = ["game_id", "bookmaker_key", "market_key", "team", "snapshot_ts", "odds"]
    same(lines.prices(odds).select(columns), lines.quotes(odds).select(columns).collect())


def test_bookmaker_portfolio(spark, folder, outcomes):
    points = [quotes for captures in outcomes.values() for quotes in captures.values()]

    def score(members):
        return sum(max((p for b, p in quotes.items() if b in members), default=0) / max(quotes.values())
                   for quotes in points) / len(points)

    left, chosen, want = {b for quotes in points for b in quotes}, set(), []
    while left:
        scores = {b: score(chosen | {b}) for b in left}
        best = min((b for b in left if scores[b] >= max(scores.values()) - 1e-9), key=str.encode)
        left.remove(best)
        chosen.add(best)
        want.append((len(chosen), best, scores[best]))
    got = analysis.bookmaker_portfolio(spark, folder).collect()
    assert want and [r[:2] for r in got] == [r[:2] for r in want]
    assert [r.score for r in got] == pytest.approx([r[2] for r in want], abs=1e-9)
    assert got[-1].score == pytest.approx(1)


def test_market_suspensions(spark):
    from oddsforge import schemas

    # Made-up quotes: captures are numbered 0 to 5; "c" quotes another market only, which makes 2 a capture too.
    shown = {("a", "h2h"): [0, 3, 5], ("b", "h2h"): [0, 1], ("c", "totals"): [2, 3, 4, 5], ("d", "h2h"): [5]}
    rows = [("g", "s", "S", "2025-01-11T00:00:00Z", "H", "A", bookmaker, bookmaker, market, "H", 2.0, f"20250110T1{n}0000Z")
            for (bookmaker, market), captures in shown.items() for n in captures]
    rows += [rows[0], (*rows[0][:10], float("nan"), "20250110T110000Z"), (*rows[0][:10], 1.0, "20250110T120000Z")]
    got = betting.market_suspensions(spark.createDataFrame(rows, schemas.ODDS_SNAPSHOTS)).collect()

    def hour(ts):
        return ts and ts.hour - 10
    assert {(r.bookmaker_key, hour(r.closed_ts), hour(r.last_open_ts), hour(r.reopened_ts), r.missed, r.closed_together)
            for r in got} == {("a", 1, 0, 3, 2, 1), ("a", 4, 3, 5, 1, 1), ("b", 2, 1, None, 4, 1)}


def test_paths_of_odd_documents():
    # Made-up documents: a repeated name, an escaped one, a very long number, deep nesting.
    assert paths('{"a": 1, "a": "x", "\\u00e9": [null, true]}') == {
        ("$", "object"): 1, ("$.a", "string"): 1, ("$.é", "array"): 1, ("$.é[]", "null"): 1, ("$.é[]", "boolean"): 1}
    assert paths("9" * 5000) == {("$", "number"): 1}
    assert len(paths("[" * 900 + "]" * 900)) == 900


def test_layer_reconciliation(spark, folder):
    odds, files = tables.odds_snapshots(spark, folder), tables.bronze_files(spark, folder)
    layers = [{(r.snapshot_id, r.snapshot_time and r.snapshot_time.date()) for r in rows.select("snapshot_id", "snapshot_time").collect()}
              for rows in (gold.fct_rows(bronze.flatten(files)), gold.fct_rows(odds), tables.fct_odds_snapshots(spark, folder))]
    raw, source, fact = layers
    want = []
    for day in {d for layer in layers for _, d in layer}:
        on_day = [{k for k, d in layer if d == day} for layer in layers]
        lacking = [(on_day[0], source), (on_day[1], fact), (on_day[2], source)]
        want.append((day, *map(len, on_day), *(len(here - {k for k, _ in there}) for here, there in lacking)))
    same(analysis.layer_reconciliation(spark, folder), want)


def test_quarantine_report(spark, folder):
    want = []
    for r in tables.load_run_files(spark, folder).collect():
        if r.bronze_key.startswith("bronze/odds/") and r.bronze_key.endswith(".json"):
            try:
                json.loads(r.payload)
            except ValueError:
                want.append((r.run_id, r.bronze_key, r.read_at, len(r.payload.encode()), fault(r.payload)))
    assert want
    same(jobs.quarantine_report(spark, folder), want)


def test_every_beginning_of_a_document_is_truncated():
    # A made-up document with every kind of value, escapes and white space.
    text = ' {"a\\u00e9\\"": [1, -2.5e+10, {"b": null, "c": [true, false]}, "x\\\\", {}, []],\n "": "é" } '
    end = len(text.rstrip())
    for i in range(len(text) + 1):
        assert fault(text[:i]) == ("empty" if i < 2 else "truncated" if i < end else None), text[:i]


@pytest.mark.parametrize("text", ["[1,]", "[1 2]", "{1:2}", '{"a" 1}', '{"a":}', "[}", "[1]]", "[] []", "01", "[.5]", "[1.e]", "tru e", "nul1",
                                  '["\\x"]', '["a\nb', "'a'", "[,", "{,", "NaN", "+1", "]", '{"a":1,}', "﻿[]", " []", '["\\u12g'])
def test_malformed(text):
    assert fault(text) == "malformed"


def test_json_bodies_are_read_in_small_parts():
    bodies = ['{"a": "' + "x" * (PART // 2) + '"}', None, "[1]"] * 4
    parts = [*json_paths.func(iter([pa.array(bodies)]))]
    assert len(parts) == 3
    found = [x and {(p["path"], p["json_type"]): p["occurrences"] for p in x} for x in pa.concat_arrays(parts).to_pylist()]
    assert found == [None if body is None else dict(paths(body)) for body in bodies]
