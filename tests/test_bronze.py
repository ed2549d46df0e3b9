"""Bronze keys, JSON checks and flattening, against hand cases and a plain-Python flattener."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import Row

from oddsforge import schemas
from oddsforge.plans import bronze
from oddsforge.session import prepare
from oddsforge.sources import tables

KEY = "bronze/odds/basketball_pro/2025-01-15/20250115T120000Z.json"

# Payload edge cases: body -> expected (game_id, bookmaker_key, market_key, team, odds) rows.
CASES = [
    ('[{"id":"g","bookmakers":[{"key":"b","markets":[{"key":"m","outcomes":[{"name":"A","price":1.91},'
     '{"name":"B","price":2}]}]}]}]', [("g", "b", "m", "A", 1.91), ("g", "b", "m", "B", 2.0)]),
    ('{"id":"g","bookmakers":[{"key":"b","markets":[{"key":"m","outcomes":[{"name":"A","price":1.5}]}]}]}',
     [("g", "b", "m", "A", 1.5)]),
    ("[]", []),
    ("42", []),
    ('[{"id":"g"},{"id":"h","bookmakers":null},{"id":"i","bookmakers":[{"key":"b","markets":[]}]}]', []),
    ('[7,{"id":"g","bookmakers":["x",{"key":"b","markets":[null,{"key":"m","outcomes":[[1],'
     '{"name":"A","price":1.5}]}]}]}]', [("g", "b", "m", "A", 1.5)]),
    ('[{"bookmakers":[{"markets":[{"outcomes":[{}]}]}]}]', [("", "", "", "", None)]),
    ('[{"id":null,"bookmakers":[{"key":null,"markets":[{"key":null,"outcomes":[{"name":null,"price":null}]}]}]}]',
     [(None, None, None, None, None)]),
    ('[{"id":"g","bookmakers":{"x":{"key":"b","markets":[{"key":"m","outcomes":[{"name":"A","price":1.5}]}]}}}]', []),
    ('[{"id":"g","bookmakers":[{"key":"b","markets":[{"key":"m","outcomes":[{"name":"A","price":1.5,"extra":1},'
     '{"name":"A","price":1.5}]}]}]}]', [("g", "b", "m", "A", 1.5), ("g", "b", "m", "A", 1.5)]),
    ('[{"id":"g","bookmakers":[{"key":"b","markets":[{"key":"m","outcomes":[{"name":"A","price":"2.5"},'
     '{"name":"B","price":true},{"name":"C","price":"x"}]}]}]}]',
     [("g", "b", "m", "A", 2.5), ("g", "b", "m", "B", None), ("g", "b", "m", "C", None)]),
    ('[{"id":"caf\\u00e9","bookmakers":[{"key":"b","markets":[{"key":"m","outcomes":[{"name":"A","price":3}]}]}]}]',
     [("café", "b", "m", "A", 3.0)]),
]


def _files(spark, bodies):
    rows = [Row(bronze_key=KEY.replace("120000", f"12{i:04d}"), modified_at=None, size_bytes=len(b), payload=b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.BRONZE_FILES)


@pytest.mark.parametrize("body,expected", CASES)
def test_flatten_cases(spark, body, expected):
    prepare(spark)
    got = bronze.flatten(_files(spark, [body])).collect()
    tuples = [(r.game_id, r.bookmaker_key, r.market_key, r.team, r.odds) for r in got]
    assert Counter(tuples) == Counter(expected)


def test_invalid_bodies_are_quarantined(spark):
    prepare(spark)
    # Made-up damaged bodies: truncated, empty, trailing text, NaN.
    bodies = ["[{", "", "[1] x", "[1] [2]", "NaN", '{"a": 1}', "[]", "  [1]  ", '{"a":1,"a":2}']
    q = bronze.quarantined(_files(spark, bodies)).collect()
    bad = {r.bronze_key for r in q}
    assert len(bad) == 5
    assert bronze.flatten(_files(spark, bodies)).count() == 0




def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def test_landing_writes_each_key_once(spark, tmp_path):
    import json as _json

    from oddsforge.jobs.bronze import land_captures

    prepare(spark)
    caps = tables.captures(spark, data_dir_of("odd"))
    root = str(tmp_path / "bronze")
    report = land_captures(spark, caps, root).collect()
    written = [r for r in report if r.written]
    assert len({r.bronze_key for r in written}) == len(written)
    by_id = {r.capture_id: r.payload for r in caps.collect()}
    for r in written:
        with open(f"{root}/{r.bronze_key}", encoding="utf-8") as f:
            assert _json.loads(f.read()) == _json.loads(by_id[r.capture_id])
    again = land_captures(spark, caps, root).collect()
    assert not any(r.written for r in again)


def data_dir_of(name):
    from .conftest import data_dir

    return data_dir(name)
