"""Periodic runs against a check of every period at every word."""

from __future__ import annotations

import random

import numpy as np
import pytest

from oddsforge.llm.periodic import Run, collapse_runs, find_runs


def every_run(words, min_words, min_repeats):
    """All maximal stretches of every period, those of a smaller period's stretch left out."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(min_words, min_repeats * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((Run(a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r.start, r.period))


def repetitive(rng, size):
    """Made-up words: few different ones, with stretches said again and again, at times with a slip."""
    words = []
    while len(words) < size:
        part = [rng.choice([b"a", b"b", b"c"][:rng.randint(1, 3)]) for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 30, 70]))]
        words += (part * 6)[:rng.randint(1, 6 * len(part))]
        if rng.random() < 0.3:
            words[-1] = b"x"
    return words[:size]


@pytest.mark.parametrize("seed", range(25))
def test_runs_equal_every_period(seed):
    rng = random.Random(seed)
    words = repetitive(rng, rng.choice([5, 24, 60, 300, 900]))
    for min_words, min_repeats in ((24, 3), (1, 2), (10, 2)):
        want = every_run(words, min_words, min_repeats)
        assert find_runs(words, min_words, min_repeats) == want
        assert find_runs(words, min_words, min_repeats, step=rng.choice([1, 7, 64])) == want


def test_one_word_and_long_periods():
    assert find_runs([b"spam"] * 200_000) == [Run(0, 200_000, 1)]
    rng = np.random.default_rng(1)
    part = [b"%d" % x for x in rng.integers(0, 1000, 30_000)]
    assert find_runs([b"start", *part * 3, b"end"]) == [Run(1, 90_000, 30_000)]


def test_odd_rows(spark):
    schema = "doc_id long, text string, runs string, collapsed string, __row long"
    said = " ".join(["over and"] * 12)
    rows = [(1, said, "x", "y", 0), (1, said, "x", "y", 0), (2, None, None, None, 0), (3, "", "", "", 0), (4, " \n", "", "", 0),
            (None, "one\ttwo  one two", "", "", 0), (5, "é ü " * 30, "", "", 0)]
    got = {(r.doc_id, r.text): r for r in collapse_runs(spark.createDataFrame(rows, schema)).collect()}
    assert [tuple(r) for r in got[1, said].runs] == [(0, 24, 2)] and got[1, said].collapsed == "over and"
    assert got[2, None].runs == [] and got[2, None].collapsed == got[3, ""].collapsed == got[4, " \n"].collapsed == ""
    assert got[None, "one\ttwo  one two"].collapsed == "one two one two"
    assert got[5, "é ü " * 30].collapsed == "é ü"
    assert collapse_runs(spark.createDataFrame([], schema)).count() == 0
