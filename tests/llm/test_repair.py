"""Conversation repair against trying every edit at every turn."""

from __future__ import annotations

import random
import re
from functools import cache

import pytest

from oddsforge.llm.repair import Turn, apply_edits, cheapest_edits, repair_conversations


def best_by_trying(turns):
    """Least (cost, edits) over all ways that end well-formed, by recursion on turns left and roles said."""
    @cache
    def rest(i, said, inserted):
        found = [(0, "")] if i == len(turns) and re.fullmatch("(s?(ua)+)?", said) else []
        options = [("I", i, r, 3) for r in "ua" if inserted < 3]
        if i < len(turns):
            turn = turns[i]
            options.append(("D", i + 1, "", 4))
            if not turn.must_go:
                options += [("K", i + 1, turn.initial or "?", 3 * turn.truncated)]
                options += [("R", i + 1, r, 3 + 3 * turn.truncated) for r in "ua"]
        for edit, j, role, cost in options:
            # The grammar remembers only how the text so far ends.
            now = said + role
            if re.fullmatch("s?(ua)*u?", now):
                short = now if len(now) < 4 else now[-2:] if now[-1] == "a" else "uau"
                tail = rest(j, short, inserted + 1 if edit == "I" else 0)
                if tail:
                    found.append((cost + tail[0], edit + tail[1]))
        return min(found, default=None)

    return rest(0, "", 0)


@pytest.mark.parametrize("seed", range(40))
def test_edits_equal_trying_all(seed):
    rng = random.Random(seed)
    for _ in range(10):
        turns = [Turn(rng.choice("ssuuuaaat") if rng.random() < 0.95 else "", rng.random() < 0.15, rng.random() < 0.2)
                 for _ in range(rng.choice([0, 1, 2, 5, 9, 40]))]
        assert cheapest_edits(turns) == best_by_trying(tuple(turns))


def test_long_conversation():
    turns = [Turn("u", False, i % 5 == 0) for i in range(30_001)]
    cost, edits = cheapest_edits(turns)
    roles = "".join(role[0] for role, _ in apply_edits([("user", "")] * len(turns), edits))
    assert re.fullmatch("(ua)+", roles) and cost >= 3 * 15_000


def test_odd_rows(spark):
    rows = [(1, 0, "user", "Hello.", 0), (1, 1, "assistant", "Hi!", 0), (1, 1, "assistant", "Hi!", 0), (1, 4, "user", " \n", 0),
            (2, None, None, None, 0), (3, 0, "system", "Be kind", 0), (3, 1, "user", "Why?", 0),
            (None, 0, "user", "No id.", 0), (None, 1, "assistant", "No.", 0), (4, None, "user", None, 0), (5, 2, "tool", "x.", 0)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    got = {r.conv_id: r for r in repair_conversations(chats).collect()}
    assert got[1][1:8] == (2, 1, 1, 0, 1, 8, "KKDD")
    assert [tuple(t) for t in got[1].repaired] == [("user", "Hello."), ("assistant", "Hi!")]
    assert got[2][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert got[3].truncated == 1 and got[3].audit == "KKI" and got[3].cost == 6 and got[3].repaired[-1] == ("assistant", "")
    assert got[None].cost == 0 and got[4][1:8] == (0, 1, 0, 0, 0, 4, "D") and got[5].audit == "D"
    assert len(got) == 6 and repair_conversations(chats.limit(0)).count() == 0
