"""Repair of conversations: the cheapest edits that leave well-formed turns.

A well-formed conversation is empty, or has one system turn at most, at its start,
and then user and assistant turns in pairs.  Every way to edit a conversation is
a path through a lattice whose nodes are (turns dealt with, role said last) and
whose arcs are edits.  The cheapest one is found by an auction: every node has a
price, at most what the cheapest way from there to the end costs.  The path
grows along the arc with the least cost and price; where that is dearer than the
node's own price, the price rises and the path shrinks by one node.  In the end
the cheapest ways are those whose arcs are tight: each costs just what the price
falls by.  They are walked in alphabetical order of their edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a turn that breaks off costs if it stays.
TRUNCATED = 3

#: Role said last, and the roles that may follow: none yet, system, user, assistant.
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ROLE = {2: "user", 3: "assistant"}
COMPLETE = (0, 3)
SIDES = len(FOLLOWS)
#: Turns between the borders at which prices are settled, so that a long conversation costs no more a turn than a short one.
SPAN = 16

SENTENCE_END = ".!?"
BLANKS = "\t\n\v\f\r "


class Turn(NamedTuple):
    """What matters of a turn for its repair."""

    initial: str
    must_go: bool
    truncated: bool


class Arc(NamedTuple):
    edit: str
    #: How many nodes further the arc leads.
    ahead: int
    cost: int


@lru_cache(maxsize=1024)
def arcs(turn: Turn | None) -> tuple[tuple[Arc, ...], ...]:
    """Edits open at each role said last, in alphabetical order; only insertions after the last turn."""
    out = []
    for last, follows in FOLLOWS.items():
        said = next(side for role, side in follows.items() if role in "ua")
        found = [Arc(INSERT, said - last, COST[INSERT])]
        if turn:
            found.append(Arc(DELETE, SIDES, COST[DELETE]))
            if not turn.must_go:
                more = TRUNCATED * turn.truncated
                found.append(Arc(REROLE, SIDES + said - last, COST[REROLE] + more))
                if turn.initial in follows:
                    found.append(Arc(KEEP, SIDES + follows[turn.initial] - last, COST[KEEP] + more))
        out.append(tuple(sorted(found)))
    return tuple(out)


def auction(lattice: Sequence[tuple[Arc, ...]], price: list[int], start: int, settled: set[int]) -> None:
    """Raise prices until a path of tight arcs leads from ``start`` to a node whose price is settled."""
    path = [start]
    while (node := path[-1]) not in settled:
        least, ahead = min((arc.cost + price[node + arc.ahead], arc.ahead) for arc in lattice[node])
        if price[node] < least:
            price[node] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(node + ahead)


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of several, the first in alphabetical order."""
    lattice = [side for turn in (*turns, None) for side in arcs(turn)]
    price, end = [0] * len(lattice), len(turns) * SIDES
    complete = settled = {end + side for side in COMPLETE}
    for border in (len(turns), *range((len(turns) - 1) // SPAN * SPAN, -1, -SPAN)):
        first, past = border * SIDES, min(settled) if border < len(turns) else end
        if border < len(turns):
            price[first:past] = [min(price[past:past + SIDES])] * (past - first)
        for node in range(first, first + SIDES):
            auction(lattice, price, node, settled)
        settled = set(range(first, first + SIDES))

    path, edits, dead = [0], [], set()
    while path[-1] not in complete:
        node = path[-1]
        tight = next((arc for arc in lattice[node] if node + arc.ahead not in dead
                      and price[node] == arc.cost + price[node + arc.ahead]), None)
        if tight:
            path.append(node + tight.ahead)
            edits.append(tight.edit)
        else:
            # The price of a node off the cheapest ways may be too low, so that tight arcs lead nowhere.
            dead.add(path.pop())
            edits.pop()
    return price[0], "".join(edits)


def apply_edits(said: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """Role and text of every turn after the edits."""
    out, last, rest = [], 0, iter(said)
    for edit in edits:
        role, text = next(rest) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        last = FOLLOWS[last][role[:1]] if edit == KEEP else next(x for x in FOLLOWS[last].values() if x in ROLE)
        out.append((role if edit == KEEP else ROLE[last], text))
    return out


COLUMNS = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
           "cost": "long", "audit": "string", "repaired": "array<struct<role: string, text: string>>"}


class Conversation:
    """The turns of one conversation, as they come in order."""

    def __init__(self, key: object) -> None:
        self.key, self.numbers, self.said, self.turns = key, set(), [], []
        self.seen: set[tuple[str, str]] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, number: float | None, role: str, text: str) -> None:
        if number is not None:
            self.numbers.add(number)
        written = text.rstrip(BLANKS)
        fault = ("blank" if not written else "duplicate" if (role, text) in self.seen
                 else "truncated" if written[-1] not in SENTENCE_END else None)
        if fault:
            self.faults[fault] += 1
        self.seen.add((role, text))
        self.said.append((role, text))
        self.turns.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))

    def report(self) -> tuple:
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        illegal = sum(a.initial + b.initial not in ("su", "ua", "au")
                      for a, b in zip(self.turns, self.turns[1:], strict=False))
        cost, edits = cheapest_edits(self.turns)
        repaired = [{"role": role, "text": text} for role, text in apply_edits(self.said, edits)]
        return self.key, gaps, *self.faults.values(), illegal, cost, edits, repaired


def repair_conversations(chats: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it at the least cost, and the repaired turns.

    ``chats`` has ``conv_id, turn, role, text``.  ``gaps`` counts missing turn
    numbers.  A turn is ``blank``, else ``duplicate`` (role and text came before),
    else ``truncated`` (it ends without a full stop, question or exclamation mark).
    ``illegal`` counts neighbours whose roles may not follow each other.  ``audit``
    has the first letter of each edit: keep, rerole, delete or insert.  Blank and
    duplicate turns are always deleted.

    Turns are ordered by ``turn``, NULL first, then role and text.  NULL roles and
    texts read as empty; a row in which turn, role and text are all NULL only names
    its conversation, which is empty if there is no other.  Rows with a NULL
    ``conv_id`` are one conversation, repeated rows are duplicate turns, and an
    empty table gives an empty result; other columns are left out.  A conversation
    is in memory while it is repaired, and the time for it grows with its length.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, name = None, None
        for batch in batches:
            done = []
            for key, conv_id, turn, role, text, listed in zip(*(batch[c] for c in columns), strict=True):
                if current is None or key != name:
                    if current:
                        done.append(current.report())
                    current, name = Conversation(conv_id), key
                if not listed:
                    current.add(None if pd.isna(turn) else int(turn), role, text)
            yield pd.DataFrame(done, columns=["conv_id", *COLUMNS])
        if current:
            yield pd.DataFrame([current.report()], columns=["conv_id", *COLUMNS])

    columns = ["key", "conv_id", "turn", "role", "text", "listed"]
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = chats.select(F.to_json(F.struct("conv_id")).alias("key"), "conv_id", F.col("turn").cast("string").alias("turn"),
                         *text, F.expr("turn IS NULL AND role IS NULL AND text IS NULL").alias("listed"), F.col("turn").alias("place"))
    kind = dict(chats.dtypes)["conv_id"]
    schema = ", ".join([f"conv_id {kind}", *(f"{c} {t}" for c, t in COLUMNS.items())])
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "role", "text").select(*columns)
            .mapInPandas(run, schema))


def repair_digests(chats: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation, with a digest of its repaired turns."""
    said = F.array_join(F.transform("repaired", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)), "\n")
    return repair_conversations(chats).select("conv_id", *[c for c in COLUMNS if c != "repaired"],
                                              F.sha2(said.cast("binary"), 256).alias("repaired_sha256"))
