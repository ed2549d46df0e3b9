"""Chat formatting with any template, and a mask of what the assistant said.

A template is a function from a list of (role, text) turns to one string; it is
never looked into.  It is rendered for all turns so far, then with one turn more,
and the two outputs are compared: what was added is the new turn's span.  If the
output so far changed as well, other than by a closing string that moved to the
new end, the template rewrites history.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

FORMATTED = "turn long, stays long, piece string, text_start int, text_stop int, learned boolean, rewrites boolean"


def each_turn_alone(template: Template) -> Template:
    """Declare that a template's output is that of every turn alone, one after the other.

    Its conversations are then formatted with only the previous turn in memory.
    """
    template.each_turn_alone = True
    return template


def escape(text: str) -> str:
    """Keep control marks out of a text: a backslash goes into each ``<|``, and one more where some stood."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@each_turn_alone
def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: role and text of each turn between control marks."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_marked(piece: str) -> Turn:
    """Role and text of one turn written by :func:`marked_turns`."""
    role, text = piece.removeprefix("<|turn|>").removesuffix("<|end|>\n").split("<|text|>")
    return unescape(role), unescape(text)


class Piece(NamedTuple):
    """What one turn added to the output; the span of its text is counted inside the piece."""

    added: str
    start: int
    stop: int
    rewrites: bool
    #: Length of the output before the turn that stays in front of the piece.
    stays: int


def shared_length(a: str, b: str) -> int:
    """Characters that two texts have in common at the start; halves what is left at each step, so long texts are cheap."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def text_span(template: Template, before: list[Turn], turn: Turn, output: str) -> tuple[int, int] | None:
    """Where the turn's text lies in ``output``, found by rendering two other texts; None if it isn't shown."""
    probes = [template([*before, (turn[0], x)]) for x in "ab"]
    if probes[0] == probes[1]:
        return None
    head = shared_length(*probes)
    return head, max(head, len(output) - shared_length(*[x[::-1] for x in probes]))


def added_piece(template: Template, before: list[Turn], turn: Turn) -> Piece:
    """Render with and without the turn, and with two other texts in it, and compare."""
    old, new = template(before) if before else "", template([*before, turn])
    same = len(old) if new.startswith(old) else shared_length(old, new)
    rewrites = False
    if same < len(old):
        # What follows the last text may move to the new end; anything else is history that changed.
        last = text_span(template, before[:-1], before[-1], old)
        rewrites = not new[same:].endswith(old[same:]) or (last is not None and same < last[1])
    start, stop = text_span(template, before, turn, new) or (same, same)
    stays = min(same, start)
    return Piece(new[stays:], start - stays, stop - stays, rewrites, stays)


def format_turns(chats: DataFrame, template: Template = marked_turns, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per turn, in order: its piece of the formatted conversation and where its text lies in it.

    ``chats`` has ``conv_id, turn, role, text``.  The output up to a turn is the
    first ``stays`` characters of the output before it, then its piece; where no
    turn changes what stands before it, a conversation is its pieces one after
    the other.  ``learned`` marks the texts under the loss mask, each in the
    output up to its own turn, also if a later turn rewrites it.

    Turns are sorted by ``turn``, then role and text.  The template sees all turns
    so far, so a conversation is held in memory and its cost grows with the square
    of its length.  With a template declared by :func:`each_turn_alone`, it sees
    the previous turn and the new one only, and ``rewrites`` shows where the
    declaration doesn't hold.  The rows of a conversation stay together in one partition,
    in order.

    NULL roles and texts read as empty; repeated rows are turns of their own; a
    NULL ``turn`` comes first, and rows with a NULL ``conv_id`` are one
    conversation.  An empty table stays empty; other columns are left out.
    """
    alone = getattr(template, "each_turn_alone", False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, length, last = None, [], 0, 0
        for batch in batches:
            out = []
            for key, role, text in zip(batch["key"], batch["role"], batch["text"], strict=True):
                if key != current:
                    current, before, length, last = key, [], 0, 0
                piece = added_piece(template, before, (role, text))
                # A template that treats turns alone has put the previous one at the end of the output.
                stays = length - last + piece.stays if alone else piece.stays
                out.append((stays, *piece[:3], role in learned, piece.rewrites))
                length = stays + len(piece.added)
                if alone:
                    before, last = [(role, text)], len(piece.added)
                else:
                    before.append((role, text))
            made = pd.DataFrame(out, columns=["stays", "piece", "text_start", "text_stop", "learned", "rewrites"])
            yield pd.concat([batch[["conv_id", "turn"]].reset_index(drop=True), made], axis=1)

    turns = chats.select("conv_id", F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("key"),
                         F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    kind = dict(chats.dtypes)["conv_id"]
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(run, f"conv_id {kind}, {FORMATTED}"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation, read back from the output of :func:`format_turns` with the library's template.

    Digests cover roles and texts of all turns, and all text under the loss
    mask.  ``turns`` keeps its partitions and order, so rows are digested as
    they stream by.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, totals = None, None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if totals is None or (row.conv_id != key and not (pd.isna(row.conv_id) and pd.isna(key))):
                    if totals is not None:
                        done.append(totals.row(key))
                    key, totals = row.conv_id, Totals()
                totals.add(row)
            yield pd.DataFrame(done, columns=DIGEST_COLUMNS)
        if totals is not None:
            yield pd.DataFrame([totals.row(key)], columns=DIGEST_COLUMNS)

    kind = dict(turns.dtypes)["conv_id"]
    return turns.mapInPandas(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")


DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


class Totals:
    """Running counts and digests of one conversation."""

    def __init__(self) -> None:
        self.turns, self.said, self.learned, self.chars = 0, sha256(), 0, 0
        self.loss = sha256()

    def add(self, row: Any) -> None:
        role, text = read_marked(row.piece)
        self.turns += 1
        self.chars += len(row.piece)
        self.said.update(f"{role}\n{text}\n".encode("utf-8", "replace"))
        if row.learned:
            learned = unescape(row.piece[row.text_start:row.text_stop])
            self.learned += len(learned)
            self.loss.update(learned.encode("utf-8", "replace"))

    def row(self, key: Any) -> tuple:
        return key, self.turns, self.said.hexdigest(), self.learned, self.loss.hexdigest(), self.chars
