"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  A linear classifier scores each block from
its containers, links and length; the score is the block's capacity to the
content side or to the boilerplate side.  Blocks that follow each other, and
blocks with the same parent, are tied by smoothness edges.  The minimum cut
labels all blocks of the page at once.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Pieces of a page: what is never text, a tag, or text.
PIECES = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|title|noscript|textarea|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>|</[^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd mark q ruby s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Tags that hold blocks and are closed explicitly.
CONTAINERS = frozenset("head body main article section div nav header footer aside form ul ol table figure menu dialog "
                       "blockquote button fieldset details".split())
#: Tags whose content is never article text, up to their end or that of what they stand in.
HIDDEN = frozenset("svg select object template".split())
#: Tags that can't stand in a drawing or a list of options: one that begins there ends it.
BLOCKS = CONTAINERS - {"button"} | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd pre tr td th address hr".split())

#: Classifier: points for content (above 0) or boilerplate (below 0), by container tag.
TAG_POINTS = {"article": 8.0, "main": 5.0, "head": -30.0, "nav": -30.0, "menu": -30.0, "footer": -30.0, "aside": -30.0,
              "form": -30.0, "button": -30.0, "dialog": -30.0, "fieldset": -30.0, "header": -6.0}
#: By word in a container's class, id or role.
NAME_POINTS = dict.fromkeys(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices popup modal overlay newsletter "
    "subscribe signup login share sharing social related recommended comment comments disqus respond reply replies "
    "widget pagination pager toolbar skip contentinfo complementary".split(), -30.0) | dict.fromkeys(
    "article content story post entry".split(), 3.0)
BASE_POINTS, LINK_POINTS, LENGTH_POINTS = -1.0, -5.0, 0.02
#: Length, in characters, from which more text adds no points.
LONG = 200
#: Smoothness between neighbours, more with the same parent, and between a parent's next blocks further on.
NEXT, SIBLING = 0.5, 1.0


@dataclass
class Block:
    text: str
    linked: int
    parent: int
    points: float


@dataclass
class Container:
    tag: str
    number: int
    points: float


@dataclass
class Reader:
    """Collects the blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    open: list[Container] = field(default_factory=lambda: [Container("", 0, 0.0)])
    made: int = 0
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False
    hidden: list[str] = field(default_factory=list)

    def hides(self, name: str, closing: bool, attributes: str) -> bool:
        """Follow the tags of hidden content; True if this one belongs to it."""
        opens = not closing and not attributes.endswith("/")
        if not self.hidden:
            self.hidden = [name] if opens and name in HIDDEN else []
            return name in HIDDEN
        if closing and name in self.hidden:
            while self.hidden.pop() != name:
                pass
            return True
        if closing:
            if name in BLOCKS and (name not in CONTAINERS or any(x.tag == name for x in self.open)):
                self.hidden = []
            return bool(self.hidden)
        if name in BLOCKS:
            while self.hidden and self.hidden[-1] in ("svg", "select"):
                self.hidden.pop()
            if not self.hidden:
                return False
        if opens and (name in HIDDEN or name in BLOCKS or name == "foreignobject"):
            self.hidden.append(name)
        return True

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1].number, self.open[-1].points))
        self.parts, self.linked = [], 0

    def tag(self, name: str, closing: bool, attributes: str) -> None:
        if self.hides(name, closing, attributes):
            return
        if name == "a":
            self.in_link = not closing
        if name in INLINE:
            self.parts.append(" " if name == "br" else "")
            return
        self.end_block()
        if name == "body" and not closing:
            del self.open[1:]
        if name not in CONTAINERS:
            return
        if not closing:
            words = {w.lower() for found in NAMES.findall(attributes) for w in NAME_WORDS.findall("".join(found))}
            points = TAG_POINTS.get(name, 0.0) + sum(NAME_POINTS.get(w, 0.0) for w in words)
            if name == "header" and any(x.tag == "article" for x in self.open):
                points = 0.0
            self.made += 1
            self.open.append(Container(name, self.made, self.open[-1].points + points))
        elif any(x.tag == name for x in self.open):
            while self.open.pop().tag != name:
                pass
            self.in_link = False


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text, in order."""
    reader = Reader()
    for piece in PIECES.finditer(page):
        if piece["text"]:
            if reader.hidden:
                continue
            reader.parts.append(piece["text"])
            if reader.in_link:
                reader.linked += len(piece["text"])
        elif piece["tag"]:
            reader.tag(piece["tag"].lower(), bool(piece["close"]), piece["attributes"])
        elif piece["raw"] and piece["raw"].lower() == "title" and not reader.hidden:
            reader.end_block()
    reader.end_block()
    return reader.blocks


def score(block: Block) -> float:
    size = len(block.text)
    return BASE_POINTS + block.points + LINK_POINTS * min(1.0, block.linked / size) + LENGTH_POINTS * min(size, LONG)


def content_side(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut: which nodes stay with the content side.

    A positive score is the capacity from the content terminal, a negative one
    the capacity to the boilerplate terminal.  Flow is pushed along shortest
    paths until none is left; nodes still reached are content.
    """
    source, sink = len(scores), len(scores) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(scores) + 2)]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    for i, points in enumerate(scores):
        room[source][i], room[i][source] = max(points, 0.0), 0.0
        room[i][sink], room[sink][i] = max(-points, 0.0), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [i in came for i in range(len(scores))]
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """Text of the blocks on the content side, joined by one space; empty if there are none."""
    blocks = page_blocks(page or "")
    # Neighbours in one container whose scores agree in sign can't be parted by a minimum cut: one node.
    scores, parents, node, last = [], [], [], {}
    ties: list[tuple[int, int, float]] = []
    for block in blocks:
        points = score(block)
        if scores and parents[-1] == block.parent and (points > 0) == (scores[-1] > 0):
            scores[-1] += points
        else:
            here = len(scores)
            if scores:
                ties.append((here - 1, here, NEXT + SIBLING * (parents[-1] == block.parent)))
            if last.get(block.parent, here - 1) != here - 1:
                ties.append((last[block.parent], here, SIBLING))
            scores.append(points)
            parents.append(block.parent)
            last[block.parent] = here
        node.append(len(scores) - 1)
    content = content_side(scores, ties)
    return " ".join(b.text for b, n in zip(blocks, node, strict=True) if content[n])


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(x) for x in pages], dtype=object)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to every row.

    NULL, empty and text-free pages give an empty text.  Whole pages are read,
    also where tags are unclosed or the page breaks off.  Rows don't depend on
    each other; an empty table stays empty.  An input column ``text`` is replaced.
    """
    return pages.withColumn("text", _main_texts(source))
