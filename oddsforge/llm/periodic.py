"""Periodic runs of words, caught as squares while the words of a text are appended.

A square is a stretch of words said twice in a row.  Every completed block of
``size`` words, for each power of two, has a catcher: it knows the squares whose
first half holds the block and whose halves are two to four blocks long.  Each
appended word ends one suffix of ``size`` words, which is compared with the two
blocks that lie so far back.  Where they are equal, the repetition is extended
both ways as far as the words repeat; if that makes a square, it is one with all
others of its period that overlap it: a run.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsforge.llm.hashing import BASE, INVERSE, mixed, powers

MIN_WORDS = 24
MIN_REPEATS = 3
#: Words appended at once; the runs found don't depend on it.
STEP = 65_536


class Run(NamedTuple):
    """Words ``start`` to ``start + length`` repeat every ``period`` words, and no fewer."""

    start: int
    length: int
    period: int


class Catchers:
    """The catchers of one text of up to ``capacity`` words, given as numbers."""

    def __init__(self, capacity: int, min_words: int = MIN_WORDS) -> None:
        self.words = np.zeros(capacity, np.int64)
        self.sums = np.zeros(capacity + 1, np.uint64)
        self.up, self.down = powers(BASE, capacity), powers(INVERSE, capacity)
        self.end = 0
        #: Smallest blocks whose catchers see every run of ``min_words``, also those of short periods.
        self.smallest = 1 << max(0, ((min_words + 3) // 4).bit_length() - 1)
        #: For each word, where the longest run found over it ends, and that run's period.
        self.reach, self.period = np.zeros(capacity, np.int64), np.ones(capacity, np.int64)
        #: Where stretches end, by start and period; and the start and period of repetitions whole up to the last word.
        self.stretches: dict[tuple[int, int], int] = {}
        self.whole: set[tuple[int, int]] = set()

    def stretch_hash(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Hash of ``size`` words from each start; equal words have equal hashes."""
        return (self.sums[starts + size] - self.sums[starts]) * self.down[starts]

    def run_hashes(self, starts: slice, stops: slice) -> np.ndarray:
        """The same hashes for evenly spaced starts, and the stops that belong to them."""
        before = self.sums[starts]
        return (self.sums[stops][:len(before)] - before) * self.down[starts]

    def append(self, words: np.ndarray) -> None:
        """Append words and compare the suffixes that they end with the catchers' blocks."""
        first, self.end = self.end, self.end + len(words)
        self.words[first:self.end] = words
        total = np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * self.up[first:self.end], dtype=np.uint64)
        self.sums[first + 1:self.end + 1] = self.sums[first] + total
        self._advance(first)
        size = self.smallest
        while size == self.smallest or 3 * size <= self.end:
            start = max(0, first - size + 1)
            stop = max(start, self.end - size + 1)
            hashes = self.run_hashes(slice(start, stop), slice(start + size, stop + size))
            blocks = self.run_hashes(slice(0, stop, size), slice(size, None, size))
            places = np.arange(start, stop) // size
            for back in range(0 if size == self.smallest else 2, 4):
                near = min(max(0, back * size - start), len(places))
                equal = np.flatnonzero(blocks[places[near:] - back] == hashes[near:]) + near
                if len(equal):
                    self._catch((places[equal] - back) * size, equal + start, size)
            size *= 2

    def _advance(self, end: int) -> None:
        """Go on with the repetitions that were still whole at the former ``end``."""
        if not self.whole:
            return
        start, apart = np.array(sorted(self.whole), np.int64).reshape(-1, 2).T
        self.whole.clear()
        right = np.full(len(start), end)
        self._note(start, right + self._equal_words(right - apart, right, 1), apart)

    def _catch(self, blocks: np.ndarray, suffixes: np.ndarray, size: int) -> None:
        """Extend repetitions of a block both ways."""
        apart = suffixes - blocks
        # Inside a run of a short period, or one that divides the distance, there is nothing new.
        known = ((self.reach[blocks] >= suffixes + size)
                 & ((self.period[blocks] <= size) | (apart % self.period[blocks] == 0)))
        new = (apart > 0) & ~known
        if not new.any():
            return
        left, right, apart = blocks[new], suffixes[new], apart[new]
        self._note(left - self._equal_words(left, right, -1), right + self._equal_words(left, right, 1), apart)

    def _note(self, start: np.ndarray, stop: np.ndarray, apart: np.ndarray) -> None:
        """Keep squares, and remember repetitions that the next words may continue."""
        for a, b, period in sorted(set(zip(start.tolist(), stop.tolist(), apart.tolist(), strict=True))):
            if b == self.end:
                self.whole.add((a, period))
            if b - a >= 2 * period:
                self._keep(a, b, period)

    def _equal_words(self, left: np.ndarray, right: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``right`` on (or before it, if ``way`` is -1) equal those at ``left``."""
        same = np.zeros(len(left), np.int64)
        room = self.end - right if way > 0 else left
        step = 1 << int(room.max()).bit_length()
        while step:
            fits = np.flatnonzero(same + step <= room)
            shift = same[fits] if way > 0 else -same[fits] - step
            equal = self.stretch_hash(left[fits] + shift, step) == self.stretch_hash(right[fits] + shift, step)
            same[fits[equal]] += step
            step //= 2
        return same

    def _keep(self, start: int, stop: int, period: int) -> None:
        """Keep a square or longer stretch, after comparing its words themselves."""
        equal = self.words[start:stop - period] == self.words[start + period:stop]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]))) + start
        for a, b in zip(edges[::2].tolist(), (edges[1::2] + period).tolist(), strict=True):
            if b - a >= 2 * period:
                self.stretches[a, period] = max(b, self.stretches.get((a, period), 0))
                farther = self.reach[a:b] < b
                self.reach[a:b][farther], self.period[a:b][farther] = b, period

    def runs(self, min_words: int, min_repeats: int) -> list[Run]:
        """Runs in order of start and period; a stretch found with a multiple of its period counts once."""
        least: dict[tuple[int, int], int] = {}
        for (start, period), stop in self.stretches.items():
            least[start, stop] = min(period, least.get((start, stop), period))
        return sorted((Run(a, b - a, p) for (a, b), p in least.items() if b - a >= max(min_words, min_repeats * p)),
                      key=lambda r: (r.start, r.period))


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS, step: int = STEP) -> list[Run]:
    """Runs of at least ``min_words`` words and ``min_repeats`` (two or more) periods."""
    if len(words) < min_words:
        return []
    numbers = dict(zip(dict.fromkeys(words), count()))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    catchers = Catchers(len(ids), min_words)
    for i in range(0, len(ids), step):
        catchers.append(ids[i:i + step])
    return catchers.runs(min_words, min_repeats)


def collapse(words: list[bytes], runs: list[Run]) -> str:
    """The words joined by one space, each run cut down to its first period."""
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run.start + run.period:run.start + run.length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]).decode()


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add ``runs`` (start, length and period, counted in words) and ``collapsed``, the text without their repeats.

    A run is a longest stretch of words that repeats with a smallest period, at
    least ``min_repeats`` times and over ``min_words`` words.  Words are what
    stands between ASCII white space.  Of overlapping runs each takes away what
    follows its own first period.

    NULL, empty and blank texts have no runs and an empty ``collapsed``.  Each row
    is judged by itself, whole, so repeated rows get equal results and an empty
    table stays empty; memory and time grow with the longest text, not with its
    square.  Input columns named ``runs`` or ``collapsed`` are replaced.
    """
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            runs = find_runs(words, min_words, min_repeats)
            out.append(([r._asdict() for r in runs], collapse(words, runs)))
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    found = docs.select("*", find(text).alias("__found"))
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return found.select(*kept, "__found.runs", "__found.collapsed")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its runs in figures, the one repeated most often, and digests of runs and collapsed text."""
    most = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("repeats"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (collapse_runs(docs).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
                    F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
