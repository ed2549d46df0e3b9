"""Benchmark decontamination: find the passages of test items inside training texts.

Training texts are indexed shard by shard; every test phrase is looked up in
each shard's index by backward search, and what is found is merged into spans
to remove.  No text leaves its task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from oddsforge.llm.fmindex import FMIndex
from oddsforge.llm.text import merged_spans
from oddsforge.session import work_root

#: Words of a phrase; an item with fewer is one phrase.
PHRASE_WORDS = 10
#: Most words of test items that are looked up in one pass over the training texts.
BLOCK_WORDS = 2_000_000
#: Symbols in one shard's index.
SHARD_SYMBOLS = 400_000

#: ASCII letters and digits in lower case; all other ASCII characters become blanks.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                   for c in range(256))
#: Spans are given in words (``first``, ``last``) and in bytes (``start``, ``stop``); the ends are exclusive.
HIT_TYPE = ("n_words long, n_hit long, items array<string>, "
            "first array<int>, last array<int>, start array<int>, stop array<int>")


def plain(text: str | None) -> bytes:
    """The text's bytes with everything but words blanked; offsets stay."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES)


class Phrases:
    """The distinct phrases of some test items, as word numbers from 1 on."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]]) -> None:
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, words in items:
            numbers = [self.number.setdefault(w, len(self.number) + 1) for w in words]
            for i in range(max(1, len(numbers) - PHRASE_WORDS + 1)):
                owners.setdefault(tuple(numbers[i:i + PHRASE_WORDS]), set()).add(item)
        self.owners = [sorted(x for x in o if x is not None) for o in owners.values()]
        self.lengths = np.array([*map(len, owners)], np.int64)
        self.words = np.zeros((len(owners), PHRASE_WORDS), np.int64)
        for row, phrase in zip(self.words, owners, strict=True):
            row[PHRASE_WORDS - len(phrase):] = phrase
        self.bits = max(1, len(self.number).bit_length())


def blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[Phrases]:
    """Phrases of the items, a bounded number of words at a time."""
    held, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if words := plain(row[1]).split():
            held.append((row[0], words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield Phrases(held)
            held, size = [], 0
    yield Phrases(held)


class Shard:
    """Runs of words that occur in some phrase; no phrase spans any other word."""

    def __init__(self, phrases: Phrases) -> None:
        self.phrases = phrases
        self.least = int(phrases.lengths.min(initial=PHRASE_WORDS))
        self.symbols, self.owner, self.at, self.size = [], [], [], 0

    def add(self, doc: int, words: list[bytes]) -> None:
        known = np.fromiter(map(self.phrases.number.get, words, repeat(0)), np.int64, len(words))
        edge = np.flatnonzero(np.diff(np.concatenate([[0], known > 0, [0]]).astype(np.int8)))
        starts, stops = edge[::2], edge[1::2]
        long = stops - starts >= self.least
        if not long.any():
            return
        starts, stops = starts[long], stops[long]
        lengths = stops - starts + 1
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - starts, lengths)
        symbols = np.concatenate([known, [0]])[at]
        symbols[np.cumsum(lengths) - 1] = 0
        self.symbols.append(symbols)
        self.at.append(at)
        self.owner.append(np.full(len(at), doc))
        self.size += len(at)

    def hits(self) -> pd.DataFrame:
        """One row per occurrence: document, first word, words, phrase."""
        if not self.size:
            return pd.DataFrame({"doc": [], "start": [], "words": [], "phrase": []}, dtype="int64")
        symbols = np.concatenate(self.symbols)
        ends = np.flatnonzero(symbols == 0)
        remaining = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols)) + 1
        index = FMIndex(symbols, remaining, self.phrases.bits)
        low, high = index.search(self.phrases.words, self.phrases.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)
        place = index.locate(rows)
        return pd.DataFrame({"doc": np.concatenate(self.owner)[place], "start": np.concatenate(self.at)[place],
                             "words": self.phrases.lengths[phrase], "phrase": phrase})


def search_batch(phrases: Phrases, texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
    """What the phrases hit in each text of a batch, added to what was hit ``before``."""
    counts, found, shard = [], [], Shard(phrases)
    for doc, text in enumerate(texts):
        words = plain(text).split()
        counts.append(len(words))
        shard.add(doc, words)
        if shard.size >= SHARD_SYMBOLS:
            found.append(shard.hits())
            shard = Shard(phrases)
    found.append(shard.hits())
    out = {k: before[k].tolist() for k in ("n_hit", "items", "first", "last", "start", "stop")} | {"n_words": counts}
    for doc, hits in pd.concat(found).groupby("doc"):
        starts = np.concatenate([hits["start"].to_numpy(), out["first"][doc]]).astype(np.int64)
        stops = np.concatenate([(hits["start"] + hits["words"]).to_numpy(), out["last"][doc]]).astype(np.int64)
        first, last = merged_spans(starts, stops)
        spots = np.array([m.span() for m in re.finditer(rb"[^ ]+", plain(texts.iloc[doc]))])
        out["n_hit"][doc] = int((last - first).sum())
        out["items"][doc] = sorted({*out["items"][doc], *(x for p in hits["phrase"].unique() for x in phrases.owners[p])})
        out["first"][doc], out["last"][doc] = first, last
        out["start"][doc], out["stop"][doc] = spots[first, 0], spots[last - 1, 1]
    return pd.DataFrame(out)[before.columns]


def _no_hits() -> Column:
    spans = [F.array().cast("array<int>").alias(k) for k in ("first", "last", "start", "stop")]
    return F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                    F.array().cast("array<string>").alias("items"), *spans)


def _search(docs: DataFrame, phrases: Phrases, text: Column, before: Column) -> Column:
    sent = docs.sparkSession.sparkContext.broadcast(phrases)

    @F.pandas_udf(HIT_TYPE)
    def search(texts: pd.Series, hits: pd.DataFrame) -> pd.DataFrame:
        return search_batch(sent.value, texts, hits)

    return search(text, before)


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Add ``passages`` to every row of ``docs``: where its text repeats ``PHRASE_WORDS`` words of a test item.

    The struct holds the text's number of words, how many of them lie in some
    hit phrase, the items hit (sorted), and the merged spans in words and in
    UTF-8 bytes.  Test items are taken in blocks of ``BLOCK_WORDS`` words; each
    block is one pass over the texts, stored before the next.

    NULL and empty texts have no words and no hits.  Items without words match
    nothing; an item without an id is hit but not named; repeated items count
    once.  Rows don't depend on each other, so repeated rows get equal results
    and an empty table stays empty.  An input column ``passages`` is replaced.
    """
    source, found = F.col(text), "passages"
    for i, phrases in enumerate(blocks(benchmark, item, item_text)):
        if i:
            work_root(docs.sparkSession)
            docs = docs.checkpoint()
        docs = docs.withColumn(found, _search(docs, phrases, source, F.col(found) if i else _no_hits()))
    return docs


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """The texts without the given spans of UTF-8 bytes."""
    out = []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        if text is not None and len(start):
            raw = text.encode("utf-8", "replace")
            text = b"".join(raw[a:b] for a, b in zip([0, *stop], [*start, len(raw)], strict=True)).decode("utf-8", "ignore")
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the passages of test items cut out of ``text``; other texts stay as they are."""
    found = find_passages(docs, benchmark)
    cut = F.when(F.col("passages.n_hit") > 0, without_spans("text", "passages.start", "passages.stop"))
    return found.withColumn("text", F.coalesce(cut, "text")).select(docs.columns)
