"""Removal of long repeated substrings across documents.

Every stretch of ``LENGTH`` bytes holds one lowest-hashed seed of ``SEED``
bytes, and equal stretches hold it at the same place.  So documents that share
a stretch share a seed: the text around shared seeds is gathered by seed, and
there a Burrows-Wheeler index tells which stretches are equal.

Groups of copies are thinned out first.  Texts are cut into blocks at places
that their content decides, and a block that a text with a smaller key has as a
whole is marked at once.  The index then needs only its first holder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructField, StructType

from xxhash import xxh3_128_digest

from oddsforge.llm.suffixes import suffix_order
from oddsforge.llm.text import merged_spans
from oddsforge.session import work_root

#: Bytes of a repeated string; shorter repeats stay.
LENGTH = 50
#: Bytes of a seed: 16 + 4, see :func:`seed_hashes`.
SEED = 20
#: Bytes of a block, on average.
BLOCK = 512
#: Bits of a seed's hash that are kept; equal hashes only bring texts together to be compared.
SEED_BITS = 48
#: Bytes indexed at once, about: few enough for the index to stay in a processor's cache.
CHUNK = 250_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * MIX
    out += right
    out ^= out >> np.uint64(29)
    return out


def seed_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``SEED`` bytes from each position on."""
    width, part, quarter = 1, raw.astype(np.uint64) + np.uint64(1), None
    while width < 16:
        part = _mixed(part[:-width], part[width:])
        width *= 2
        quarter = part if width == 4 else quarter
    return _mixed(_mixed(part[:len(part) - 4], quarter[16:]), MIX)


def seeds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last stretch start of each seed in one text, in text order.

    A stretch belongs to the lowest hash in it; stretches in a row with the same hash are one entry.
    """
    if len(raw) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    low, width, span = seed_hashes(raw), 1, LENGTH - SEED + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    # Where one seed repeats on and on, its stretches are cut into entries of bounded length.
    gaps = np.diff(first, append=len(low))
    pieces = -(-gaps // span)
    starts = np.repeat(first, pieces) + span * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return (low[starts] >> np.uint64(64 - SEED_BITS)).view(np.int64), starts, np.append(starts[1:], len(low)) - 1


def stretch_groups(symbols: np.ndarray, remaining: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of some strings, and for each row of it a number that rows share if ``length`` symbols are equal.

    The common prefix of neighbouring rows is derived by increasing value:
    intervals of rows that begin alike are extended backward by the symbol
    before them (the Burrows-Wheeler transform); a border between intervals of
    one level becomes a border of the next.  The search stops at ``length``.
    """
    order = suffix_order(symbols, remaining, 9)
    row = np.empty(len(order) + 1, np.int64)
    row[order] = np.arange(len(order))
    head = symbols[order]
    border = np.concatenate([[True], (head[1:] != head[:-1]) | (head[1:] == 0)])
    inside = np.flatnonzero(~border)
    # Extended backward by the same symbol, rows low and high become neighbours.
    low, high = row[order[inside - 1] + 1], row[order[inside] + 1]
    for _ in range(length - 1):
        borders = np.cumsum(border, dtype=np.int32)
        split = borders[high] > borders[low]
        border[inside[split]] = True
        inside, low, high = inside[~split], low[~split], high[~split]
        if not len(inside):
            break
    return order, np.cumsum(border) - 1


def earliest_holders(pieces: list[bytes], holder: np.ndarray) -> np.ndarray:
    """For every stretch of every piece in turn, the lowest ``holder`` of a piece that has the same stretch."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    symbols = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes)
    symbols[ends - 1] = 0
    remaining = np.repeat(ends, sizes) - np.arange(len(symbols))
    order, group = stretch_groups(symbols, remaining)
    lowest = np.minimum.reduceat(np.repeat(holder, sizes)[order], np.flatnonzero(np.diff(group, prepend=-1)))
    out = np.empty(len(symbols), np.int64)
    out[order] = lowest[group]
    return out[remaining > LENGTH]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``sizes[i]`` numbers each, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def repeated_spans(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of bytes whose stretches also start in a row with a smaller key.

    ``rows`` holds whole seeds, sorted by seed and key.
    """
    kind, pieces = pd.factorize(rows["piece"])
    rank = pd.factorize(rows["key"], sort=True)[0]
    first = np.flatnonzero(~pd.Series(kind).duplicated().to_numpy())
    stretches = np.fromiter(map(len, pieces), np.int64, len(pieces)) - LENGTH + 1
    begin = np.cumsum(stretches) - stretches
    holder = np.repeat(rank[first], stretches)
    # A piece alone with its seed has no other to be compared with.
    seed = rows["seed"].to_numpy()[first]
    several = np.flatnonzero(pd.Series(seed).duplicated(keep=False))
    if len(several):
        holder[spread(begin[several], stretches[several])] = earliest_holders(
            [pieces[i] for i in several], rank[first[several]])
    later = np.flatnonzero(rank > np.minimum.reduceat(holder, begin)[kind])
    sizes = stretches[kind[later]]
    at = spread(begin[kind[later]], sizes)
    owner = np.repeat(later, sizes)
    hit = np.flatnonzero(holder[at] < rank[owner])
    owner, place = owner[hit], spread(np.zeros(len(later), np.int64), sizes)[hit] + rows["start"].to_numpy()[owner[hit]]
    edge = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(place) != 1)])[:len(owner)])
    last = np.append(edge[1:], len(owner))[:len(edge)] - 1
    out = rows.iloc[owner[edge]][["key", "version"]]
    return out.assign(start=place[edge], stop=place[last] + LENGTH)


def joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    """All parts in one array; an empty one of the same kind without parts."""
    return np.concatenate([np.zeros(0, kind), *parts])


def blocks(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First stretch start of each block, and the end of the last block; a block begins at a rare seed."""
    starts = len(data) - LENGTH + 1
    if starts < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = seed_hashes(np.frombuffer(data, np.uint8))[1:starts]
    cut = np.concatenate([[0], 1 + np.flatnonzero(low < np.uint64(2 ** 64 // BLOCK)), [starts]])
    return cut[:-1], cut[1:]


def _block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, start, stop, digest = [], [], [], []
        for i, raw in enumerate(batch["raw"]):
            data = raw.as_py() or b""
            first, last = blocks(data)
            # A block's text holds all of every stretch that starts in it.
            digest.extend(xxh3_128_digest(data[a:b + LENGTH - 1]) for a, b in zip(first.tolist(), last.tolist(), strict=True))
            owner.append(np.full(len(first), i))
            start.append(first)
            stop.append(last)
        at = pa.array(joined(owner, np.int64))
        yield pa.record_batch({"key": batch["key"].take(at), "version": batch["version"].take(at),
                               "start": joined(start, np.int64).astype(np.int32),
                               "stop": joined(stop, np.int64).astype(np.int32), "digest": pa.array(digest, pa.binary())})


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of the stretches outside the given blocks."""
    for batch in batches:
        found = []
        for raw, copied in zip(batch["raw"], batch["copied"], strict=True):
            seed, first, last = seeds(np.frombuffer(raw.as_buffer() or b"", np.uint8))
            if copied.is_valid and len(copied.values) and len(seed):
                open_ = np.ones(last[-1] + 2, np.int64)
                for block in copied.as_py():
                    open_[block["start"] + 1:block["stop"] + 1] = 0
                open_[0] = 0
                before = np.cumsum(open_)
                seed = seed[before[last + 1] > before[first]]
            found.append(np.unique(seed))
        owner = np.repeat(np.arange(len(found)), [*map(len, found)])
        yield pa.record_batch({"key": batch["key"].take(pa.array(owner)), "seed": joined(found, np.int64)})


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, seed, start, piece = [], [], [], []
        for i, (raw, shared) in enumerate(zip(batch["raw"], batch["seeds"], strict=True)):
            data = raw.as_py() or b""
            found, first, last = seeds(np.frombuffer(data, np.uint8))
            kept = np.flatnonzero(np.isin(found, shared.values.to_numpy()))
            first = first[kept]
            piece.extend(data[a:b] for a, b in zip(first.tolist(), (last[kept] + LENGTH).tolist(), strict=True))
            owner.append(np.full(len(kept), i))
            seed.append(found[kept])
            start.append(first)
        at = pa.array(joined(owner, np.int64))
        yield pa.record_batch({
            "key": batch["key"].take(at), "version": batch["version"].take(at),
            "seed": joined(seed, np.int64), "start": joined(start, np.int64).astype(np.int32),
            "piece": pa.array(piece, pa.binary())})


def _span_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the rows of each seed; they arrive sorted by seed and key.

    Rows are taken together until they fill a chunk.  A seed that fills chunks
    by itself goes on with the first row of each of its distinct pieces.
    """
    held, size, carried = [], 0, 0
    for batch in batches:
        held.append(batch)
        size += int(batch["piece"].str.len().sum())
        if size < CHUNK + 2 * carried:
            continue
        rows = pd.concat(held, ignore_index=True)
        still = rows["seed"] == rows["seed"].iloc[-1]
        rest = rows[still]
        if 2 * rest["piece"].str.len().sum() > size:
            yield repeated_spans(rows)
            rest = rest.drop_duplicates("piece")
        elif not still.all():
            yield repeated_spans(rows[~still])
        held, size = [rest], int(rest["piece"].str.len().sum())
        carried = size
    if sum(map(len, held)):
        yield repeated_spans(pd.concat(held, ignore_index=True))


@F.pandas_udf(StructType([StructField("starts", ArrayType(IntegerType())), StructField("stops", ArrayType(IntegerType())),
                          StructField("kept", BinaryType())]))
def _cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """Merged spans, and the bytes outside them."""
    out = []
    for text, start, stop in zip(texts, starts, stops, strict=True):
        if text is None:
            out.append(([], [], None))
            continue
        first, last = merged_spans(np.asarray(start), np.asarray(stop))
        out.append((first, last, b"".join(text[a:b] for a, b in zip([0, *last], [*first, len(text)], strict=True))))
    return pd.DataFrame(out, columns=["starts", "stops", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``removed`` to every row of ``docs``: the repeated bytes of its text.

    A byte is removed if it lies in a string of ``LENGTH`` bytes that also
    starts in a row with a smaller key.  Strings are judged on the input, and
    never span two texts.  The struct ``removed`` holds the merged spans
    (``starts``, ``stops``, in UTF-8 bytes) and ``kept``, the bytes left.

    NULL and empty texts stay empty.  Rows with the same key never cut each
    other, so repeated rows get equal results; rows without a key neither cut
    nor are cut.  An empty table stays empty.  An input column ``removed`` is
    replaced.
    """
    work_root(docs.sparkSession)
    keyed = docs.drop("removed").filter(F.col(key).isNotNull())
    kind = dict(docs.dtypes)[key]
    raw, version = F.col(text).cast("binary"), F.hash(text)
    parts = (keyed.select(F.col(key).alias("key"), version.alias("version"), raw.alias("raw"))
             .mapInArrow(_block_rows, f"key {kind}, version int, start int, stop int, digest binary"))
    first = parts.groupBy("digest").agg(F.min("key").alias("first"))
    copied = parts.join(first, "digest").filter("key > first").drop("digest", "first").checkpoint()
    by_key = copied.groupBy("key").agg(F.collect_list(F.struct("version", "start", "stop")).alias("copied"))
    rows = (keyed.join(by_key, keyed[key] == by_key["key"], "left")
            .select(F.col(key).alias("key"), raw.alias("raw"),
                    F.filter("copied", lambda x: x["version"] == version).alias("copied"))
            .mapInArrow(_seed_rows, f"key {kind}, seed long"))
    same = Window.partitionBy("seed")
    shared = (rows.withColumn("least", F.min("key").over(same)).withColumn("most", F.max("key").over(same))
              .filter("least < most").groupBy("key").agg(F.collect_set("seed").alias("seeds")))
    pieces = (keyed.join(shared, keyed[key] == shared["key"])
              .select("key", version.alias("version"), raw.alias("raw"), "seeds")
              .mapInArrow(_piece_rows, f"key {kind}, version int, seed long, start int, piece binary"))
    spans = (pieces.repartition("seed").sortWithinPartitions("seed", "key")
             .mapInPandas(_span_rows, f"key {kind}, version int, start int, stop int")
             .unionByName(copied.withColumn("stop", F.col("stop") + LENGTH - 1))
             .groupBy("key").agg(F.collect_list(F.struct("version", "start", "stop")).alias("__spans")))
    found = keyed.join(spans, keyed[key] == spans["key"], "left").drop(spans["key"])
    found = found.withColumn("__spans", F.filter("__spans", lambda x: x["version"] == version))
    cut = F.size("__spans") > 0
    cuts = _cut(F.when(cut, raw), F.col("__spans.start"), F.col("__spans.stop"))
    whole = F.struct(F.array().cast("array<int>").alias("starts"), F.array().cast("array<int>").alias("stops"),
                     F.coalesce(raw, F.lit(b"")).alias("kept"))
    found = found.withColumn("removed", cuts).withColumn("removed", F.when(cut, F.col("removed")).otherwise(whole))
    unkeyed = docs.drop("removed").filter(F.col(key).isNull()).withColumn("removed", whole)
    return found.drop("__spans").unionByName(unkeyed)


@F.pandas_udf(StringType())
def _readable(kept: pd.Series) -> pd.Series:
    return pd.Series([x.decode("utf-8", "ignore") for x in kept], dtype=object)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; what is left of a cut character goes too."""
    found = remove_repeats(docs)
    shorter = F.when(F.size("removed.starts") > 0, _readable("removed.kept")).otherwise(F.col("text"))
    return found.withColumn("text", shorter).select(docs.columns)
