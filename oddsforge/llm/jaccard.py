"""Texts that share most of their word shingles, found by prefixes under one order of the shingles.

If two sets are alike, the first few elements of both, in any order that holds for
all sets, have one in common.  The order here puts common shingles last and the
others in a random sequence, so that prefixes hold shingles that few texts share.
Two texts are compared only if they meet early enough that what follows can still
make them alike, and if short sketches of both sets don't differ in too many bits.

A group of many texts that are alike would make as many pairs as its square.  So each
text is first compared with one other of those it meets, and what that links counts
as one; after that only texts that are not linked yet are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsforge.llm.hashing import BASE, INVERSE, mixed, powers
from oddsforge.llm.text import ASCII_LOWER
from oddsforge.operators.graph import connected_components
from oddsforge.session import new_run_folder, work_root

SHINGLE_WORDS = 5
#: Per cent of the shingles of two texts that both must have.
ALIKE = 80
#: The odd multiplier that puts shingles in order.
ORDER = 0xC2B2AE3D27D4EB4F
#: Shingles are counted by their first bits, which tells common from rare ones; the counts have a fixed size.
COUNT_BITS = 18

#: Texts to compare are looked up by the remainder of their id first; at most so many are broadcast.
REMAINDERS = 1 << 20

BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def shared_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(BASE, 1 << bits), powers(INVERSE, 1 << bits)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word between ASCII white space, A-Z read as small letters."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").translate(ASCII_LOWER), np.uint8)
    # Powers are kept for ordinary texts only.
    up, down = shared_powers(17) if len(raw) < 1 << 17 else (powers(BASE, len(raw)), powers(INVERSE, len(raw)))
    edges = np.flatnonzero(np.diff(BLANK[raw], prepend=True, append=True))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[raw] * up[:len(raw)], dtype=np.uint64)])
    starts, stops = edges[::2], edges[1::2]
    return mixed((sums[stops] - sums[starts]) * down[starts])


def all_shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every shingle; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i:len(words) - width + 1 + i]
    return mixed(total)


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles."""
    found = np.sort(all_shingles(text, width))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def sketch(tokens: np.ndarray) -> bytes:
    """Whether an odd number of the shingles falls into each of as many bins as there are shingles, or up to twice as many."""
    bins = max(64, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else 64
    odd = np.bincount((tokens & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def sketch_distance(a: bytes, b: bytes) -> int:
    """How many bins differ, of the fewer bins of both: at most the number of shingles that only one of the sets has."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def common_levels(texts: DataFrame, width: int) -> np.ndarray:
    """For the first bits of a shingle, how common such shingles are, as the power of two of their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = (all_shingles(text.as_py(), width) >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
                np.add.at(total, found, 1)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bits", "n"])

    counts = texts.select("text").mapInArrow(count, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(1 << COUNT_BITS, np.uint64)
    levels[counts["bits"]] = np.ceil(np.log2(counts["n"]))
    return levels


def prefixes(tokens: np.ndarray, levels: np.ndarray, alike: int) -> np.ndarray:
    """The first shingles of a set, in order, of which one is in every set that is alike."""
    size = len(tokens) - (alike * len(tokens) + 99) // 100 + 1
    level = levels[(tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(58)
    ranks = level | (mixed(tokens, ORDER) >> np.uint64(6))
    return np.sort(np.partition(ranks, size - 1)[:size])


def meeting_points(texts: DataFrame, levels: np.ndarray, width: int, alike: int) -> DataFrame:
    """Rows ``token, id, size, place`` for the prefixes of every text; a text repeated within a task gives them once."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                part, out = batch.slice(first, 512), []
                for key, text in zip(part["id"].to_pylist(), part["text"], strict=True):
                    if key not in seen and len(tokens := shingles(text.as_py(), width)):
                        ranks = prefixes(tokens, levels, alike)
                        out.append((ranks, np.full(len(ranks), key), np.full(len(ranks), len(tokens)), np.arange(len(ranks))))
                    seen.add(key)
                if out:
                    token, *rest = (np.concatenate(x) for x in zip(*out, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), *map(pa.array, rest)],
                                                     ["token", "id", "size", "place"])

    return texts.mapInArrow(find, "token long, id long, size long, place long")


def both_sides(a: str, b: str) -> list[Column]:
    """Columns of a pair of texts, which are named with these prefixes."""
    return [F.col(f"{prefix}{name}").alias(f"{name}_{side}" if name != "id" else side)
            for side, prefix in (("a", a), ("b", b)) for name in ("id", "size", "place")]


def may_be_alike(pairs: DataFrame, sketches: DataFrame, alike: int) -> DataFrame:
    """Distinct pairs ``a, b`` that meet early enough and whose sketches are near enough to be alike.

    The first test holds where two texts first meet.  Later meetings may fail it, but then the first has told.
    """
    @F.pandas_udf("long")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(map(sketch_distance, left, right), dtype="int64")

    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    early = pairs.filter(most * (100 + alike) >= (F.col("size_a") + F.col("size_b")) * alike).select("a", "b").distinct()
    return (early.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
            .filter(distance("sketch_a", "sketch_b") * (100 + alike) <= (F.col("n_a") + F.col("n_b")) * (100 - alike))
            .select("a", "b"))


def alike_pairs(pairs: DataFrame, texts: DataFrame, width: int, alike: int) -> DataFrame:
    """Those of the pairs whose texts really are alike."""
    @F.pandas_udf("boolean")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            x, y = shingles(a, width), shingles(b, width)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= alike * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Most other texts are left out before any is shuffled, by a table of remainders that has a fixed size.
    remainder = F.pmod("id", F.lit(REMAINDERS)).alias("remainder")
    near = texts.withColumn("remainder", remainder).join(F.broadcast(asked.select(remainder).distinct()), "remainder", "left_semi")
    needed = near.select("id", "text").join(asked, "id", "left_semi").dropDuplicates(["id"])
    return (pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
            .filter(compare("text_a", "text_b")).select("a", "b"))


def text_links(texts: DataFrame, sketches: DataFrame, width: int, alike: int) -> DataFrame:
    """Links ``a, b`` that connect all texts that are alike, given as ``id, text`` and ``id, n_shingles, sketch``."""
    folder, spark = new_run_folder(texts.sparkSession, "meetings"), texts.sparkSession
    others = Window.partitionBy("token")
    in_order = others.orderBy("place", "id")
    # The text with the fewest shingles of its own before this one is the nearest to all others.
    # Taken column by column, as a struct of them would be shuffled with every row.
    first = [F.first(c).over(in_order).alias(c) for c in ("id", "size", "place")]
    (meeting_points(texts, common_levels(texts, width), width, alike)
     .select("*", F.struct(*first).alias("first"), F.lag("id").over(in_order).alias("before"))
     .filter("before IS NULL OR before != id").drop("before")
     .withColumn("texts", F.count("*").over(others)).filter("texts > 1").drop("texts").write.parquet(f"{folder}/all"))
    shared = spark.read.parquet(f"{folder}/all")

    two = [F.col("first"), F.struct("id", "size", "place")]
    first = shared.filter("id != first.id").select(F.least(*two).alias("x"), F.greatest(*two).alias("y"))
    near = may_be_alike(first.select(*both_sides("x.", "y.")), sketches, alike).checkpoint()
    links = alike_pairs(near, texts, width, alike).checkpoint()
    groups = connected_components(links, [], "a", "b").withColumnRenamed("node", "id")
    (shared.drop("first").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
     .withColumn("least", F.min("component").over(others)).withColumn("most", F.max("component").over(others))
     .filter("least < most").select("token", "id", "size", "place", "component").write.parquet(f"{folder}/apart"))
    apart = spark.read.parquet(f"{folder}/apart")
    pairs = (apart.alias("x").join(apart.alias("y"), F.expr("x.token = y.token AND x.id < y.id AND x.component != y.component"))
             .select(*both_sides("x.", "y.")))
    rest = may_be_alike(pairs, sketches, alike).join(near, ["a", "b"], "left_anti").checkpoint()
    return links.unionByName(alike_pairs(rest, texts, width, alike)).checkpoint()


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS, alike: int = ALIKE) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over links.

    Two texts are linked if at least ``alike`` per cent of their distinct shingles
    of ``width`` words are in both.  A text with fewer words is one shingle.  NULL,
    empty and blank texts have no shingles and are linked with nothing, not even
    each other.  Repeated rows stay and are linked; a NULL key is a component's id
    only if it has no other.  An empty table gives an empty result; other columns
    are left out.  Texts and shingles are told apart by 64-bit hashes.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.xxhash64(text).alias("id"), F.col(text).alias("text"))

    @F.pandas_udf("n_shingles long, sketch binary")
    def describe(values: pd.Series) -> pd.DataFrame:
        found = (shingles(x, width) for x in values)
        return pd.DataFrame([(len(x), sketch(x)) for x in found], columns=["n_shingles", "sketch"])

    rows = (docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("id"), describe(text).alias("set"))
            .select("key", "id", "set.*").checkpoint())
    sketches = rows.filter("n_shingles > 0").select("id", "n_shingles", "sketch").dropDuplicates(["id"])
    groups = connected_components(text_links(texts, sketches, width, alike), [], "a", "b")
    first = rows.filter("n_shingles > 0").groupBy("id").agg(F.min("key").alias("key"))
    named = (first.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "key", F.coalesce("component", "id").alias("component")))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    found = named.join(least, "component").select("id", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("key")).otherwise(F.col("component_id"))
    return rows.join(found, "id", "left").select(F.col("key").alias(key), "n_shingles", alone.alias("component_id"))
