"""SimHash near-duplicates: fingerprints of word shingles, linked by exact tiled comparison.

Two fingerprints within ``radius`` bits of each other are equal in at least one
of their ``radius + 1`` parts, so they are dealt out by each part in turn.  What
falls together is laid out in tiles by the number of ones; a tile is compared
with the tiles whose numbers of ones are within ``radius`` of its own, all pairs
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from oddsforge.llm.text import lowered_words
from oddsforge.operators.graph import connected_components
from oddsforge.session import new_run_folder, work_root

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Fingerprints in a tile, about; a comparison holds the square of it in memory.
TILE = 1024
#: Shingles whose bits are counted at once.
CHUNK = 65_536


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is 1 if it is set in over half of the shingles' hashes; 0 without words.

    Repeated shingles count each time.  A text with fewer than ``width`` words is one shingle.
    """
    words = lowered_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(width, len(words))
    starts = np.concatenate([[0], stops[:len(words) - width]]).tolist()
    stops = (stops[width - 1:] - 1).tolist()
    hashes = map(xxh64_intdigest, (line[a:b] for a, b in zip(starts, stops, strict=True)), repeat(SEED))
    ones = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, CHUNK), "<u8")):
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series) -> pd.Series:
    """Fingerprint of every text, as a signed 64-bit number."""
    return pd.Series([fingerprint(x) for x in texts], dtype="int64")


def parts(bits: str, count: int) -> list[Column]:
    """A fingerprint cut into ``count`` runs of neighbouring bits."""
    edges = [64 * i // count for i in range(count + 1)]
    return [F.shiftrightunsigned(F.shiftleft(bits, 64 - stop), 64 - (stop - start))
            for start, stop in zip(edges, edges[1:], strict=False)]


def tile_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two tiles which are within ``radius`` of each other.

    Instead of every close pair, each fingerprint is linked to one member of its
    group, so there are at most as many links as fingerprints.
    """
    # Unsigned, as numpy counts the ones of a negative number's absolute value.
    close = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :]) <= radius
    rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    close = close[np.ix_(rows, cols)]
    label, far = np.arange(len(rows)), len(rows)
    while len(rows):
        across = np.where(close, label[:, None], far).min(axis=0)
        new = np.where(close, across[None, :], far).min(axis=1)
        if (new == label).all():
            return (np.concatenate([left[rows], right[cols]]),
                    np.concatenate([left[rows][label], left[rows][across]]))
        label = new
    return left[:0], left[:0]


def tiles_of(prints: DataFrame, bits: str, radius: int) -> DataFrame:
    """Tiles ``(deal, tile, bits, least, most)`` of distinct fingerprints; the last two bound their ones.

    A fingerprint is in one tile for each of its parts.  Those with an equal part
    have the same ``deal``, of which there are so many that most fill one tile.
    """
    deals = F.lit(max(1, prints.count() // TILE))
    places = [F.struct(F.lit(i).alias("part"), F.pmod(F.xxhash64(x), deals).alias("number"))
              for i, x in enumerate(parts(bits, radius + 1))]
    dealt = prints.select(F.col(bits).alias("bits"), F.bit_count(bits).alias("ones"),
                          F.explode(F.array(*places)).alias("deal"))
    # Tiles are filled in order of ones; a count of ones that more than one tile shares is spread by hash.
    before = Window.partitionBy("deal").orderBy("ones").rowsBetween(Window.unboundedPreceding, -1)
    layout = (dealt.groupBy("deal", "ones").agg(F.count("*").alias("n"))
              .select("deal", "ones", F.ceil(F.col("n") / TILE).alias("spread"),
                      F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / TILE).alias("first")))
    return (dealt.join(layout, ["deal", "ones"])
            .groupBy("deal", (F.col("first") + F.pmod(F.xxhash64("bits"), "spread")).alias("tile"))
            .agg(F.collect_list("bits").alias("bits"), F.min("ones").alias("least"), F.max("ones").alias("most")))


def fingerprint_links(prints: DataFrame, bits: str, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other."""
    tiles = tiles_of(prints, bits, radius).checkpoint()
    bounds = tiles.select("deal", "tile", "least", "most")
    others = bounds.toDF("deal", "to_tile", "to_least", "to_most")
    pairs = (bounds.join(others, "deal").filter("to_tile >= tile")
             .filter((F.col("to_least") - F.col("most") <= radius) & (F.col("least") - F.col("to_most") <= radius))
             .select("deal", "tile", "to_tile"))
    left = tiles.select("deal", "tile", F.col("bits").alias("left"))
    right = tiles.select("deal", F.col("tile").alias("to_tile"), F.col("bits").alias("right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [tile_links(a, b, radius) for a, b in zip(batch["left"], batch["right"], strict=True)]
            a, b = (np.concatenate([x[i] for x in links]) if links else np.zeros(0, np.int64) for i in (0, 1))
            yield pd.DataFrame({"a": a, "b": b})[a != b].drop_duplicates()

    return (pairs.join(left, ["deal", "tile"]).join(right, ["deal", "to_tile"]).select("left", "right")
            .mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: ``key``, ``bits`` (fingerprint) and ``component_id``.

    Texts whose fingerprints differ in ``radius`` bits or fewer are linked, and
    ``component_id`` is the smallest key reachable over links, the row's own
    included.  Texts without words (NULL, empty, blank) have fingerprint zero
    and are linked like any others.  Repeated rows stay and are linked to each
    other; a NULL key is never a component's id unless the component has no
    other.  An empty table gives an empty result; other columns are left out.
    """
    work_root(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), fingerprints(text).alias("bits")).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("key").alias("first")).checkpoint()
    links = fingerprint_links(nodes, "bits", radius).distinct().checkpoint()
    groups = connected_components(links, [], "a", "b").select(F.col("node").alias("bits"), "component")
    grouped = nodes.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    ids = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(ids, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(F.col("key").alias(key), "bits", "component_id")


def keep_first_copies(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, the one with the smallest ``doc_id``.

    ``row`` tells rows apart, such as their place in the files that ``docs`` is
    read from; without it they are numbered and stored with their number.  So
    repeated ids neither keep copies nor take other texts with them.  A row
    without an id stays only if no row of its group has one.
    """
    if row is None:
        path = f"{new_run_folder(docs.sparkSession, 'copies')}/rows"
        # Stored, as numbers could differ if the rows were read anew.
        docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
        rows = docs.sparkSession.read.parquet(path)
    else:
        rows = docs.select("*", row.alias("__row"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = near_duplicates(rows.select(place.alias("place"), "text"), "place")
    copies = groups.filter("place.row != component_id.row").select(F.col("place.row").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(docs.columns)
