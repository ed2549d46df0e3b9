"""Byte-pair encoding and decoding with a public tokenizer file.

A text is split at its special tokens and by the tokenizer's word pattern.
Inside a word, two neighbouring bytes that no vocabulary token holds side by
side can never be merged, so the word is cut there and each fragment is merged
on its own; the fragments' ids, one after the other, are the word's ids.
"""

from __future__ import annotations

import heapq
import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsforge.functions.parts import small_parts

#: Bytes of words or fragments, with their ids, that a worker remembers before it starts over.
REMEMBERED = 24_000_000

#: Longer words and fragments aren't remembered.
LONG = 64

#: Stands for a pair without a merge; sorts behind every real one.
NO_MERGE = (1 << 60, 0)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the others for the code
    points from 256 on, in byte order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Remembered(dict):
    """Ids by word or fragment, all forgotten when they take too much memory."""

    def __init__(self) -> None:
        super().__init__()
        self.held = 0

    def keep(self, key: str | tuple[bytes, bool], ids: bytes) -> bytes:
        # Python objects take about 200 bytes beside the text and the ids.
        self.held += 200 + 2 * len(ids)
        if self.held > REMEMBERED:
            self.clear()
            self.held = 0
        self[key] = ids
        return ids


class WordEncoder:
    """Encoder for tokenizer files with lower-cased words, byte letters and an end-of-word mark."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        model = parsed["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"], regex.V0)
        self.letters = byte_letters()
        self.inner = [self.vocab[self.letters[b]] for b in range(256)]
        self.final = [self.vocab[self.letters[b] + self.end] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocab[left], self.vocab[right]] = (rank, self.vocab[left + right])
        self.tokens = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        self.joined = self._joined_pairs()
        self.words, self.fragments = Remembered(), Remembered()

    def _joined_pairs(self) -> set[bytes]:
        """Every pair of neighbouring bytes inside some vocabulary token."""
        to_byte = {letter: b for b, letter in self.letters.items()}
        pairs = set()
        for token in self.vocab:
            raw = bytes(to_byte[c] for c in token.removesuffix(self.end) if c in to_byte)
            pairs.update(raw[i:i + 2] for i in range(len(raw) - 1))
        return pairs

    def _merge(self, raw: bytes, last: bool) -> bytes:
        """Ids of one fragment, lowest merge rank first; ``last`` if it ends its word."""
        ids = [self.inner[b] for b in raw]
        if last:
            ids[-1] = self.final[raw[-1]]
        return packed(self._merge_long(ids) if len(ids) > 256 else self._merge_short(ids))

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Merge by looking through all pairs each time: fastest for ordinary words."""
        find = self.merges.get
        pairs = [find(pair, NO_MERGE) for pair in zip(ids, ids[1:], strict=False)]
        while pairs and (best := min(pairs)) is not NO_MERGE:
            i = pairs.index(best)
            ids[i] = best[1]
            del ids[i + 1], pairs[i]
            if i:
                pairs[i - 1] = find((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(pairs):
                pairs[i] = find((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge with a heap of pairs, so that time doesn't grow with the square of the length."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        heap = [(*found, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1)
                if (found := self.merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (*found, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def _word(self, word: str) -> bytes:
        raw = word.encode("utf-8", "replace")
        cuts = [0, *(i for i in range(1, len(raw)) if raw[i - 1:i + 1] not in self.joined), len(raw)]
        parts = []
        for start, stop in zip(cuts, cuts[1:], strict=False):
            key = (raw[start:stop], stop == len(raw))
            if (ids := self.fragments.get(key)) is None:
                ids = self._merge(*key)
                if len(key[0]) < LONG:
                    self.fragments.keep(key, ids)
            parts.append(ids)
        return b"".join(parts)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        out = []
        for piece in self.split_special.split(text or "") if self.split_special else [text or ""]:
            if piece in self.special:
                out.append(packed([self.special[piece]]))
                continue
            # Characters are lowered one by one, so a final capital sigma gives the plain small one.
            plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            for word in self.pattern.findall(plain):
                ids = self.words.get(word)
                if ids is None:
                    ids = self._word(word)
                    if len(word) < LONG:
                        self.words.keep(word, ids)
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The tokens' own text, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


@lru_cache(maxsize=4)
def encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


class Tokenizer:
    """A column function that encodes and decodes with one tokenizer file.

    The file is read once where the job starts and sent to the executors (a
    tokenizer file has a fixed size of a few MB), so they need no copy of it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("token_ids binary, decoded string")
        def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = encoder(spec.value)
            for texts in chain.from_iterable(map(small_parts, batches)):
                ids = [known.encode(x) for x in texts.to_pylist()]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.string())],
                                                 ["token_ids", "decoded"])

        self._code = code

    def code(self, text: Column | str) -> Column:
        """A struct of ``token_ids``, packed little-endian unsigned 32-bit integers, and ``decoded``.

        The latter is what the ids stand for: the tokens with their word-end
        marks, joined by spaces.  Both come from one function, so that a task
        holds one encoder.
        """
        return self._code(text)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed ids) and ``decoded`` (their text) to every row.

    Whole texts are encoded; NULL and empty texts give no ids and an empty
    string.  No row is dropped and no row depends on another, so repeated rows
    get equal results and an empty table stays empty.  Input columns named
    ``token_ids`` or ``decoded`` are replaced.
    """
    tokenizer = Tokenizer(docs.sparkSession, tokenizer_path)
    kept = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    return docs.select(*kept, tokenizer.code(text).alias("__coded")).select(*kept, "__coded.*")
