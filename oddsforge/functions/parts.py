"""Small parts of the batches that Spark hands to Python functions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked through at once: what Python makes of them can take many times their size.
PART = 1_000_000


def small_parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts: less than ``PART`` bytes after the first text of each."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // PART
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False))
