"""Words and spans of texts, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def lowered_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space as UTF-8, with A-Z in lower case; none for NULL."""
    return (text or "").encode("utf-8", "replace").translate(ASCII_LOWER).split()


def bounded(batches: Iterator[pd.DataFrame], text: str = "text", size: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """The rows of all batches in parts of about ``size`` characters, or of one longer text."""
    for batch in batches:
        part = batch[text].str.len().fillna(0).cumsum().to_numpy() // size
        for _, rows in batch.groupby(part, sort=False):
            yield rows


def merged_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted spans with those that overlap or touch made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    first = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[first], reach[np.concatenate([np.flatnonzero(first)[1:] - 1, [len(starts) - 1]])]
