"""Suffix order of many short strings at once, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, remaining: np.ndarray, bits: int) -> np.ndarray:
    """Positions of ``symbols`` in suffix order.

    ``symbols`` holds strings one after the other, each closed by a 0; other
    symbols lie in ``1 .. 2**bits - 1``.  ``remaining`` tells for each position
    how many symbols its string still has, the closing 0 included.  A suffix
    ends with its own string; equal suffixes keep the order of their positions.
    Prefix doubling: each round sorts by twice as many symbols.
    """
    n = len(symbols)
    width = 63 // bits
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for step in range(width):
        key <<= bits
        key |= np.where(remaining > step, padded[step:step + n], 0)
    longest = int(remaining.max(initial=0))
    while True:
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:n]
        if fresh.all():
            return order
        rank = np.empty(n + width, np.int64)
        rank[n:] = 0
        rank[order] = np.cumsum(fresh)
        if width >= longest:
            return np.argsort((rank[:n] << 31) | np.arange(n))
        key = (rank[:n] << 31) | np.where(remaining > width, rank[width:width + n], 0)
        width *= 2
