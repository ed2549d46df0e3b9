"""Hashes of stretches of a sequence, modulo 2**64, from sums over its start."""

from __future__ import annotations

import numpy as np

#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... ``n - 1``."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(numbers: np.ndarray, odd: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Every number with its bits spread over all 64, one to one."""
    numbers = numbers * np.uint64(odd)
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(BASE)
    return numbers ^ (numbers >> np.uint64(29))
