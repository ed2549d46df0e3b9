"""FM-index over integer symbols: backward search and location of many phrases at once, in numpy."""

from __future__ import annotations

import numpy as np

from oddsforge.llm.suffixes import suffix_order

#: Suffix positions divisible by this are stored; others are found by walking back to one.
SAMPLE = 8


class WaveletRanks:
    """Wavelet matrix: how often a symbol occurs before a position."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        base = np.zeros(1 << bits, np.int64)
        every = np.arange(1 << bits)
        current = symbols
        for bit in range(bits - 1, -1, -1):
            ones = (current >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            zeros = len(current) - int(before[-1])
            self.levels.append((bit, before, zeros))
            current = np.concatenate([current[ones == 0], current[ones == 1]])
            base = self._step(self.levels[-1], every, base)
        self.base = base

    @staticmethod
    def _step(level: tuple[int, np.ndarray, int], symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, before, zeros = level
        ones = before[at]
        return np.where((symbol >> bit) & 1, zeros + ones, at - ones)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before the position ``at`` beside it."""
        for level in self.levels:
            at = self._step(level, symbol, at)
        return at - self.base[symbol]


class FMIndex:
    """Index of strings of symbols ``1 .. 2**bits - 1``, each closed by a 0."""

    def __init__(self, symbols: np.ndarray, remaining: np.ndarray, bits: int) -> None:
        order = suffix_order(symbols, remaining, bits)
        starts = np.concatenate([[True], symbols[:-1] == 0])
        # A string's first symbol has nothing of its own before it; the row then holds a 0.
        self.last = np.where(starts[order], 0, symbols[order - 1])
        self.ranks = WaveletRanks(self.last, bits)
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=1 << bits))])
        stored = starts[order] | (order % SAMPLE == 0)
        self.stored = stored
        self.stored_before = np.cumsum(stored) - 1
        self.positions = order[stored]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase.

        ``phrases`` has one phrase a row, right-aligned; its last ``lengths`` symbols count.
        """
        last = phrases[:, -1]
        low, high = self.first_row[last], self.first_row[last + 1]
        for back in range(2, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, -back]
            low[live] = self.first_row[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first_row[symbol] + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, by walking back to the nearest stored one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(~self.stored[rows])):
            symbol = self.last[rows[far]]
            rows[far] = self.first_row[symbol] + self.ranks.rank(symbol, rows[far])
            steps[far] += 1
        return self.positions[self.stored_before[rows]] + steps
