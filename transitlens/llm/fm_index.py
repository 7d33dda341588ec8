"""A compressed full-text index over sequences of words: wavelet matrix, ranks and backward search."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A packed bit array that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, rest = place >> 6, (place & 63).astype(np.uint64)
        below = (np.uint64(1) << rest) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Finds every occurrence of patterns of up to ``depth`` symbols.

    ``text`` holds symbols from 0. Suffixes are sorted by their first 16 symbols,
    which is all that patterns of that length can tell apart.
    """

    depth = 16

    def __init__(self, text: np.ndarray):
        rank, size = text.astype(np.int64), len(text)
        for width in (1, 2, 4, 8):
            after = np.zeros(size, np.int64)
            after[: max(0, size - width)] = rank[width:] + 1
            rank = np.unique(rank * (int(after.max(initial=0)) + 1) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable")
        symbols = int(text.max(initial=0)) + 1
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        column = text[self.suffixes - 1]
        self.levels = []
        for bit in reversed(range(max(1, (symbols - 1).bit_length()))):
            ones = (column >> bit) & 1
            self.levels.append((bit, BitRanks(ones)))
            column = np.r_[column[ones == 0], column[ones == 1]]
        self.base = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, level in self.levels:
            ones = level.ones(place)
            place = np.where((symbol >> bit) & 1, level.zeros + ones, place - ones)
        return place

    def _step(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where suffixes that start with ``symbol`` and go on below ``place`` end."""
        return self.first[symbol] + self._descend(symbol, place) - self.base[symbol]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of symbols the interval of ``suffixes`` that start with it."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes), np.int64)
        for column in patterns.T[::-1]:
            low, high = self._step(column, low), self._step(column, high)
        return low, high
