"""Splitting UTF-8 texts into words inside Python tasks, and hashing words to numbers."""

from __future__ import annotations

import numpy as np
import xxhash

# ASCII letters lower-cased, digits and non-ASCII bytes as they are, all else a space.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32
              for b in range(256))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, unchanged."""
    return (text or b"").split()


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


class WordHashes(dict):
    """A 64-bit hash for each word, alike in every process; a bounded number is remembered."""

    def __init__(self, size: int = 600_000):
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.size:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    with np.errstate(over="ignore"):
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
            total ^= total >> np.uint64(29)
        return total * np.uint64(0xBF58476D1CE4E5B9)
