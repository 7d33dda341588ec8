"""Sorted runs of byte strings: front coding and merging without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes two strings share, given that the first ``known`` are equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (differ.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """For each of the sorted strings, what it shares with the one before, and the rest."""
    shared = [0, *map(common_prefix, strings, strings[1:])][:len(strings)]
    return shared, [s[k:] for s, k in zip(strings, shared, strict=True)]


def front_decode(shared: Sequence[int], rests: Sequence[bytes]) -> list[bytes]:
    """The strings of :func:`front_code`."""
    out, last = [], b""
    for size, rest in zip(shared, rests, strict=True):
        last = last[:size] + rest
        out.append(last)
    return out


class LoserTree:
    """Merges sorted runs of strings, each given with what its strings share with the one before.

    Every waiting string knows how much it shares with the last one that left the
    tree. Of two strings, the one that shares more comes first; only if both share
    the same are they compared, from there on.
    """

    def __init__(self, runs: Sequence[tuple[Sequence[bytes], Sequence[int]]]):
        self.runs = runs
        self.leaves = 1 << max(0, len(runs) - 1).bit_length()
        self.place = [0] * self.leaves
        self.head = [run[0][0] if run[0] else None for run in runs] + [None] * (self.leaves - len(runs))
        self.shared = [-1 if h is None else 0 for h in self.head]
        self.losers = [0] * self.leaves
        winners = [0] * self.leaves + list(range(self.leaves))
        for node in range(self.leaves - 1, 0, -1):
            winners[node], self.losers[node] = self._play(winners[2 * node], winners[2 * node + 1])
        self.winner = winners[1]

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """The run whose head comes first, and the other, which then knows what it shares with that head."""
        shared = self.shared
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        first, second = self.head[a], self.head[b]
        size = common_prefix(first, second, shared[a])
        if first[size:size + 1] > second[size:size + 1]:
            a, b = b, a
        shared[b] = size
        return a, b

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """Run, place in the run, and bytes shared with the string before, for all strings in order."""
        while self.shared[self.winner] >= 0:
            run, place = self.winner, self.place[self.winner]
            yield run, place, self.shared[run]
            strings, shared = self.runs[run]
            place += 1
            self.place[run] = place
            if place < len(strings):
                self.head[run], self.shared[run] = strings[place], shared[place]
            else:
                self.shared[run] = -1
            node = (run + self.leaves) >> 1
            while node:
                run, self.losers[node] = self._play(run, self.losers[node])
                node >>= 1
            self.winner = run
