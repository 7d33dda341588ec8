"""Grouping spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Letters are hashed to a few symbols, so a word has few reduced neighbours:
all its one-edit neighbours are generated over those symbols and looked up among
the reduced words of the vocabulary. One edit also leaves either the left or the
right half of the other word as it is, so the unchanged half joins the key and
keeps unlike words apart. What is found is verified on the words themselves.

Words of more than 64 letters would have very many neighbours, and half of such a
word already tells it from all others, so they are looked up by their halves alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.tables import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
SYMBOLS = 4
# A more frequent near word is taken for the right form from this many times the count on.
FORM_RATIO = 2
_LONG_WORD = 64
_TASK_WORDS = 500_000
_BLOCK_LETTERS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2 ** 64)


def word_counts(docs: DataFrame, *, text_col: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters, A-Z lower-cased, of at least ``least_letters``.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Each task counts before it sends,
    so a frequent word costs one row for each task. Null texts have no words.
    """
    find = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              names=["word", "n"])
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(find(text.as_py().lower().decode("utf-8", "replace")))
                if len(counts) > _TASK_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n bigint").groupBy(
        "word").agg(F.sum("n").alias("n"))


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)])


class ReducedWords:
    """Keys of equally long words and of their reduced neighbours; ``letters`` has one row for each word.

    A word's key joins its reduced form with its exact left or right half. Sums of
    symbols times powers stand for both, so that an edit changes a key in one step.
    """

    def __init__(self, letters: np.ndarray, symbols: int):
        self.rows, self.size = letters.shape
        self.symbols = symbols
        letters = letters.astype(np.uint64)
        self.reduced = (letters * np.uint64(_BASE) >> np.uint64(40)) % np.uint64(symbols)
        self.power, self.back = _powers(_BASE, self.size + 1), _powers(_BACK, self.size + 1)
        self.before = self._sums(self.reduced + np.uint64(1))
        self.exact = self._sums(letters)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.rows, self.size + 1), np.uint64)
        np.cumsum(values * self.power[:self.size], axis=1, out=sums[:, 1:])
        return sums

    def _keys(self, reduced: np.ndarray, size: int, places: np.ndarray) -> np.ndarray:
        """Keys of reduced words of ``size`` letters that differ from the own words at ``places`` only."""
        half, more = size // 2, size - self.size
        if size > _LONG_WORD:
            reduced, places = np.zeros(1, np.uint64), np.array([size, -1])
        left = self.exact[:, half]
        right = (self.exact[:, -1] - self.exact[:, half - more]) * self.back[half - more]
        kept = np.where(places >= half, left[:, None], ~right[:, None])
        mixed = (reduced ^ (kept >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + kept
        return mixed ^ (mixed >> np.uint64(29))

    def own(self) -> np.ndarray:
        """Two keys for each word: with its left half and with its right half."""
        return self._keys(self.before[:, -1:], self.size, np.array([self.size, -1]))

    def neighbours(self) -> Iterator[np.ndarray]:
        """Keys of all words that one edit can give, in blocks with one row for each word."""
        if self.size > _LONG_WORD + 1:
            for size in (self.size - 1, self.size, self.size + 1):
                yield self._keys(self.before, size, self.power)
            return
        places, whole = np.arange(self.size), self.before[:, -1:]
        power = self.power[:self.size]
        yield self.own()  # another letter with the same symbol
        for other in range(1, self.symbols):
            new = (self.reduced + np.uint64(other)) % np.uint64(self.symbols)
            yield self._keys(whole + (new - self.reduced) * power, self.size, places)
        if self.size > 1:
            rest = (whole - self.before[:, 1:]) * np.uint64(_BACK)
            yield self._keys(self.before[:, :-1] + rest, self.size - 1, places)
        moved = self.before + (whole - self.before) * np.uint64(_BASE)
        for symbol in range(1, self.symbols + 1):
            yield self._keys(moved + np.uint64(symbol) * self.power[:self.size + 1], self.size + 1, np.arange(self.size + 1))


def _reduced_keys(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """``word`` and ``key`` for the words themselves, or for their neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, lengths = batch.column(0), {}
            for place, word in enumerate(column.to_pylist()):
                lengths.setdefault(len(word), []).append((place, word))
            for size, found in lengths.items():
                step = max(1, _BLOCK_LETTERS // size)
                for start in range(0, len(found), step):
                    places, block = zip(*found[start:start + step], strict=True)
                    letters = np.frombuffer("".join(block).encode("utf-32-le"), np.uint32).reshape(len(block), size)
                    with np.errstate(over="ignore"):
                        reduced = ReducedWords(letters, symbols)
                        for keys in reduced.neighbours() if neighbours else [reduced.own()]:
                            owner = np.repeat(places, keys.shape[1])
                            yield pa.RecordBatch.from_arrays([column.take(pa.array(owner)), pa.array(keys.ravel().view(np.int64))],
                                                             names=["word", "key"])

    return words.select("word").mapInArrow(run, "word string, key bigint")


def near_words(words: DataFrame, *, symbols: int = SYMBOLS) -> DataFrame:
    """``word`` and ``near`` for every ordered pair of near words among the distinct ``words``."""
    own = _reduced_keys(words, symbols, False).withColumnRenamed("word", "near")
    found = _reduced_keys(words, symbols, True).withColumnRenamed("key", "_key")
    same = (F.col("key") == F.col("_key")) & (F.levenshtein("word", "near", 1) == 1)
    return found.join(own, same).select("word", "near").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each ``word`` leads to. Forms get ever more frequent, so no chain is long or comes back."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stored(roots.join(further, "root", "left"))
        roots = steps.select("word", F.coalesce("_next", "root").alias("root"))
        if steps.where("_next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, *, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, symbols: int = SYMBOLS, ratio: int = FORM_RATIO) -> DataFrame:
    """Every word of the texts with the form that it is probably a variant of.

    Columns: ``word``; ``n``, its count in all texts; ``n_near``, how many words are
    near it; ``form``, the most frequent near word (ties: the smallest in code-point
    order) if it is at least ``ratio`` times as frequent, and its count ``form_n``,
    else null; ``root``, the last word on the way from form to form. Words of fewer
    than ``least_letters`` letters or ``least_count`` places are left out. Null and
    empty texts have no words; repeated rows count again.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or words could be forms of each other")
    words = stored(word_counts(docs, text_col=text_col, least_letters=least_letters).where(F.col("n") >= least_count))
    near = near_words(words, symbols=symbols).join(words.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best"))
    right = -F.col("best.m") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(right, F.col("best.near")).alias("form"), F.when(right, -F.col("best.m")).alias("form_n")))
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
