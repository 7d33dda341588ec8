"""Token counts at every prefix of a text, without encoding the text again.

A byte-pair encoding of a word is the one split into vocabulary tokens in which
every pair of neighbours stays apart when encoded together. The last token of
each prefix therefore follows from the last tokens of shorter prefixes, and the
token count of each prefix is one more than the count where its last token
starts. :class:`PrefixCounts` fills that table once per distinct word; texts are
sums over their words, so counting, truncating to a budget and asking for the
cost of any prefix need no further encoding.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlens.llm.tables import map_texts, read_table

REMEMBERED_WORDS = 400_000


class Remembered(dict):
    """Results of ``compute`` by argument, bounded: the less recently used half goes when the newer half is full."""

    def __init__(self, compute: Callable, size: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.half, self.older = compute, size // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    others = (b for b in range(256) if b not in letters)
    return letters | {b: chr(256 + k) for k, b in enumerate(others)}


class PrefixCounts:
    """Exact token counts for a byte-level BPE vocabulary with word-end marks.

    ``path`` is a ``tokenizers`` JSON file that composes and lower-cases text and
    splits it by a pattern that never crosses white space, so that texts can be
    counted one white-space-separated chunk at a time.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as handle:
            spec = json.load(handle)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab = frozenset(model["vocab"])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.made = {left + right: (rank, left, right)
                     for (left, right), rank in self.ranks.items()}
        self.longest = max(map(len, self.vocab))
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.letters = _byte_letters()
        self._apart = Remembered(lambda pair: self._stay_apart(*pair))
        self._built: dict[str, bool] = {}
        self._words = Remembered(self._word)
        self._chunks = Remembered(self._chunk, 3 * REMEMBERED_WORDS)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens that are encoded together stay as they are.

        Goes back through the merges that made both, latest first. The tokens
        join if a merge across their border ever comes before the one undone.
        Equal merges run from left to right.
        """
        made, ranks, never = self.made, self.ranks, len(self.ranks)
        limit = never
        while True:
            across = ranks.get((left, right), never)
            if across < limit:
                return False
            left_rank, _, left_end = made.get(left, (-1, "", ""))
            right_rank, right_start, _ = made.get(right, (-1, "", ""))
            if left_rank == right_rank == -1:
                return True
            if right_rank >= left_rank:
                right, limit = right_start, right_rank + 1
            else:
                left, limit = left_end, left_rank

    def _whole(self, token: str) -> bool:
        """Whether the merges build ``token`` from its letters: its two parts stand and only then join."""
        if token not in self.made:
            return True
        known = self._built.get(token)
        if known is None:
            rank, left, right = self.made[token]
            kept = self.ranks.pop((left, right))
            known = self._whole(left) and self._whole(right) and self._stay_apart(left, right)
            self.ranks[left, right] = kept
            self._built[token] = known
        return known

    def _last(self, word: str, stop: int, before: list[str], suffix: str) -> str:
        """The last token of ``word[:stop] + suffix``; ``before`` has those of its shorter open prefixes."""
        vocab, apart = self.vocab, self._apart
        for start in range(max(0, stop - self.longest), stop):
            token = word[start:stop] + suffix
            if token in vocab:
                if apart[before[start], token] if start else self._whole(token):
                    return token
        raise ValueError(f"the vocabulary has no token that ends {word[:stop]!r}")

    def _open(self, word: str, length: int) -> tuple[list[str], list[int]]:
        """Last token and token count of every prefix, up to ``length``, that more letters follow."""
        last, counts = [""], [0]
        for stop in range(1, length + 1):
            token = self._last(word, stop, last, "")
            last.append(token)
            counts.append(counts[stop - len(token)] + 1)
        return last, counts

    def _closed(self, word: str, stop: int, last: list[str], counts: list[int]) -> int:
        """Token count of ``word[:stop]`` as a whole word."""
        token = self._last(word, stop, last, self.end)
        return counts[stop - len(token) + len(self.end)] + 1

    def word_prefixes(self, word: str) -> list[int]:
        """Token counts of ``word[:1]``, ``word[:2]`` … each taken as a whole word.

        ``word`` is in byte letters, as the pre-tokeniser returns it.
        """
        table = self._open(word, len(word) - 1)
        return [self._closed(word, stop, *table) for stop in range(1, len(word) + 1)]

    def _word(self, word: str) -> int:
        return self._closed(word, len(word), *self._open(word, len(word) - 1))

    def _plain(self, chunk: str) -> int:
        if chunk.isascii() and chunk.isprintable():
            return sum(map(self._words.__getitem__, self.pattern.findall(chunk.lower())))
        text = self.normalizer.normalize_str(chunk)
        return sum(self._words[word] for word, _ in self.splitter.pre_tokenize_str(text))

    def _chunk(self, chunk: bytes) -> int:
        """Token count of a chunk without ASCII white space."""
        text = chunk.decode("utf-8", "replace")
        if self.special and self.special.search(text):
            return len(self.special.findall(text)) + sum(map(self._plain, self.special.split(text)))
        return self._plain(text)

    def prefixes(self, text: str) -> list[int]:
        """Exact token count of the text up to the end of each of its chunks."""
        return list(accumulate(map(self._chunks.__getitem__, text.encode().split())))

    def count(self, text: str | bytes | None) -> int:
        """Token count of a whole text; 0 for null or empty text."""
        data = text.encode() if isinstance(text, str) else text or b""
        return sum(map(self._chunks.__getitem__, data.split()))

    def at(self, text: str, stop: int) -> int:
        """Exact token count of ``text[:stop]``; only its last chunk is looked at anew."""
        return self.count(text[:stop])

    def within(self, text: str, budget: int) -> str:
        """The longest run of whole chunks from the start of ``text`` that costs at most ``budget``."""
        chunks = list(regex.finditer(r"[^\x20\x09-\x0D]+", text))
        fit = bisect_right(self.prefixes(text), budget)
        return text[: chunks[fit - 1].end()] if fit else ""


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048, *,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Null and empty texts have 0 bytes and 0 tokens. Repeated rows are counted
    row by row. The work is one pass over the texts without a shuffle; each task
    remembers a bounded number of words. ``tokenizer_path`` must be readable on
    every executor.
    """
    def make():
        counts = PrefixCounts(tokenizer_path)

        def row(doc_id, text):
            tokens = counts.count(text)
            return doc_id, len(text or b""), tokens, tokens > limit

        return row

    counted = map_texts(docs, make, "id id,n_bytes long,n_tokens long,over_limit boolean",
                        id_col, text_col)
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the word-level vocabulary, against 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "n_bytes", "n_tokens", F.col("over_limit"))
