"""Finding credentials in texts.

One pass of an Aho-Corasick automaton over the case-folded text finds the
keywords that every credential with a fixed beginning contains. Regular
expressions are then tried only at those places, and kinds that carry a checksum
must pass it. Long hexadecimal runs have no keyword; a single scan for runs of
the least length finds them.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import map_texts, read_table

KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
                    "ghr_": "github", "npm_": "npm"}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"[a-z]{3}_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """The six closing characters of a checked access token: CRC-32 of its body in base 62."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _BASE62[digit] + out
    return out


class SecretFinder:
    """Finds credential spans as (start, kind index, end) in code points, end exclusive."""

    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for word in (*ASSIGN_WORDS, "akia", *CHECKED_PREFIXES):
            self.keywords.add_word(word, word)
        self.keywords.make_automaton()

    def __call__(self, text: str | None) -> list[tuple[int, int, int]]:
        """All spans by start, then kind; matches of one kind do not overlap. None for null or empty text."""
        if not text:
            return []
        found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        folded = text.encode("ascii", "replace").decode("ascii").lower()
        hits = sorted((end - len(word) + 1, word) for end, word in self.keywords.iter(folded))
        free = dict.fromkeys(KINDS, 0)  # where the next match of each kind may begin
        for start, word in hits:
            if word == "akia":
                kind, match = "access", start >= free["access"] and _ACCESS.match(text, start)
                good = match and match.end() - start >= 20
            elif word in CHECKED_PREFIXES:
                kind = CHECKED_PREFIXES[word]
                match = start >= free[kind] and text.startswith(word, start) and _CHECKED.match(text, start)
                good = match and token_checksum(match[1]) == match[2]
            else:
                kind, match = "assign", start >= free["assign"] and _ASSIGN.match(text, start)
                good = match and len(match[2]) >= 6
            if match:
                free[kind] = match.end()
            if good:
                found.append((start, KINDS.index(kind), match.end()))
        return sorted(found)


def scan_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credential spans of every document.

    Columns: the id; ``n_assign``, ``n_access`` and ``n_hex``; ``base_sha256``, a
    digest of the spans of those three kinds; ``spans``, all spans as
    ``kind:start:end`` joined by commas. A null or empty text has none. One pass
    without a shuffle; repeated rows give repeated results.
    """
    def make():
        find = SecretFinder()

        def row(doc_id, text):
            spans = find(text.decode("utf-8", "replace") if text else None)
            told = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
            base = ",".join(t for t, (_, kind, _) in zip(told, spans, strict=True) if kind < 3)
            counts = [sum(kind == k for _, kind, _ in spans) for k in range(3)]
            return doc_id, *counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(told)

        return row

    return map_texts(docs, make, "id id,n_assign long,n_access long,n_hex long,base_sha256 string,spans string",
                     id_col, text_col).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, *, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Documents with every credential span replaced by ``mask``; other rows and columns are unchanged."""
    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = SecretFinder()
        for texts in batches:
            yield pd.Series([mask_spans(t, find(t), mask) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col)))


def mask_spans(text: str | None, spans: list[tuple[int, int, int]], mask: str) -> str | None:
    """``text`` with each run of overlapping spans replaced by one ``mask``."""
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential spans of all documents."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
