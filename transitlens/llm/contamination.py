"""Finding benchmark passages in documents by suffix arrays.

The documents of a task's batch form a shard. Its suffixes that begin with a few
words found together in the benchmark are sorted into a suffix array, and every
benchmark suffix is looked up in it by binary search. Neighbouring hits join into
the longest verbatim matches. All other suffixes cannot match and are left out
of the array, so its size follows the matches and not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import read_table, stored
from transitlens.llm.words import plain_words

WINDOW = 13
BLOCK_BYTES = 16_000_000
_HEAD = 4
_MATCH = pa.struct([("item_id", pa.string()), ("doc_start", pa.int64()),
                    ("item_start", pa.int64()), ("n_words", pa.int64())])


class BenchmarkSuffixes:
    """The suffixes of benchmark texts that can match: one for each window, by window length.

    A text of fewer than ``window`` words is one window; an empty one has none.
    """

    def __init__(self, items: list[tuple[str, bytes | None]], window: int):
        self.ids, self.vocabulary, by_length = [], {}, {}
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], ">u4")
            size = min(window, len(words))
            rows = np.lib.stride_tricks.sliding_window_view(numbers, size)
            by_length.setdefault(size, []).append((len(self.ids), rows))
            self.ids.append(item_id)
        self.lengths = {}
        for size, parts in by_length.items():
            rows = np.concatenate([r for _, r in parts])
            item = np.concatenate([np.full(len(r), i) for i, r in parts])
            start = np.concatenate([np.arange(len(r)) for _, r in parts])
            heads = np.unique(_heads(rows[:, : min(size, _HEAD)].astype(np.uint64).T))
            self.lengths[size] = _keys(rows), item, start, heads


def _heads(columns: np.ndarray) -> np.ndarray:
    """One number for the first few words of each suffix; ``columns`` has the k-th words of all."""
    with np.errstate(over="ignore"):
        total = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            total = total * np.uint64(0x9E3779B97F4A7C15) + column
        return total


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian word numbers as byte strings, which sort as the word sequences do."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each interval low..high its number, and each place in it."""
    counts = high - low
    owner = np.repeat(np.arange(len(low)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + low[owner]


def shard_matches(numbers: np.ndarray, tests: BenchmarkSuffixes) -> np.ndarray:
    """Longest matches in a shard as rows (start, item, start in item, words).

    ``numbers`` holds the benchmark's word numbers of all documents, with a 0 for
    other words and between documents.
    """
    found = []
    for size, (keys, item, start, heads) in tests.lengths.items():
        count = len(numbers) - size + 1
        if count <= 0:
            continue
        known = np.flatnonzero(numbers[:count])
        for k in range(1, size):
            known = known[numbers[known + k] != 0]
        head = _heads(np.array([numbers[known + k] for k in range(min(size, _HEAD))], np.uint64))
        place = np.minimum(np.searchsorted(heads, head), len(heads) - 1)
        suffixes = known[heads[place] == head]
        texts = _keys(numbers[suffixes[:, None] + np.arange(size)])
        order = np.argsort(texts, kind="stable")
        texts, suffixes = texts[order], suffixes[order]
        test, at = _expand(np.searchsorted(texts, keys, "left"), np.searchsorted(texts, keys, "right"))
        at, owner, first = suffixes[at], item[test], start[test]
        order = np.lexsort((at, at - first, owner))
        at, owner, first = at[order], owner[order], first[order]
        if not len(at):
            continue
        begins = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(first) != 1) | (np.diff(owner) != 0)])
        lengths = np.diff(np.r_[begins, len(at)]) + size - 1
        found.append(np.stack([at[begins], owner[begins], first[begins], lengths], axis=1))
    rows = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return rows[np.argsort(rows[:, 0], kind="stable")]


def _scan(texts: DataFrame, tests: BenchmarkSuffixes) -> DataFrame:
    """The matches of every row of ``texts``, which has ``id``, ``text`` and a ``row`` number that is passed on."""
    shared = texts.sparkSession.sparkContext.broadcast(tests)
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = shared.value
        number = suffixes.vocabulary.get
        names = np.array(suffixes.ids, object)
        for batch in batches:
            parts, sizes = [], []
            for text in batch.column(1):
                words = plain_words(text.as_py())
                row = np.zeros(len(words) + 1, np.uint32)
                row[:-1] = np.fromiter(map(number, words, repeat(0)), np.uint32, len(words))
                parts.append(row)
                sizes.append(len(words))
            bounds = np.r_[0, np.cumsum([len(p) for p in parts])].astype(np.int64)
            rows = shard_matches(np.concatenate(parts) if parts else np.zeros(0, np.uint32), suffixes)
            doc = np.searchsorted(bounds, rows[:, 0], "right") - 1
            matches = pa.StructArray.from_arrays(
                [pa.array(names[rows[:, 1]], pa.string()), pa.array(rows[:, 0] - bounds[doc]),
                 pa.array(rows[:, 2]), pa.array(rows[:, 3])], fields=list(_MATCH))
            offsets = np.searchsorted(doc, np.arange(len(parts) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)],
                names=["id", "row", "n_words", "matches"])

    return texts.select("id", "text", "row").mapInArrow(
        run, f"id {id_type}, row bigint, n_words long, "
             "matches array<struct<item_id:string,doc_start:bigint,item_start:bigint,n_words:bigint>>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns ``id``, ``n_words`` and ``matches``: every passage a document shares with a benchmark text.

    A match has the item's id as text, its first word in both texts and its
    length of at least ``window`` words, or the whole item if that is shorter.
    Null and empty texts have no words and match nothing.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``, one
    pass over the documents for each. A benchmark within one block needs no
    shuffle at all. Beyond it, the texts are stored with a number for each row, so
    that repeated rows and rows without an id stay apart. Every row gives one result.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes) or 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    texts, scans = stored(texts) if blocks > 1 else texts, []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        tests = BenchmarkSuffixes([(r["item"], r["text"]) for r in own.collect()], window)
        scans.append(_scan(texts, tests))
    if blocks == 1:
        return scans[0].drop("row")
    union = scans[0]
    for scan in scans[1:]:
        union = union.unionAll(scan)
    return union.groupBy("row").agg(F.first("id").alias("id"), F.max("n_words").alias("n_words"),
                                    F.flatten(F.collect_list("matches")).alias("matches")).drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """How much of each document is benchmark text.

    ``n_hit`` counts words inside any match, ``n_items`` the items matched and
    ``items_sha256`` digests their ids. A document is ``contaminated`` if at
    least a twentieth of its words are hit. Options as in :func:`benchmark_matches`.
    """
    words = F.transform("matches", lambda m: F.sequence(m["doc_start"], m["doc_start"] + m["n_words"] - 1))
    items = F.array_sort(F.array_distinct(F.filter(F.col("matches.item_id"), lambda i: i.isNotNull())))
    hit = benchmark_matches(docs, benchmark, id_col=id_col, **options).select(
        F.col("id").alias(id_col), "n_words",
        F.size(F.array_distinct(F.flatten(words))).cast("long").alias("n_hit"), items.alias("items"))
    return hit.select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the contaminated ones."""
    found = contamination(docs, benchmark, id_col=id_col, **options).where("contaminated").select(id_col)
    return docs.join(stored(found), id_col, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents, in windows of 13 words."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
