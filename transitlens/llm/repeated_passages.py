"""Removing passages that a document shares with an earlier one.

Documents with the same whole text count once, under their smallest id: all
others lose every window. Two equal windows of words in the rest contain the same
*anchor*: the run of a few words with the smallest hash in the window. Anchors
that stand in one text only rule out most text at once. The rest is cut into
segments, one for each anchor, and equal segments count once. Segments are dealt
to shards by their anchor, so equal windows always meet in one shard. There a
compressed full-text index over the segments tells for every window the smallest
document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.fm_index import FMIndex
from transitlens.llm.tables import read_table, stored
from transitlens.llm.words import WordHashes, spaced_words, window_hashes

WINDOW = 13
ANCHOR = 5
SHARD_SEGMENTS = 50_000


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the text, the place of its anchor; and the hashes of all places."""
    hashes = window_hashes(words, ANCHOR)
    if len(words) < window:
        return np.zeros(0, np.int64), hashes
    views = np.lib.stride_tricks.sliding_window_view(hashes, window - ANCHOR + 1)
    return views.argmin(axis=1) + np.arange(len(views)), hashes


def shard_first_owners(segments: list[np.ndarray], owners: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of each segment, the smallest owner of a segment that has the window."""
    lengths = np.array([len(s) + 1 for s in segments])
    joined = np.concatenate([np.r_[s, np.uint64(0)] for s in segments])
    text = np.unique(joined, return_inverse=True)[1]
    starts = np.cumsum(lengths) - lengths
    counts = lengths - window
    place = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    index = FMIndex(text)
    low, high = index.search(text[place[:, None] + np.arange(window)])
    owner = np.append(np.repeat(owners, lengths)[index.suffixes], owners[:1])
    distinct, number = np.unique(low, return_inverse=True)
    ends = np.zeros(len(distinct), np.int64)
    ends[number] = high
    smallest = np.minimum.reduceat(owner, np.stack([distinct, ends], axis=1).ravel())[::2]
    return np.split(smallest[number], np.cumsum(counts)[:-1])


def covered_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for the first document of every distinct text: ``id`` and ``windows``.

    ``windows`` has the starts of its windows that also stand in a document of
    smaller id, and is null if there are none. ``docs`` has an integer ``id``
    without nulls and ``text``. Every step is stored, so its shuffle files can go
    before the next one starts.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            row, anchor, begin, count = [], [], [], []
            for k, text in enumerate(batch.column(1)):
                places, own = anchors(hashes.of(spaced_words(text.as_py())), window)
                begins = np.flatnonzero(np.diff(places, prepend=-1))
                row.append(np.full(len(begins), k))
                anchor.append(own[places[begins]].view(np.int64))
                begin.append(begins)
                count.append(np.diff(begins, append=len(places)))
            if row:
                own_row = pa.array(np.concatenate(row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own_row), batch.column(2).take(own_row), pa.array(np.concatenate(anchor)),
                     pa.array(np.concatenate(begin), pa.int32()), pa.array(np.concatenate(count), pa.int32())],
                    names=["id", "mark", "anchor", "begin", "count"])

    texts = docs.select("id", F.col("text").cast("binary").alias("text"))
    first = stored(texts.groupBy(F.sha2(F.coalesce("text", F.lit(b"")), 256)).agg(F.min("id").alias("id")).select("id").distinct())
    placed = stored(texts.select("id", "text", F.xxhash64("text").alias("mark")).mapInArrow(
        find, "id bigint, mark bigint, anchor bigint, begin int, count int"))
    shared = stored(placed.groupBy("anchor").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where(
        "low < high").select("anchor"))
    wanted = stored(placed.drop("mark").join(shared, "anchor").join(first, "id", "left_semi").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "begin", "count")).alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(*(batch.column(k) for k in range(3)), strict=True):
                words = spaced_words(text.as_py())
                number = doc_id.as_py()
                for anchor, begin, count in zip(*(f.to_pylist() for f in places.values.flatten()), strict=True):
                    rows.append((number, begin, anchor, b" ".join(words[begin: begin + count + window - 1])))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=True)],
                names=["id", "start", "anchor", "words"])

    segments = stored(texts.join(wanted, "id").select("id", "text", "places").mapInArrow(
        cut, "id bigint, start int, anchor bigint, words binary"))
    distinct = segments.groupBy("anchor", "words").agg(F.min("id").alias("owner"))
    shards = max(1, segments.count() // SHARD_SEGMENTS)

    def search(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        segments = table["words"].to_pylist()
        owners = shard_first_owners([hashes.of(s.split()) for s in segments], table["owner"].to_numpy(), window)
        return pa.table({"segment": pa.array([hashlib.md5(s).digest() for s in segments], pa.binary()),
                         "owners": pa.array(owners, pa.list_(pa.int64()))})

    searched = distinct.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        search, "segment binary, owners array<bigint>")
    repeated = segments.select("id", "start", F.unhex(F.md5("words")).alias("segment")).join(searched, "segment").select(
        "id", F.filter(F.transform("owners", lambda o, k: F.when(o < F.col("id"), F.col("start") + k)),
                       lambda k: k.isNotNull()).alias("own"))
    windows = repeated.where(F.size("own") > 0).groupBy("id").agg(F.flatten(F.collect_list("own")).alias("windows"))
    return stored(first.join(windows, "id", "left"))


def covered_words(windows: list[int] | None, count: int, window: int) -> np.ndarray:
    """Which of ``count`` words lie in one of the windows."""
    change = np.zeros(count + 1, np.int64)
    if windows is not None and len(windows):
        np.add.at(change, windows, 1)
        np.add.at(change, np.asarray(windows) + window, -1)
    return np.cumsum(change[:-1]) > 0


def without_repeated_passages(docs: DataFrame, *, window: int = WINDOW, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """What is left of every document once windows that stand in a document of smaller id are gone.

    Columns: the id, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by spaces. All documents are judged as they came. Null and short texts
    lose nothing; rows without an id neither lose words nor take them from
    others. Ids are integers and name one text each.
    """
    named = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    windows = covered_windows(named.where("id is not null"), window).withColumn("first", F.lit(True))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, copy in zip(*(batch.column(k) for k in (1, 2, 3)), strict=True):
                words = spaced_words(text.as_py())
                if copy.as_py() and len(words) >= window:
                    gone = np.ones(len(words), bool)
                else:
                    gone = covered_words(starts.values.to_numpy() if starts.is_valid else None, len(words), window)
                rows.append((len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone, strict=True) if not g)))
            counts, removed, kept = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                names=["id", "n_words", "n_removed", "kept"])

    joined = named.join(windows, "id", "left").select(
        "id", F.col("text").cast("binary").alias("text"), "windows",
        (F.col("id").isNotNull() & F.col("first").isNull()).alias("copy"))
    return joined.mapInArrow(keep, "id bigint, n_words bigint, n_removed bigint, kept binary").select(
        F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 13 words and more in all documents, with a digest of what is left."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
