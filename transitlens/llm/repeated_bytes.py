"""Removing long byte strings that stand more than once in a corpus.

Every window of the given size has an *anchor*: its run of a few bytes with the
smallest hash. Equal windows have the same anchor at the same place. Anchors that
stand in one place only rule out most text at once. The rest is cut into segments,
one for each anchor, and equal segments count once.

Suffixes that begin at the anchors are then merge-sorted across the cluster. Each
task sorts its own suffixes and sends them as front-coded runs to shards chosen by
anchor, where a loser tree merges the runs without comparing known prefixes again.
What neighbours in that order share to the right of the anchor, and to its left in
a second order, tells which windows are equal.

An anchor with very many different surroundings would overfill its shard, so its
windows are compared one by one instead, by their digests in a plain grouping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.suffix_runs import LoserTree, common_prefix, front_code, front_decode
from transitlens.llm.tables import read_table, stored

WINDOW = 200
SHARD_SEGMENTS = 50_000
HOT_ANCHOR_SEGMENTS = 200_000
_SCAN_BYTES = 1_000_000
_RUN_SEGMENTS = 50_000
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2 ** 64)


def anchor_size(window: int) -> int:
    return max(1, window // 5)


class Anchors:
    """Finds the anchor of every window in byte arrays."""

    def __init__(self, window: int):
        self.window, self.size = window, anchor_size(window)
        self.power = self.back = np.ones(1, np.uint64)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """A hash of the ``size`` bytes from each place on."""
        if len(self.power) < len(data):
            self.power, self.back = (np.cumprod(np.r_[np.uint64(1), np.full(2 * len(data), b, np.uint64)]) for b in (_BASE, _BACK))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.power[:len(data)], out=sums[1:])
        found = (sums[self.size:] - sums[:-self.size]) * self.back[:len(data) - self.size + 1]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(29))

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the place of its anchor, the leftmost if it stands there twice; and the hashes of all places."""
        with np.errstate(over="ignore"):
            hashes = self._hashes(data)
        span, count = self.window - self.size + 1, len(hashes)
        ranks = np.full(-(-count // span) * span, np.iinfo(np.uint64).max, np.uint64)
        ranks[:count] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(count, dtype=np.uint64)
        blocks = ranks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:count - span + 1], ahead[span - 1:count])
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _find(window: int):
    """Segments of texts: ``mark``, ``anchor``, ``begin``, ``count`` of windows, and ``lead``, bytes before the anchor."""
    def scan(anchors: Anchors, marks: list[bytes], texts: list[bytes]) -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes) - sizes
        places, hashes = anchors(np.frombuffer(b"".join(texts), np.uint8))
        counts = sizes - window + 1
        inside = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        own = places[inside]
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        text = np.searchsorted(starts, inside[begins], "right") - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(marks, pa.binary()).take(pa.array(text)), pa.array(hashes[own[begins]].view(np.int64)),
             pa.array(inside[begins] - starts[text]), pa.array(np.diff(begins, append=len(own)), pa.int32()),
             pa.array(own[begins] - inside[begins], pa.int32())],
            names=["mark", "anchor", "begin", "count", "lead"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(window)
        for batch in batches:
            marks, texts, size = [], [], 0
            for mark, text in zip(batch.column(0), batch.column(1), strict=True):
                marks.append(mark.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= _SCAN_BYTES:
                    yield scan(anchors, marks, texts)
                    marks, texts, size = [], [], 0
            if texts:
                yield scan(anchors, marks, texts)
    return run


def _cut(window: int):
    """The bytes of each segment listed in ``places``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mark, text, places in zip(*(batch.column(k) for k in range(3)), strict=True):
                data = text.as_py()
                anchor, begin, count, lead = places.values.flatten()
                pieces = [data[b:b + c + window - 1] for b, c in zip(begin.to_pylist(), count.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([mark.as_py()] * len(pieces), pa.binary()), begin, anchor, lead, pa.array(pieces, pa.binary()),
                     pa.array([hashlib.md5(p).digest() for p in pieces], pa.binary())],
                    names=["mark", "begin", "anchor", "lead", "bytes", "segment"])
    return run


def _sorted_runs(shards: int):
    """Segments as sorted runs, one row for each shard: suffixes from the anchor on front-coded, and what is before them."""
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0], r[1]))
        bounds = np.flatnonzero(np.diff([r[0] for r in rows], prepend=-1, append=-1)).tolist()
        runs = []
        for low, high in zip(bounds, bounds[1:], strict=False):
            shard, suffixes, before, copies, segment = zip(*rows[low:high], strict=True)
            runs.append((shard[0], *front_code(suffixes), before, copies, segment))
        types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*runs, strict=True), types, strict=True)],
                                          names=["shard", "shared", "rest", "before", "copies", "segment"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for anchor, lead, data, copies, segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append((anchor % shards, data[lead:], data[:lead], copies, segment))
            if len(rows) >= _RUN_SEGMENTS:
                yield flush(rows)
                rows = []
        if rows:
            yield flush(rows)
    return run


def _classes(shared: np.ndarray, least: int) -> np.ndarray:
    """For sorted strings, the number of the first one that shares ``least`` bytes with each."""
    return np.maximum.accumulate(np.where(shared < least, np.arange(len(shared)), 0))


def repeated_windows(suffixes: list[bytes], shared: np.ndarray, before: list[bytes], window: int) -> np.ndarray:
    """Which windows of sorted segments stand in another one: row for the segment, column for bytes before the anchor.

    ``suffixes`` are sorted and ``shared`` tells what each has in common with the
    one before; ``before`` are the bytes that precede each suffix in its segment.
    """
    lead, after = np.array([len(b) for b in before]), np.array([len(s) for s in suffixes])
    backwards = [b[::-1] for b in before]
    order = sorted(range(len(before)), key=backwards.__getitem__)
    left = np.array([0, *(common_prefix(backwards[a], backwards[b]) for a, b in zip(order, order[1:], strict=False))])
    order = np.array(order)
    out = np.zeros((len(before), int(lead.max()) + 1), bool)
    for ahead in range(out.shape[1]):
        inside = np.flatnonzero((lead >= ahead) & (after >= window - ahead))
        if len(inside) > 1:
            same_left = np.empty(len(order), np.int64)
            same_left[order] = _classes(left, ahead)
            key = same_left[inside] * len(order) + _classes(shared, window - ahead)[inside]
            _, number, count = np.unique(key, return_inverse=True, return_counts=True)
            out[inside, ahead] = count[number] > 1
    return out


def _merge(window: int):
    """Sorted runs of one shard to ``segment`` and ``windows``, a bit for each of its windows that is repeated."""
    def run(table: pa.Table) -> pa.Table:
        shared, rest, before, copies, segment = (table[c].to_pylist() for c in ("shared", "rest", "before", "copies", "segment"))
        runs = [(front_decode(s, r), s) for s, r in zip(shared, rest, strict=True)]
        order = list(LoserTree(runs))
        found = repeated_windows([runs[r][0][k] for r, k, _ in order], np.array([s for _, _, s in order]),
                                 [before[r][k] for r, k, _ in order], window)
        bits = []
        for (r, k, _), row in zip(order, found, strict=True):
            lead = len(before[r][k])
            count = lead + len(runs[r][0][k]) - window + 1
            own = row[lead::-1][:count]
            bits.append(np.packbits(np.ones(count, bool) if copies[r][k] > 1 else own).tobytes() if copies[r][k] > 1 or own.any() else None)
        return pa.table({"segment": pa.array([segment[r][k] for r, k, _ in order], pa.binary()), "windows": pa.array(bits, pa.binary())})
    return run


def _single_windows(window: int):
    """``segment``, ``place``, ``copies`` and ``digest`` of every window of the segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, copies, segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                count = len(data) - window + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment] * count, pa.binary()), pa.array(np.arange(count)), pa.array(np.full(count, copies)),
                     pa.array([hashlib.md5(data[k:k + window]).digest() for k in range(count)], pa.binary())],
                    names=["segment", "place", "copies", "digest"])
    return run


def _repeated_in_hot(hot: DataFrame, window: int) -> DataFrame:
    """As :func:`_merge`, for segments of anchors that are too frequent for one shard."""
    windows = stored(hot.select("bytes", "copies", "segment").mapInArrow(
        _single_windows(window), "segment binary, place bigint, copies bigint, digest binary"))
    repeated = windows.groupBy("digest").agg(F.sum("copies").alias("all")).where(F.col("all") > 1)

    def pack(places: list[int]) -> bytes:
        bits = np.zeros(max(places) + 1, bool)
        bits[places] = True
        return np.packbits(bits).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(p) for p in batch.column(1).to_pylist()], pa.binary())],
                                             names=["segment", "windows"])

    return windows.join(repeated, "digest", "left_semi").groupBy("segment").agg(F.collect_list("place").alias("places")).mapInArrow(
        packed, "segment binary, windows binary")


def repeated_places(texts: DataFrame, *, window: int = WINDOW, shard_segments: int = SHARD_SEGMENTS,
                    hot_anchor_segments: int = HOT_ANCHOR_SEGMENTS) -> DataFrame:
    """``mark`` and ``found`` of each text with a repeated window: places and bits of its windows.

    ``texts`` has ``mark``, a digest, and ``text`` as bytes, maybe with copies. A
    text that stands more than once has a place of -1.
    """
    long = texts.where(F.octet_length("text") >= window)
    placed = stored(long.select("mark", "text").mapInArrow(
        _find(window), "mark binary, anchor bigint, begin bigint, count int, lead int"))
    place = F.struct("mark", "begin")
    shared = stored(placed.groupBy("anchor").agg(
        F.min(place).alias("low"), F.max(place).alias("high")).where("low < high").select("anchor"))
    wanted = stored(placed.join(shared, "anchor").groupBy("mark").agg(
        F.collect_set(F.struct("anchor", "begin", "count", "lead")).alias("places")))
    once = long.groupBy("mark").agg(F.first("text").alias("text"))
    segments = stored(once.join(wanted, "mark").select("mark", "text", "places").mapInArrow(
        _cut(window), "mark binary, begin bigint, anchor bigint, lead int, bytes binary, segment binary"))
    distinct = stored(segments.groupBy("segment").agg(
        F.first("anchor").alias("anchor"), F.first("lead").alias("lead"), F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies")))
    hot = stored(distinct.groupBy("anchor").count().where(F.col("count") > hot_anchor_segments).select("anchor"))
    shards = max(1, distinct.count() // shard_segments)
    runs = distinct.join(hot, "anchor", "left_anti").select("anchor", "lead", "bytes", "copies", "segment").mapInArrow(
        _sorted_runs(shards), "shard bigint, shared array<int>, rest array<binary>, before array<binary>, "
                              "copies array<bigint>, segment array<binary>")
    found = runs.groupBy("shard").applyInArrow(_merge(window), "segment binary, windows binary").where("windows is not null")
    if not hot.isEmpty():
        found = found.unionByName(_repeated_in_hot(distinct.join(hot, "anchor", "left_semi"), window))
    copies = placed.where("begin = 0").groupBy("mark").count().where(F.col("count") > 1).select(
        "mark", F.lit(-1).cast("bigint").alias("begin"), F.lit(None).cast("binary").alias("windows"))
    return stored(segments.select("mark", "begin", "segment").join(found, "segment").select("mark", "begin", "windows").unionByName(
        copies).groupBy("mark").agg(F.collect_list(F.struct("begin", "windows")).alias("found")))


def covered_bytes(found: list[dict] | None, size: int, window: int) -> np.ndarray:
    """Which of a text's bytes lie in a repeated window."""
    change = np.zeros(size + 1, np.int32)
    for part in found or ():
        if part["begin"] < 0:
            return np.ones(size, bool)
        starts = part["begin"] + np.flatnonzero(np.unpackbits(np.frombuffer(part["windows"], np.uint8)))
        change[starts] += 1
        change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def without_repeated_bytes(docs: DataFrame, *, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                           **options) -> DataFrame:
    """What is left of every document once all strings of ``window`` bytes that stand twice or more are gone.

    Every copy goes, also within one document; overlapping ones count too. Columns:
    the id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken stretches removed) and
    ``kept``, the other UTF-8 bytes. Null counts as an empty text, which loses
    nothing. Rows may repeat or lack an id: each row is a document of its own.
    Other options are those of :func:`repeated_places`.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).alias("id"), data.alias("text"), F.unhex(F.md5(data)).alias("mark"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                own = text.as_py()
                if not found.is_valid:
                    rows.append((len(own), 0, 0, own))
                    continue
                gone = covered_bytes(found.as_py(), len(own), window)
                spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
                rows.append((len(own), int(gone.sum()), spans, np.frombuffer(own, np.uint8)[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(repeated_places(texts.select("mark", "text"), window=window, **options), "mark", "left").select(
        "id", "text", "found").mapInArrow(
        keep, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_col)


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of 200 bytes and more that stand twice in all documents, with a digest of what is left."""
    return without_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
