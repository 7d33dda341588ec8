"""Drawing documents that resemble a target collection.

Each word and each run of words falls into one of a fixed number of buckets by
its CRC-32. A bucket that is more frequent in the target than in the documents
speaks for the documents that have it; random noise on top of the average gain
turns a plain ranking into a weighted draw without replacement.

CRCs of word runs are never computed from their bytes. One scan over the words,
joined by single spaces, notes the running CRC after every word. The CRC of any
run then follows from two of them: the earlier one, shifted by the run's length
as a polynomial over GF(2), cancels everything before the run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.ranking import global_row_number
from transitlens.llm.tables import read_table, stored
from transitlens.llm.words import plain_words

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
# Words of several documents are scanned together, about this many at a time.
_SCAN_WORDS = 300_000


class CrcShifts:
    """``shift(crc, n)`` is what ``crc`` turns into when ``n`` more bytes follow, whatever they are.

    The CRC of A followed by B is ``shift(crc(A), len(B)) ^ crc(B)``. Shifting is
    linear, so a table for each byte of the CRC and each power of two is enough.
    """

    def __init__(self):
        lanes = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        zero = zlib.crc32(b"\0")
        self.tables = [np.array([[zlib.crc32(b"\0", int(v)) ^ zero for v in lane] for lane in lanes], np.uint32)]

    @staticmethod
    def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
        return (table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255]
                ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24])

    def __call__(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        out = crcs.copy()
        for bit in range(int(lengths.max(initial=0)).bit_length()):
            if bit == len(self.tables):
                self.tables.append(self._apply(self.tables[-1], self.tables[-1]))
            chosen = np.flatnonzero((lengths >> bit) & 1)
            out[chosen] = self._apply(self.tables[bit], out[chosen])
        return out


def run_crcs(texts: list[list[bytes]], longest: int, shift: CrcShifts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For run lengths 1 to ``longest``: the CRC-32 of every run of that many words, and the text it is in.

    A run's words are joined by one space. Runs never cross texts.
    """
    words = [w for text in texts for w in text]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not words:
        return
    ends = np.fromiter(accumulate(words, lambda crc, w: zlib.crc32(w, zlib.crc32(b" ", crc)), initial=0),
                       np.uint32, len(words) + 1)
    one = np.ones(len(words), np.int64)
    starts = shift(ends[:-1], one) ^ np.uint32(zlib.crc32(b" "))
    places = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)]
    for size in range(1, min(longest, len(words)) + 1):
        count = len(words) - size + 1
        whole = np.flatnonzero(owner[:count] == owner[size - 1:])
        lengths = places[whole + size] - places[whole] - 1
        yield ends[whole + size] ^ shift(starts[whole], lengths), owner[whole]


def _scans(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of a batch's texts, in lists of neighbouring texts of bounded size."""
    texts, size = [], 0
    for text in column:
        texts.append(plain_words(text.as_py()))
        size += len(texts[-1])
        if size >= _SCAN_WORDS:
            yield texts
            texts, size = [], 0
    yield texts


def bucket_counts(docs: DataFrame, *, text_col: str = "text", longest: int = LONGEST_RUN,
                  buckets: int = BUCKETS) -> DataFrame:
    """How often runs of 1 to ``longest`` words fall into each bucket: ``bucket`` and ``n``.

    Each task sends one count per bucket, however many documents it reads.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift, total = CrcShifts(), np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in _scans(batch.column(0)):
                for crcs, _ in run_crcs(texts, longest, shift):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket bigint, n bigint").groupBy(
        "bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, *, text_col: str = "text", target_text_col: str = "text",
                 longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """What each bucket adds to a document's weight: thousandths of the log ratio of its shares, rounded down.

    Every bucket counts one more run than it has, so none is without a share.
    Only the ``buckets`` numbers reach the driver.
    """
    def counts(table: DataFrame, column: str) -> np.ndarray:
        out = np.zeros(buckets, np.int64)
        for row in bucket_counts(table, text_col=column, longest=longest, buckets=buckets).collect():
            out[row["bucket"]] = row["n"]
        return out

    own, wanted = counts(docs, text_col), counts(target, target_text_col)
    ratio = (wanted + 1.0) * (own.sum() + buckets) / ((own + 1.0) * (wanted.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, *, id_col: str = "doc_id", text_col: str = "text",
                     longest: int = LONGEST_RUN) -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` of each document.

    The weight is the mean gain of all word runs, rounded down; 0 without words.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = CrcShifts()
        for batch in batches:
            parts = []
            for texts in _scans(batch.column(1)):
                rows = np.zeros((3, len(texts)), np.int64)
                rows[0] = [len(t) for t in texts]
                for crcs, owner in run_crcs(texts, longest, shift):
                    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                    sums = np.r_[0, np.cumsum(gains[crcs % len(gains)])]
                    rows[1] += np.diff(bounds)
                    rows[2] += sums[bounds[1:]] - sums[bounds[:-1]]
                rows[2] //= np.maximum(rows[1], 1)
                parts.append(rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, np.concatenate(parts, axis=1))],
                                             names=["id", "n_words", "n_features", "weight"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        weigh, f"id {id_type}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS,
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, those like ``target`` more often.

    Columns: the id, ``n_features``, ``weight``, ``score`` (weight plus noise that
    depends on ``seed`` and the id alone) and ``rank``, null if not drawn. Documents
    of fewer than ``least_words`` words are never drawn and do not count for
    ``percent``. Null and empty texts have no features and weight 0, a null id
    counts as an empty one, and repeated rows are drawn one by one. Texts are read
    twice, once to count all buckets and once to weigh, and never stored.
    """
    gains = bucket_gains(docs, target, text_col=text_col, target_text_col=target_text_col, longest=longest, buckets=buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    weights = stored(document_weights(docs, gains, id_col=id_col, text_col=text_col, longest=longest).withColumn(
        "score", (F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).cast("bigint")))
    fit = F.col("n_words") >= least_words
    drawn = weights.where(fit).count() * percent // 100
    order = [fit.desc(), F.col("score").desc(), F.col(id_col).asc()]
    return global_row_number(weights, order, "rank").select(
        id_col, "n_features", "weight", "score", F.when(fit & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
