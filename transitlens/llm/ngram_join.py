"""Joining documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal words count once. MinHash bands put texts into buckets, and the
texts of a bucket are compared with one another. A pair is dropped as soon as the
MinHash values compared so far leave too little probability that it reaches the
threshold. What remains connects texts into candidate groups, and within these
every pair is compared the same way, a step of values at a time, and the survivors
exactly. Large buckets and groups are compared in tiles spread over many tasks;
only counts and one link per text leave a task, so the result grows with the
documents and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import map_texts, read_table, stored
from transitlens.llm.words import WordHashes, spaced_words, window_hashes
from transitlens.session import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
TOLERANCE = 1e-4
BANDS, ROWS = 20, 4
VALUES = BANDS * ROWS
STEP = 16
TILE = 512
PACK = 1000
_COLUMNS = 4096
# Odd factors; the upper half of a product with one of them is a hash function.
FACTORS = [np.uint64(xxhash.xxh64_intdigest(str(k)) | 1) for k in range(VALUES)]


def shingles(text: bytes | None, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    words = hashes.of(spaced_words(text))
    return np.unique(window_hashes(words, min(SHINGLE, max(len(words), 1))))


def minhash(items: np.ndarray) -> np.ndarray:
    """``VALUES`` 32-bit minima of the items under fixed random hash functions."""
    with np.errstate(over="ignore"):
        return np.array([(items * f).min() >> np.uint64(32) for f in FACTORS], np.uint32)


def least_matches(similarity: float, tolerance: float) -> dict[int, int]:
    """Of the first n values, how many must agree for a pair to stay.

    With a uniform prior, the similarity after m agreements in n values has a
    beta distribution; its tail above the threshold is a binomial sum.
    """
    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, i) * similarity ** i * (1 - similarity) ** (n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if chance(m, n) >= tolerance) for n in range(STEP, VALUES + 1, STEP)}


def likely_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray,
                 needed: dict[int, int]) -> np.ndarray:
    """Which of the pairs ``left[a], right[b]`` of MinHash rows may still reach the threshold after all steps."""
    alive, agreed = np.arange(len(a)), np.zeros(len(a), np.int32)
    for n, least in needed.items():
        part = slice(n - STEP, n)
        agreed = agreed + (left[a[alive], part] == right[b[alive], part]).sum(axis=1)
        stay = agreed >= least
        alive, agreed = alive[stay], agreed[stay]
    return alive


def first_likely(sketches: np.ndarray, tile: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """For each row the first row that a chain of likely pairs leads to. ``tile`` as in :func:`linked`.

    A row that a chain has reached is not compared with the rest of its chain, so
    many near copies of one text take few comparisons.
    """
    first, left, split = np.arange(len(sketches)), np.arange(len(sketches)), tile.any()
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            row = reached.pop()
            others = left[tile[left] != tile[row]] if split else left
            near = others[likely_pairs(sketches, sketches, np.full(len(others), row), others, needed)]
            if len(near):
                first[near] = start
                left = left[first[left] != start]
                reached.extend(near)
    return first


def common_items(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of parts of the incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[item] > 1
    owner, item = owner[shared], np.unique(item[shared], return_inverse=True)[1]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, _COLUMNS):
        low, high = np.searchsorted(item, [first, first + _COLUMNS])
        part = np.zeros((len(sets), _COLUMNS), np.float32)
        part[owner[low:high], item[low:high] - first] = 1
        total += part @ part.T
    return total


def linked(sketches: np.ndarray, sets: Callable[[int], np.ndarray], tile: np.ndarray,
           similarity: float, needed: dict[int, int]) -> np.ndarray:
    """Symmetric matrix of links. ``tile`` holds 0 or 1: rows of two blocks are compared across them only."""
    count = len(sketches)
    a, b = np.triu_indices(count, 1)
    if tile.any():
        across = tile[a] != tile[b]
        a, b = a[across], b[across]
    result = np.zeros((count, count), bool)
    keep = np.concatenate([low + likely_pairs(sketches, sketches, a[low:low + 200_000], b[low:low + 200_000], needed)
                           for low in range(0, len(a), 200_000)]) if len(a) else a
    a, b = a[keep], b[keep]
    if len(a):
        used, place = np.unique(np.r_[a, b], return_inverse=True)
        own = [sets(k) for k in used]
        sizes = np.array([len(s) for s in own])
        x, y = place[: len(a)], place[len(a):]
        common = common_items(own)[x, y]
        true = common >= similarity * (sizes[x] + sizes[y] - common) - 1e-6
        result[a[true], b[true]] = result[b[true], a[true]] = True
    return result


def first_linked(links: np.ndarray) -> np.ndarray:
    """For each row the first row that any chain of links leads to."""
    label = np.arange(len(links))
    a, b = np.nonzero(links)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that links lead to, for all ends of ``a``-``b`` edges.

    Every round passes labels along edges and then follows them once more, so
    rounds grow with the logarithm of the longest chain.
    """
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        told = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "label")
        nearest = told.unionAll(labels).groupBy("node").agg(F.min("label").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("label").alias("onward"))
        new = nearest.join(onward, "near").select("node", F.least("near", "onward").alias("label")).checkpoint()
        if not new.exceptAll(labels).take(1):
            return new
        labels = new


def in_tiles(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` dealt so that any two of a ``group`` meet in one task, with the same ``pack``, ``low`` and ``high``.

    ``rows`` has ``text_id`` and the ``size`` of its group. Small groups share a
    pack. Large ones are cut into blocks, and each row is there once for every
    ``other`` block that its own ``block`` is compared with.
    """
    packs = max(1, rows.count() // PACK)
    cut = rows.withColumn("tiles", F.ceil(F.col("size") / TILE).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("text_id"), F.col("tiles")).cast("int"))
    return cut.select(
        "text_id", group, "block", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
        F.when(F.col("tiles") > 1, F.xxhash64(group)).otherwise(F.pmod(F.xxhash64(group), F.lit(packs))).alias("pack")
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def near_duplicates(docs: DataFrame, *, similarity: float = SIMILARITY, tolerance: float = TOLERANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of near copies.

    ``class_id`` is the smallest id that links lead to, ``text_id`` the smallest
    id with the same words and ``n_links`` the number of other texts that reach
    the similarity. Documents without words or id belong to no group: their
    ``class_id`` and ``text_id`` are their own id. Ids must name one text each;
    rows that repeat one count once as a text and each get the same result.

    Bands find a pair at the threshold with a probability of 0.99997 and closer
    ones almost surely; the tolerance bounds what early dropping may lose.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    id_type = docs.schema[id_col].dataType.simpleString()
    needed = least_matches(similarity, tolerance)

    def make():
        hashes = WordHashes()

        def row(doc_id, text):
            words = spaced_words(text)
            if not words:
                return doc_id, None, None
            return doc_id, xxhash.xxh3_128_digest(b" ".join(words)), minhash(shingles(text, hashes)).tobytes()

        return row

    sketched = map_texts(docs, make, "id id,words binary,sketch binary", id_col, text_col).checkpoint()
    texts = sketched.where("id is not null and words is not null").groupBy("words").agg(
        F.min("id").alias("text_id"), F.min("sketch").alias("sketch")).checkpoint()

    width = 4 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", k * width + 1, width)) for k in range(BANDS)])
    placed = texts.select("text_id", F.explode(keys).alias("key"))
    marks = [F.bit_xor(F.xxhash64("text_id", F.lit(k))).alias(f"mark{k}") for k in range(2)]
    # Close copies share most of their buckets; those with the same texts are compared once.
    buckets = placed.groupBy("key").agg(F.count("*").alias("size"), *marks).where("size > 1").groupBy(
        "size", "mark0", "mark1").agg(F.min("key").alias("key")).select("key", "size")
    sketch_of = texts.select("text_id", "sketch")

    def propose(table: pa.Table) -> pa.Table:
        table = table.sort_by("text_id")  # Links of several buckets so lead to the same few texts.
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, VALUES)
        key, tile = table["key"].to_numpy(), (table["block"].to_numpy() > table["other"].to_numpy()).astype(int)
        order, first = np.argsort(key, kind="stable"), np.arange(len(key))
        for rows in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
            first[rows] = rows[first_likely(sketches[rows], tile[rows], needed)]
        tied = np.flatnonzero(first != np.arange(len(key)))
        return pa.table({"a": table["text_id"].take(pa.array(tied)), "b": table["text_id"].take(pa.array(first[tied]))})

    shared = in_tiles(placed.join(buckets, "key").checkpoint(), "key").join(sketch_of, "text_id")
    groups = connected(shared.groupBy("pack", "low", "high").applyInArrow(propose, f"a {id_type}, b {id_type}").distinct())

    sizes = groups.groupBy("label").agg(F.count("*").alias("size"))
    spread = in_tiles(groups.withColumnRenamed("node", "text_id").join(sizes, "label"), "label")
    members = stored(spread.join(sketch_of, "text_id"))
    wanted = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).cast("binary").alias("text"))
    if not sketched.where("id is not null").groupBy("id").count().where("count > 1").isEmpty():
        wanted = wanted.groupBy("text_id").agg(F.first("text").alias("text"))

    def compare(table: pa.Table) -> pa.Table:
        hashes, out = WordHashes(), []
        ids, labels = table["text_id"].to_pylist(), table["label"].to_pylist()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint32).reshape(-1, VALUES)
        own, other = table["block"].to_numpy(), table["other"].to_numpy()
        rows_of: dict[object, list[int]] = {}
        for k in sorted(range(len(ids)), key=ids.__getitem__):
            rows_of.setdefault(labels[k], []).append(k)
        for members_of in rows_of.values():
            rows = np.array(members_of)
            links = linked(sketches[rows], lambda k, rows=rows: shingles(table["text"][int(rows[k])].as_py(), hashes),
                           (own[rows] > other[rows]).astype(int), similarity, needed)
            first = first_linked(links)
            out += [(ids[r], ids[rows[f]], int(n)) for r, f, n in zip(rows, first, links.sum(axis=1), strict=True)]
        a, b, n = zip(*out, strict=True)
        kind = table["text_id"].type
        return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind), "n_links": pa.array(n, pa.int64())})

    compared = members.join(wanted, "text_id").groupBy("pack", "low", "high").applyInArrow(
        compare, f"a {id_type}, b {id_type}, n_links bigint").checkpoint()
    classes = connected(compared).withColumnRenamed("node", "text_id")
    counts = compared.groupBy(F.col("a").alias("text_id")).agg(F.sum("n_links").alias("n_links"))
    grouped = texts.select("words", "text_id").join(classes.join(counts, "text_id"), "text_id", "left")
    return sketched.select("id", "words").join(grouped, "words", "left").select(
        F.col("id").alias(id_col), F.coalesce("label", "text_id", "id").alias("class_id"),
        F.coalesce("text_id", "id").alias("text_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of near copies.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    copies = stored(near_duplicates(docs, id_col=id_col, **options).where(F.col(id_col) != F.col("class_id")).select(id_col))
    repeated = stored(docs.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1").select(id_col))
    kept = docs.join(copies, id_col, "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    one_each = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(one_each.select(*docs.columns))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
