"""Mixing sources to target weights by a low-discrepancy schedule.

Each source is a line of shuffled documents cut into blocks of about equal
numbers of words. Its target says how many blocks the mix takes from it. All
wanted blocks fill consecutive slots of a range, source after source, and the
slots are played in van der Corput order: the order of their numbers with the
bits reversed. Every source is so spread evenly over the whole mix. The n-th
slot of a source takes its n-th block and starts again after the last one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.ranking import global_row_number
from transitlens.llm.columns import SPACED_WORD, spaced_words
from transitlens.llm.tables import read_table, stored
from transitlens.session import shared_dir

WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
BLOCK_WORDS = 1000
_SHUFFLE_BITS = 40
_BUCKET_ROWS = 20_000
_SLOTS_PER_ROW = 4096


def running_total(rows: DataFrame, group: str, order: str, bits: int, value: Column, name: str, *ties: str) -> DataFrame:
    """Adds the sum of ``value`` over earlier rows of the group, by ``order``, an even spread of ``bits`` bits.

    Rows are summed in buckets of the order first, so that a group with most of
    all rows is still spread over many tasks.
    """
    buckets = max(8, math.ceil(math.log2(max(1, rows.count() / _BUCKET_ROWS))) + 1)
    placed = rows.withColumn("__bucket", F.shiftright(F.col(order), max(0, bits - buckets))).withColumn("__value", value)
    earlier = Window.partitionBy(group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(group, "__bucket").agg(F.sum("__value").alias("__sum")).select(
        group, "__bucket", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    own = Window.partitionBy(group, "__bucket").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("__own", F.coalesce(F.sum("__value").over(own), F.lit(0))).join(
        before, [group, "__bucket"]).withColumn(name, F.col("__before") + F.col("__own")).drop(
        "__bucket", "__value", "__own", "__before")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words wanted of each source: ``source``, ``source_size``, ``number`` and ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the size of all documents. None gives more than ``most_passes`` times its
    size; what it leaves is shared by weight among the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.array(*map(F.lit, weights))[((F.col("number") - 1) % len(weights)).cast("int")]
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()], "number").withColumn("weight", weight)
    most = most_passes * F.col("source_size")
    rate, total = -1.0, ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    while True:  # words per weight; rises until no further source reaches its most
        full = most <= F.lit(rate) * F.col("weight")
        taken, shared = ranked.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                   F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))).first()
        higher = (total - taken) / shared if shared else rate
        if higher <= rate:
            break
        rate = higher
    return ranked.withColumn("target", F.least(most.cast("double"), F.lit(max(rate, 0.0)) * F.col("weight"))).drop("weight")


def _blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Adds the wanted words, the number of blocks, the size of the shorter ones, how many are a word longer, and slots."""
    cut = sources.where("source_size > 0").withColumns({
        "goal": F.round("target").cast("long"),
        "blocks": F.greatest(F.round(F.col("source_size") / block_words).cast("long"), F.lit(1))})
    cut = cut.withColumns({"short": F.expr("source_size div blocks"), "longer": F.col("source_size") % F.col("blocks")})
    rest = F.col("goal") % F.col("source_size")
    return cut.withColumn("slots", F.expr("goal div source_size") * F.col("blocks") + F.when(
        rest > 0, _block_of(rest - 1) + 1).otherwise(0))


def _block_of(place: Column) -> Column:
    """The block that holds a word of the source's line."""
    long_part = F.col("longer") * (F.col("short") + 1)
    return F.when(place < long_part, F.floor(place / (F.col("short") + 1))).otherwise(
        F.col("longer") + F.floor((place - long_part) / F.greatest(F.col("short"), F.lit(1)))).cast("long")


def _block_start(block: Column) -> Column:
    return block * F.col("short") + F.least(block, F.col("longer"))


def mix_schedule(sizes: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``place`` in it, ``number`` of the source, ``row``, ``first_word`` and ``n_words``.

    ``sizes`` has ``row`` (a unique number), ``order_key``, ``source`` and ``size``.
    The mix is in the order of ``slot``, then ``place``.
    """
    cut = _blocks(sources, block_words).checkpoint()
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.select("number", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("offset"))
    total = cut.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    bits = max(1, int(total).bit_length())
    runs = cut.join(offsets, "number").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(slots - 1) div {_SLOTS_PER_ROW}"))).alias("run"))
    first = F.col("run") * _SLOTS_PER_ROW
    slots = runs.where("slots > 0").repartition("number", "run").withColumn("__n", F.explode(F.sequence(
        first, F.least(first + _SLOTS_PER_ROW, F.col("slots")) - 1))).withColumn(
        "slot", F.conv(F.reverse(F.lpad(F.bin(F.col("offset") + F.col("__n")), bits, "0")), 2, 10).cast("long"))
    ranked = running_total(slots, "number", "slot", bits, F.lit(1), "rank")
    pass_start = F.expr("rank div blocks") * F.col("source_size")
    block = F.col("rank") % F.col("blocks")
    taken = ranked.select("number", "slot", block.alias("block"), F.least(
        _block_start(block + 1), F.col("goal") - pass_start).alias("__stop"))

    shuffled = sizes.where("size > 0").join(cut, sizes["source"].eqNullSafe(cut["source"])).select(
        "row", "size", "number", "short", "longer",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "order_key"), 64 - _SHUFFLE_BITS).alias("__order"))
    lined = running_total(shuffled, "number", "__order", _SHUFFLE_BITS, F.col("size"), "start", "size", "row")
    last = F.col("start") + F.col("size") - 1
    pieces = lined.withColumn("block", F.explode(F.sequence(_block_of(F.col("start")), _block_of(last)))).select(
        "number", "block", "row", "start", F.greatest("start", _block_start(F.col("block"))).alias("__from"),
        F.least(last + 1, _block_start(F.col("block") + 1)).alias("__to"))
    return pieces.join(taken, ["number", "block"]).where("__from < __stop").select(
        "slot", F.col("__from").alias("place"), "number", "row", (F.col("__from") - F.col("start")).alias("first_word"),
        (F.least("__to", "__stop") - F.col("__from")).alias("n_words"))


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """How much of each document the mix takes.

    Columns: the id, ``size`` in words, ``source_size`` and ``target`` of its
    source and ``taken``, the words taken with repeats. Null and empty texts have
    size 0 and give nothing; a null source is a source of its own. The same rows
    give the same result, also in another order.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).alias("order_key"), F.col(source_col).alias("source"),
        F.size(spaced_words(F.col(text_col))).cast("long").alias("size")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    sources = source_targets(sizes).checkpoint()
    taken = mix_schedule(sizes, sources, block_words, seed).groupBy("row").agg(F.sum("n_words").alias("taken"))
    own = sources.select(F.col("source").alias("__source"), "source_size", "target")
    return sizes.join(taken, "row", "left").join(own, F.col("source").eqNullSafe(F.col("__source"))).select(
        F.col("order_key").alias(id_col), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix itself: ``docs`` repeated and cut as their sources' targets want it.

    Each row is a piece of a document, with its columns and the piece as text. The
    mix is in the order of the added columns ``mix_slot`` and ``mix_place``, which
    replace any of those names. White space inside a piece is kept. Repeated rows
    and rows without an id are documents of their own; texts without words give nothing.
    """
    docs = docs.drop("mix_slot", "mix_place")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))
    text = F.col("doc")[text_col]
    sizes = rows.select("row", F.col("doc")[id_col].alias("order_key"), F.col("doc")[source_col].alias("source"),
                        F.size(spaced_words(text)).cast("long").alias("size")).checkpoint()
    pieces = mix_schedule(sizes, source_targets(sizes).checkpoint(), block_words, seed).select(
        "row", "slot", "place", "first_word", "n_words")
    whole = sizes.select("row", "size")
    spaced = F.regexp_extract_all(text, F.lit(f"{SPACED_WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    cut = F.array_join(F.slice(spaced, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), "")
    return pieces.join(whole, "row").join(rows, "row").select(
        F.col("doc").withField(text_col, F.when(F.col("n_words") == F.col("size"), text).otherwise(cut)).alias("doc"),
        "slot", "place").select("doc.*", F.col("slot").alias("mix_slot"), F.col("place").alias("mix_place"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mixed_documents(read_table(spark, data_dir, "documents"))
