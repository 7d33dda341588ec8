"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Every document gets a *strictness*: the first of a ladder of ever stricter rule
sets that rejects it. For each language, labelled good documents show how many a
rule set rejects wrongly. An exact binomial test certifies a rule set if a true
false-rejection rate above the allowed one would hardly give so few. Rule sets
are tested from the loosest on and testing ends at the first failure, so a
language needs no correction for their number; the error probability is divided
by the number of languages. A language with too few labels gets no extra rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.llm.columns import characters, let, spaced_words
from transitlens.llm.tables import read_table, stored
from transitlens.session import shared_dir

SYMBOLS = "#*$%&|<>"
LEVELS = 20
FALSE_REJECTION = 0.05
ERROR = 0.05
# Each rule's measure and its cutoffs in the loosest and the strictest rule set.
LADDER = {
    "symbols per word": ("n_symbols / n_words", 1.0, 0.1),
    "exclamation marks per word": ("n_exclamations / n_words", 1.0, 0.2),
    "characters per word": ("word_chars / n_words", 40.0, 12.0),
    "share of repeated lines": ("n_dup_lines / n_lines", 0.8, 0.3),
    "share of words in repeated phrases": ("n_repeat_words / n_words", 0.5, 0.3),
}
COUNTS = ("n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_exclamations")
_PLACE = (1 << 31) - 1


def with_equals(items: Column, equal: Callable[[Column, Column], Column], value: Callable[[Column], Column]) -> Column:
    """``value`` of the items that equal another one; ``equal`` compares neighbours in sorted order."""
    def pick(ordered: Column) -> Column:
        places = F.filter(F.transform(ordered, lambda x, k: F.when(equal(x, F.get(ordered, k + 1)), k)),
                          lambda k: k.isNotNull())
        return F.array_distinct(F.flatten(F.transform(
            places, lambda k: F.array(value(F.get(ordered, k)), value(F.get(ordered, k + 1))))))

    return let(F.sort_array(items), pick)


def repeated_phrase_words(words: Column) -> Column:
    """Words inside runs of three words that occur twice or more in the text, the first included.

    Hashes of all runs are sorted with their places in the low bits; runs with an
    equal neighbour are then compared as text, so the count is exact.
    """
    def count(words: Column) -> Column:
        hashes = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
            lambda w, k: F.shiftleft(F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)), 31).bitwiseOR(k.cast("long")))
        alike = with_equals(hashes, lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), 31) == 0,
                            lambda x: x.bitwiseAND(F.lit(_PLACE)).cast("int"))
        runs = F.transform(alike, lambda k: F.struct(
            F.concat_ws(" ", F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)).alias("run"), k.alias("at")))
        repeated = with_equals(runs, lambda x, y: x["run"] == y["run"], lambda x: x["at"])
        covered = F.flatten(F.transform(repeated, lambda k: F.array(k, k + 1, k + 2)))
        return F.size(F.array_distinct(covered)).cast("long")

    return let(words, count)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over every whole text; all are 0 for a null or empty text.

    Repeated rows are measured one by one. A column of ``docs`` that has the name of a count is replaced.
    """
    docs = docs.drop(*COUNTS)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(spaced_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"), repeated_phrase_words(words).alias("n_repeat_words")))
    line_counts = let(lines, lambda own: F.struct(
        F.size(own).cast("long").alias("n_lines"),
        (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "*", counts.alias("__words"), line_counts.alias("__lines"),
        characters(text, SYMBOLS).alias("n_symbols"), characters(text, "!").alias("n_exclamations"),
    ).select("*", "__words.*", "__lines.*").drop("__words", "__lines")


def base_failed() -> Column:
    """The fixed rule: under 50 words, or more than half of the words in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def strictness() -> Column:
    """The first rule set, 1 to ``LEVELS``, that rejects a measured document; null if none does."""
    levels = []
    for measure_sql, loosest, strictest in LADDER.values():
        top, bottom = measure_sql.split(" / ")
        value = F.col(top) / F.greatest(F.col(bottom), F.lit(1))
        step = (loosest - strictest) / (LEVELS - 1)
        level = F.greatest(F.floor((F.lit(loosest) - value) / F.lit(step)) + 2, F.lit(1))
        levels.append(F.when(value > strictest, F.least(level, F.lit(LEVELS))).cast("int"))
    return F.least(*levels)


def binomial_at_most(failures: Column, trials: Column, rate: float) -> Column:
    """Exact probability of at most ``failures`` in ``trials``, for failures below the expected number.

    Starts at the logarithm of the largest term and adds ever smaller terms by their ratios.
    """
    odds = rate / (1 - rate)
    log_term = F.aggregate(
        F.when(failures > 0, F.sequence(F.lit(1), failures.cast("long"))).otherwise(F.array().cast("array<bigint>")),
        trials * F.lit(math.log1p(-rate)),
        lambda total, k: total + F.log((trials - k + 1) / k * F.lit(odds)))
    terms = F.aggregate(
        F.when(failures > 0, F.sequence(failures.cast("long"), F.lit(1).cast("long"))).otherwise(
            F.array().cast("array<bigint>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda sums, k: let(sums["term"] * k / ((trials - k + 1) * F.lit(odds)), lambda term: F.struct(
            term.alias("term"), (sums["total"] + term).alias("total"))))
    return F.exp(log_term) * terms["total"]


def certified_levels(measured: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", stratum_col: str = "lang",
                     false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The strictest certified rule set of each stratum: ``stratum`` and ``certified_level``.

    ``labels`` has ``quality`` 1 for good documents; unlabelled ones do not count.
    A null stratum is one of its own, named by the empty string. With the
    chance ``error`` at most, any stratum loses more than the share
    ``false_rejection`` of its good documents.
    """
    good = labels.where("quality = 1").select(F.col(id_col).alias("__id")).distinct()
    judged = measured.where(~base_failed()).select(
        F.col(id_col).alias("__id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"), strictness().alias("level"))
    counts = judged.join(good, "__id", "left_semi").groupBy("stratum", "level").count()
    own = Window.partitionBy("stratum").orderBy("step")
    steps = counts.groupBy("stratum").agg(F.sum("count").alias("trials")).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(LEVELS))))
    at = counts.withColumnsRenamed({"level": "step", "count": "rejected"})
    tested = steps.join(at, ["stratum", "step"], "left").withColumn(
        "failures", F.sum(F.coalesce("rejected", F.lit(0))).over(own))
    strata = counts.select(F.count_distinct("stratum")).first()[0] or 1
    chance = F.when(F.col("failures") < F.col("trials") * false_rejection,
                    binomial_at_most(F.col("failures"), F.col("trials"), false_rejection)).otherwise(1.0)
    return stored(tested.where(chance <= error / strata).groupBy("stratum").agg(F.max("step").alias("certified_level")))


def judge(measured: DataFrame, levels: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Measured documents with ``base_failed``, their ``strictness`` and ``kept``.

    ``levels`` comes from :func:`certified_levels`, one row per language.
    """
    stratum = F.coalesce(F.col(stratum_col), F.lit(""))
    own = levels.select(F.col("stratum").alias("__stratum"), "certified_level")
    joined = measured.withColumns({"base_failed": base_failed(), "strictness": strictness()}).join(
        own, stratum == F.col("__stratum"), "left").drop("__stratum")
    rejected = F.coalesce(F.col("strictness") <= F.col("certified_level"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~rejected)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the certified rules keep, with their columns unchanged.

    They are measured twice, for the cutoffs and for the verdicts, as counting again
    costs less than storing all texts.
    """
    measured = measure(docs.select(F.struct("*").alias("__row"), "doc_id", "lang", "text"))
    levels = certified_levels(measured, labels)
    return judge(measured, levels).where("kept").select("__row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    shared_dir(spark)
    measured = measure(read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")).drop("text").checkpoint()
    levels = certified_levels(measured, read_table(spark, data_dir, "labels"))
    return judge(measured, levels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "strictness", "certified_level")
