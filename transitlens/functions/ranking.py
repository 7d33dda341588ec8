"""Distributed ranking, exact medians and seeded sampling.

A window with an ``ORDER BY`` and no ``PARTITION BY`` moves every row into a
single task. The helpers here avoid that: a global row number is computed from a
range-partitioned sort plus the row count of each sorted partition, and an exact
median picks the middle ranks of that order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__tl_pid"
_MID = "__tl_mid"
_OFF = "__tl_off"
_CNT = "__tl_cnt"


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name`` = 1..n in the given total order without a single-task window.

    The sort is range-partitioned. Each row's sorted partition and place in it
    are stored by a checkpoint, so later passes cannot see another partition
    assignment (adaptive execution may coalesce partitions differently in a pass
    that reads fewer columns). A row's number is then the count of rows in
    earlier partitions plus its place within its own partition; only one row per
    partition reaches the small prefix-sum window. Rows that tie on every order
    column get distinct numbers in an unspecified order. Callers with a costly
    input should checkpoint it first, as the sort's range sampling reads it too.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    per_partition = sorted_df.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    offsets = per_partition.select(
        _PID,
        F.coalesce(
            F.sum(_CNT).over(
                Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFF),
    )
    joined = sorted_df.join(F.broadcast(offsets), _PID)
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return joined.withColumn(name, (F.col(_OFF) + within + F.lit(1)).cast("bigint")).drop(
        _PID, _MID, _OFF
    )


def exact_median(df: DataFrame, value: str, count_name: str = "n",
                 median_name: str = "median") -> DataFrame:
    """One row: ``count_name`` = rows of ``df`` and the exact median of non-null ``value``.

    For an even count the median is the mean of the two middle values; it is
    null when there is no value. Distributed: values are ranked by
    :func:`global_row_number` and only the middle ranks are kept.
    """
    rows = df.select(F.count(F.lit(1))).scalar()
    values = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v"))
    ranked = global_row_number(values, [F.col("v")], "r")
    n = ranked.select(F.count(F.lit(1))).scalar()
    low = F.floor((n + F.lit(1)) / F.lit(2))
    high = F.ceil((n + F.lit(1)) / F.lit(2))
    middle = ranked.where((F.col("r") == low) | (F.col("r") == high))
    return middle.agg(F.avg("v").alias(median_name)).select(
        rows.alias(count_name), F.col(median_name).cast("double")
    )


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns, stable across runs and clusters."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def seeded_top(df: DataFrame, key: str, k: int, seed: int, rank_name: str = "draw") -> DataFrame:
    """``k`` rows of distinct ``key`` values drawn at random without replacement.

    Values are ordered by a seeded hash (ties by the value itself) and the first
    ``k`` are kept, numbered 1..k in draw order. The result depends only on the
    seed and the set of values, not on partitioning. ``k`` bounds every step
    after the per-partition top-k.
    """
    h = "__tl_h"
    drawn = (
        df.select(key).where(F.col(key).isNotNull()).distinct()
        .withColumn(h, seeded_hash(seed, key))
        .orderBy(h, key)
        .limit(k)
    )
    return drawn.withColumn(rank_name, F.row_number().over(Window.orderBy(h, key))).drop(h)
