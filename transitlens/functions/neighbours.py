"""The previous or next row within a group, with hot groups split across tasks.

A window ``lag`` or ``lead`` partitioned by the group key sends each group to
one task. That is right for ordinary groups and wrong for a hot one: a (route,
stop) series or a trip holding a large share of all rows would make one task
sort and scan that share alone. :func:`neighbour_in_group` therefore counts the
rows of each group first (an aggregate combined map-side, so cheap) and sends
only the groups above a row threshold down a second path:

1. their rows collapse to distinct rows with a multiplicity, so repeated rows
   cost one row however often they repeat;
2. the distinct rows are numbered 1..n by a range-partitioned sort on
   (group, order), which spreads a hot group over many tasks by its order key;
3. each numbered row meets its neighbour by an equi-join on the row number, a
   unique key, so the join shuffle is balanced;
4. copies of a repeated row are each other's neighbours, so one copy takes the
   joined neighbour and the others their own values; they are expanded in
   bounded chunks spread over tasks.

The threshold is a fixed number of rows, so no task ever gets a larger group.
The keys of hot groups are stored in the shared folder, where Spark sees their
size and broadcasts them only if they are few. When no group is hot the plan is
the plain window. Its rows are dealt to as many tasks as keep each below a fixed
number of rows: compressed shuffle sizes say little about the memory for a sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from transitlens.functions.ranking import global_row_number
from transitlens.session import shared_dir

# A group above this many rows is split across tasks instead of sorted by one task.
HOT_GROUP_ROWS = 2_000_000
# Rows that one task sorts on average.
TASK_ROWS = 500_000
# Copies of one repeated row are generated in chunks of at most this many rows per task.
COPY_CHUNK_ROWS = 100_000

_N = "__tl_n"
_RN = "__tl_rn"
_CHUNK = "__tl_chunk"
_COPIES = "__tl_copies"


def tasks_for(df: DataFrame, rows: int) -> int:
    """Tasks for ``rows`` rows of ``df``: at least one for each core, and enough for :data:`TASK_ROWS`."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def _sizes(df: DataFrame, group: Sequence[str], min_rows: int) -> tuple[DataFrame | None, int]:
    seen = Observation()
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias(_N)).observe(seen, F.sum(_N).alias("rows"))
    keys = sizes.where(F.col(_N) > F.lit(int(min_rows))).select(*group)
    path = f"{shared_dir(df.sparkSession)}/hot-groups-{uuid.uuid4().hex}"
    keys.write.parquet(path)
    stored = df.sparkSession.read.schema(keys.schema).parquet(path)
    return None if stored.isEmpty() else stored, seen.get["rows"] or 0


def hot_group_keys(df: DataFrame, group: Sequence[str], min_rows: int = HOT_GROUP_ROWS) -> DataFrame | None:
    """Keys of the groups of more than ``min_rows`` rows, as a stored table, or None if there are none."""
    return _sizes(df, group, min_rows)[0]


def _key_match(group: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"{prefix}{i}")) for i, g in enumerate(group)])


def neighbour_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                       fields: dict[str, str], found: str, direction: str = "previous",
                       min_hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Every row of ``df`` with the ``fields`` of its previous or next row in the group.

    ``fields`` maps a column of ``df`` to the name of the neighbour's value;
    ``found`` is true when the row has a neighbour (the values are null when it
    has none). ``order`` sorts rows within a group; rows tying on every order
    column are neighbours in an unspecified order, as with a window.
    """
    if direction not in ("previous", "next"):
        raise ValueError(f"direction must be 'previous' or 'next', not {direction!r}")
    hot, rows = _sizes(df, group, min_hot_rows)
    tasks = tasks_for(df, rows)
    if hot is None:
        return _by_window(df.repartition(tasks, *group), group, order, fields, found, direction)
    hot = hot.toDF(*[f"__tl_hk{i}" for i in range(len(group))])
    match = _key_match(group, "__tl_hk")
    cold = df.join(hot, match, "left_anti")
    split = df.join(hot, match, "left_semi")
    return _by_window(cold.repartition(tasks, *group), group, order, fields, found, direction).unionByName(
        _by_row_number(split, group, order, fields, found, direction)
    )


def _by_window(df: DataFrame, group: Sequence[str], order: Sequence[Column], fields: dict[str, str],
               found: str, direction: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    shift = F.lag if direction == "previous" else F.lead
    return df.select(
        *df.columns,
        *[shift(src).over(w).alias(dst) for src, dst in fields.items()],
        shift(F.lit(1)).over(w).isNotNull().alias(found),
    )


def _by_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column], fields: dict[str, str],
                   found: str, direction: str) -> DataFrame:
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(_N)).checkpoint(eager=True)
    ranked = global_row_number(distinct, [*[F.col(g).asc() for g in group], *order], _RN)
    step = 1 if direction == "previous" else -1
    neighbour = ranked.select(
        (F.col(_RN) + F.lit(step)).alias(_RN),
        *[F.col(g).alias(f"__tl_ng{i}") for i, g in enumerate(group)],
        *[F.col(src).alias(f"__tl_nv_{dst}") for src, dst in fields.items()],
        F.lit(True).alias("__tl_nx"),
    )
    joined = ranked.join(neighbour, _RN, "left")
    same = F.coalesce(F.col("__tl_nx"), F.lit(False)) & _key_match(group, "__tl_ng")
    edge = joined.select(
        *cols,
        *[F.when(same, F.col(f"__tl_nv_{dst}")).alias(dst) for dst in fields.values()],
        same.alias(found),
    )
    repeats = (
        ranked.where(F.col(_N) > 1)
        .withColumn(_COPIES, F.col(_N) - F.lit(1))
        .withColumn(_CHUNK, F.explode(F.sequence(F.lit(0), F.floor((F.col(_COPIES) - 1) / COPY_CHUNK_ROWS))))
        .withColumn(_COPIES, F.least(F.lit(COPY_CHUNK_ROWS), F.col(_COPIES) - F.col(_CHUNK) * COPY_CHUNK_ROWS))
        .repartition(F.col(_RN), F.col(_CHUNK))
        .withColumn(_CHUNK, F.explode(F.array_repeat(F.lit(0), F.col(_COPIES).cast("int"))))
        .select(
            *cols,
            *[F.col(src).alias(dst) for src, dst in fields.items()],
            F.lit(True).alias(found),
        )
    )
    return edge.unionByName(repeats)
