"""A stored star schema that follows new versions of its feed and rewrites only what changed.

Rows lie in buckets by the id of their stop, route, service or trip. Beside them lies
one digest for each id, made from all columns of its feed rows, so that two versions
are compared without the earlier feed. Only buckets with a changed id are written
again, each to the one of its two slots that is not in use. A small table names the
slots that count; it is replaced last, so a stopped update leaves the version before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import dimensions
from transitlens.schema import WAREHOUSE_SCHEMAS, ddl
from transitlens.session import written
from transitlens.sources import slots
from transitlens.sources.feed import Feed

# For each feed table, its id and the warehouse table made from it.
TABLES = {
    "stops": ("stop_id", "dim_stops", dimensions.dim_stops),
    "routes": ("route_id", "dim_routes", dimensions.dim_routes),
    "calendar": ("service_id", "dim_calendar", dimensions.dim_calendar),
    "trips": ("trip_id", "dim_trips", dimensions.dim_trips),
    "stop_times": ("trip_id", "fact_stop_times", dimensions.fact_stop_times),
}
# Each bucket is one or more files, so small feeds want few and large ones hundreds.
BUCKETS = 16
_PARTS = "table_name string, bucket int, slot string"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def row_digests(rows: DataFrame, key: str) -> DataFrame:
    """``id`` with the number of its rows and two sums of 64-bit row hashes.

    Sums don't depend on the order of rows but do on copies. Nulls are marked, as a
    hash passes over them.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    hashes = [F.sum(F.xxhash64(F.lit(f"{n}:{','.join(rows.columns)}"), nulls, *columns).cast("decimal(20,0)")) for n in (1, 2)]
    return rows.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("rows"), hashes[0].alias("first_sum"), hashes[1].alias("second_sum"))


def _parts(spark: SparkSession, root: str) -> dict[tuple[str, int], str]:
    """The slot in use of every bucket that has rows: at most one entry for each table and bucket."""
    folder = slots.current_folder(spark, f"{root}/parts")
    rows = spark.read.schema(_PARTS).parquet(f"{folder}/parts").collect() if folder else []
    return {(row["table_name"], row["bucket"]): row["slot"] for row in rows}


def _read(spark: SparkSession, root: str, name: str, source: str, schema: str, parts: dict[tuple[str, int], str]) -> DataFrame:
    paths = [f"{root}/{name}/slot={slot}/bucket={bucket}" for (table, bucket), slot in parts.items() if table == source]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_followed_warehouse(spark: SparkSession, root: str, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """The five warehouse tables of the latest finished update."""
    root = f"{root.rstrip('/')}/{buckets}"
    parts = _parts(spark, root)
    return {name: _read(spark, root, name, source, ddl(WAREHOUSE_SCHEMAS[name]), parts) for source, (_, name, _) in TABLES.items()}


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id`` and ``change`` for every id whose digests differ; null is an id like others."""
    sides = [df.select(F.col("id").alias(f"{side}_id"), F.struct("rows", "first_sum", "second_sum").alias(side))
             for df, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], F.col("old_id").eqNullSafe(F.col("new_id")), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.coalesce("new_id", "old_id").alias("id"), change.alias("change"))


def _write(rows: DataFrame, bucket: Column, targets: dict[int, str], path: str) -> None:
    """Write the rows of the buckets in ``targets`` to the slot given there, large buckets by several tasks."""
    in_a = [b for b, slot in targets.items() if slot == slots.SLOTS[0]]
    placed = rows.withColumn("bucket", bucket).where(F.col("bucket").isin(list(targets))).withColumn(
        "slot", F.when(F.col("bucket").isin(in_a), slots.SLOTS[0]).otherwise(slots.SLOTS[1]))
    placed.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "slot", "bucket").parquet(path)


def update_warehouse(feed: Feed, root: str, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Bring the warehouse under ``root`` up to date with ``feed``; the changed ids of each feed table.

    The first call stores everything. A warehouse keeps the number of ``buckets`` it
    was begun with: choose it so that one bucket is a fair amount to rewrite.
    """
    spark = feed["stops"].sparkSession
    root = f"{root.rstrip('/')}/{buckets}"
    parts = _parts(spark, root)
    changes, rewritten = {}, False
    for source, (key, name, build) in TABLES.items():
        digests = written(row_digests(feed.stored(source), key))
        schema = ", ".join(f"{c} {t}" for c, t in digests.dtypes)
        old = _read(spark, root, f"{source}_digests", source, schema, parts)
        changes[source] = written(_differences(old, digests))
        touched = [row[0] for row in changes[source].select(_bucket("id", buckets)).distinct().collect()]
        if not touched:
            continue
        rewritten = True
        targets = {b: slots.SLOTS[parts.get((source, b)) == slots.SLOTS[0]] for b in touched}
        _write(build(feed[source]), _bucket(key, buckets), targets, f"{root}/{name}")
        _write(digests, _bucket("id", buckets), targets, f"{root}/{source}_digests")
        filled = {row[0] for row in digests.select(_bucket("id", buckets)).distinct().collect()}
        for bucket, slot in targets.items():
            parts.pop((source, bucket), None)
            if bucket in filled:
                parts[source, bucket] = slot
    if rewritten:
        rows = [(table, bucket, slot) for (table, bucket), slot in parts.items()]
        slots.replace_tables(spark, {"parts": spark.createDataFrame(rows, _PARTS).coalesce(1)}, f"{root}/parts")
    return changes


def list_changes(changes: dict[str, DataFrame]) -> DataFrame:
    """The changed stops, routes, trips and trips with changed calls as one table: ``table_name``, ``id`` and ``change``."""
    return reduce(DataFrame.union, [df.select(F.lit(table).alias("table_name"), "id", "change")
                                    for table, df in changes.items() if table != "calendar"])
