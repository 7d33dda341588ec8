"""Feed audit: shapes, nulls, repeated rows and keys, orphan keys, coverage, bounds.

Every check returns a DataFrame of findings and never fails on bad data. Each
check is one aggregation per table (map-side combined before any shuffle), and
orphan checks compare distinct key values with an anti join, so hot keys are
collapsed before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from transitlens.functions.service_time import SECONDS_PER_DAY, service_seconds
from transitlens.session import written
from transitlens.sources.feed import Feed

# Keys that should be unique in a feed: table name and key columns.
FEED_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("stops", ("stop_id",)),
    ("trips", ("trip_id",)),
    ("routes", ("route_id",)),
    ("stop_times", ("trip_id", "stop_sequence")),
)

# References between feed tables: child table and column, parent table and column,
# and whether the reference is optional (nulls ignored, skipped when the column is absent).
FEED_REFERENCES: tuple[tuple[str, str, str, str, bool], ...] = (
    ("stop_times", "stop_id", "stops", "stop_id", False),
    ("stop_times", "trip_id", "trips", "trip_id", False),
    ("trips", "route_id", "routes", "route_id", False),
    ("trips", "service_id", "calendar", "service_id", False),
    ("trips", "shape_id", "shapes", "shape_id", True),
)


# Up to this many key values are sent to every executor: about 100 MB.
BROADCAST_KEYS = 4_000_000


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_shapes(feed: Feed) -> DataFrame:
    """Row count and stored column list of each table."""
    parts = [
        feed.stored(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            "rows",
            F.array(*[F.lit(c) for c in feed.stored_columns.get(name, feed[name].columns)])
            .cast("array<string>").alias("columns"),
        )
        for name in feed.names()
    ]
    return _union_all(parts)


def _column_counts(feed: Feed, name: str) -> DataFrame:
    """One row per column of a table: position, type, non-null and null counts."""
    df = feed.stored(name)
    cols = df.columns
    counts = df.agg(*[
        F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)
    ], F.count(F.lit(1)).alias("rows"))
    types = dict(df.dtypes)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"n{i}").alias("nulls"),
        )
        for i, c in enumerate(cols)
    ])
    return counts.select(F.lit(name).alias("table_name"), "rows", F.explode(entries).alias("e")).select(
        "table_name",
        "e.column_name",
        "e.position",
        "e.data_type",
        (F.col("rows") - F.col("e.nulls")).alias("non_null"),
        F.col("e.nulls").alias("null_count"),
    )


def column_profile(feed: Feed) -> DataFrame:
    """Per column: 1-based stored position, Spark type and count of non-null values.

    A NaN in a floating column counts as missing; empty text does not.
    """
    return _union_all([_column_counts(feed, n) for n in feed.names()]).select(
        "table_name", "column_name", "position", "data_type", "non_null"
    )


def null_counts(feed: Feed) -> DataFrame:
    """Columns with at least one missing value, with the count."""
    return (
        _union_all([_column_counts(feed, n) for n in feed.names()])
        .where(F.col("null_count") > 0)
        .select("table_name", "column_name", "null_count")
    )


def table_profile(feed: Feed, name: str) -> DataFrame:
    """Per stored column of a table: position, missing values, and the table's rows and surplus rows."""
    df = feed.stored(name)
    cols = df.columns
    counts = df.agg(
        *[F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("surplus", surplus_rows(_maybe_repeated(df, dict(FEED_KEYS).get(name, ()))))
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(cols)
    ])
    return counts.select(
        F.lit(name).alias("table_name"), "rows", "surplus", F.explode(entries).alias("e")
    ).select(
        "table_name",
        "rows",
        "surplus",
        "e.column_name",
        "e.position",
        F.col("e.nulls").cast("bigint").alias("null_count"),
    )


def _key_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` and ``different`` values of ``columns``, grouped by the first of them.

    Rows with the same first value often stand together, as the calls of a trip do. They
    become one row before the shuffle, which takes a fraction of the space.
    """
    first, *others = [F.col(f"`{c}`") for c in columns]
    # A value in a structure counts also when it is null.
    different = F.size(F.collect_set(F.struct(*others))) if others else F.lit(1)
    return df.groupBy(first).agg(F.count(F.lit(1)).alias("__tl_rows"), different.cast("bigint").alias("__tl_different"))


def _maybe_repeated(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that can have a copy: those where a value of ``key`` stands more than once.

    With few such values only their rows are compared as a whole; otherwise all rows are.
    """
    if not key or not set(key) <= set(df.columns):
        return df
    groups = _key_groups(df, key)
    repeated = written(groups.where("__tl_rows > __tl_different").select(F.col(f"`{key[0]}`").alias("__tl_key")))
    if repeated.count() > BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(repeated), F.col(f"`{key[0]}`").eqNullSafe(F.col("__tl_key")), "left_semi")


def surplus_rows(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Scalar subquery: rows minus distinct rows over ``columns`` (all by default).

    Nulls equal nulls and doubles compare by value; three copies count 2. One
    grouping gives both figures; it combines repeats map-side, so a hot
    repeated row is collapsed before the shuffle.
    """
    if columns:
        surplus = F.sum(F.col("__tl_rows") - F.col("__tl_different"))
        return _key_groups(df, columns).select(F.coalesce(surplus, F.lit(0)).cast("bigint")).scalar()
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.select(F.coalesce(F.sum(F.col("copies") - F.lit(1)), F.lit(0)).cast("bigint")).scalar()


def _one_row(spark: SparkSession, columns: Sequence[Column]) -> DataFrame:
    return spark.range(1).select(*columns)


def duplicate_rows(feed: Feed) -> DataFrame:
    """Surplus fully repeated rows of each table, 0 included."""
    spark = feed[feed.names()[0]].sparkSession
    parts = [
        _one_row(spark, [
            F.lit(name).alias("table_name"),
            surplus_rows(_maybe_repeated(feed.stored(name), dict(FEED_KEYS).get(name, ()))).alias("duplicates"),
        ])
        for name in feed.names()
    ]
    return _union_all(parts)


def duplicate_keys(feed: Feed, keys: Sequence[tuple[str, Sequence[str]]] = FEED_KEYS) -> DataFrame:
    """Surplus repeated key values of each key, nulls equal to nulls."""
    spark = feed[feed.names()[0]].sparkSession
    parts = [
        _one_row(spark, [
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("key_columns"),
            surplus_rows(feed[table], cols).alias("duplicates"),
        ])
        for table, cols in keys
        if table in feed
    ]
    return _union_all(parts)


def _references(feed: Feed, references):
    for child, ccol, parent, pcol, optional in references:
        if child not in feed or parent not in feed:
            continue
        if ccol not in feed.stored_columns.get(child, feed[child].columns):
            if optional:
                continue
        yield child, ccol, parent, pcol, optional


def _orphans(feed: Feed, child: str, ccol: str, parent: str, pcol: str,
             optional: bool) -> tuple[DataFrame, DataFrame]:
    keys = feed[child].select(F.col(ccol).alias("k"))
    if optional:
        keys = keys.where(F.col("k").isNotNull())
    distinct_keys = keys.distinct()
    parent_keys = feed[parent].select(F.col(pcol).alias("k")).where(F.col("k").isNotNull()).distinct()
    orphans = distinct_keys.join(parent_keys, "k", "left_anti")
    return distinct_keys, orphans


def referential_integrity(feed: Feed, references=FEED_REFERENCES) -> DataFrame:
    """Distinct child key values and how many are absent from the parent.

    Values count, not rows. In a required reference a null child value counts
    once and is an orphan; an optional reference ignores nulls and is skipped
    when the child column is absent.
    """
    spark = feed[feed.names()[0]].sparkSession
    parts = []
    for child, ccol, parent, pcol, optional in _references(feed, references):
        distinct_keys, orphans = _orphans(feed, child, ccol, parent, pcol, optional)
        parts.append(_one_row(spark, [
            F.lit(f"{child}.{ccol}").alias("child"),
            F.lit(f"{parent}.{pcol}").alias("parent"),
            distinct_keys.select(F.count(F.lit(1))).scalar().alias("distinct_keys"),
            orphans.select(F.count(F.lit(1))).scalar().alias("orphan_keys"),
        ]))
    return _union_all(parts)


def orphan_keys(feed: Feed, references=FEED_REFERENCES) -> DataFrame:
    """Every orphan key value behind :func:`referential_integrity`, as text."""
    parts = []
    for child, ccol, parent, pcol, optional in _references(feed, references):
        _, orphans = _orphans(feed, child, ccol, parent, pcol, optional)
        parts.append(orphans.select(
            F.lit(f"{child}.{ccol}").alias("child"),
            F.lit(f"{parent}.{pcol}").alias("parent"),
            F.col("k").cast("string").alias("key_value"),
        ))
    return _union_all(parts)


def coverage_summary(feed: Feed) -> DataFrame:
    """Distinct routes, stops and trips, stop-time rows and average stops per trip."""
    routes = feed["routes"].select(F.count_distinct("route_id")).scalar()
    stops = feed["stops"].select(F.count_distinct("stop_id")).scalar()
    trips = feed["trips"].select(F.count_distinct("trip_id")).scalar()
    return feed["stop_times"].agg(F.count(F.lit(1)).alias("stop_time_records")).select(
        routes.alias("total_routes"),
        stops.alias("total_stops"),
        trips.alias("total_trips"),
        "stop_time_records",
        F.when(trips > 0, F.col("stop_time_records") / trips).cast("double").alias("avg_stops_per_trip"),
    )


def stop_bounds(stops: DataFrame) -> DataFrame:
    """Least and greatest latitude and longitude over all stop rows, bad ones included."""
    lat = F.when(~F.isnan("stop_lat"), F.col("stop_lat"))
    lon = F.when(~F.isnan("stop_lon"), F.col("stop_lon"))
    return stops.agg(
        F.min(lat).alias("lat_min"),
        F.max(lat).alias("lat_max"),
        F.min(lon).alias("lon_min"),
        F.max(lon).alias("lon_max"),
    )


def service_time_audit(stop_times: DataFrame,
                       columns: Sequence[str] = ("arrival_time", "departure_time")) -> DataFrame:
    """Per time column: null texts, unparseable texts, times past 24:00:00, latest seconds."""
    aggs = []
    for i, c in enumerate(columns):
        sec = service_seconds(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"null{i}"),
            F.count_if(F.col(c).isNotNull() & sec.isNull()).alias(f"bad{i}"),
            F.count_if(sec >= F.lit(SECONDS_PER_DAY)).alias(f"late{i}"),
            F.max(sec).alias(f"max{i}"),
        ]
    counts = stop_times.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"null{i}").alias("null_text"),
            F.col(f"bad{i}").alias("unparsed"),
            F.col(f"late{i}").alias("past_midnight"),
            F.col(f"max{i}").alias("max_sec"),
        )
        for i, c in enumerate(columns)
    ])
    return counts.select(F.explode(entries).alias("e")).select("e.*")


def feed_audit(feed: Feed) -> DataFrame:
    """All audit figures as one long report: section, subject, measure, value."""
    def figure(df: DataFrame, section: str, subject: Column, measures: Mapping[str, str]) -> DataFrame:
        entries = F.array(*[
            F.struct(F.lit(measure).alias("measure"), F.col(col).cast("double").alias("value"))
            for measure, col in measures.items()
        ])
        return df.select(
            F.lit(section).alias("section"), subject.alias("subject"), F.explode(entries).alias("e")
        ).select("section", "subject", "e.measure", "e.value")

    profiles = _union_all([table_profile(feed, n) for n in feed.names()])
    per_table = profiles.where(F.col("position") == 1)
    parts = [
        figure(per_table, "shapes", F.col("table_name"), {"rows": "rows"}),
        figure(profiles.where(F.col("null_count") > 0), "nulls",
               F.concat_ws(".", "table_name", "column_name"), {"null_count": "null_count"}),
        figure(per_table, "duplicate_rows", F.col("table_name"), {"duplicates": "surplus"}),
        figure(duplicate_keys(feed), "duplicate_keys",
               F.concat(F.col("table_name"), F.lit("("), F.col("key_columns"), F.lit(")")),
               {"duplicates": "duplicates"}),
        figure(referential_integrity(feed), "orphans",
               F.concat_ws("->", "child", "parent"),
               {"distinct_keys": "distinct_keys", "orphan_keys": "orphan_keys"}),
        figure(coverage_summary(feed), "coverage", F.lit("feed"), {
            c: c for c in ("total_routes", "total_stops", "total_trips",
                           "stop_time_records", "avg_stops_per_trip")
        }),
        figure(stop_bounds(feed["stops"]), "bounds", F.lit("stops"), {
            c: c for c in ("lat_min", "lat_max", "lon_min", "lon_max")
        }),
    ]
    return _union_all(parts)


def feed_row_counts(feed: Feed) -> DataFrame:
    """Rows read per table."""
    return _union_all([
        feed[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in feed.names()
    ])
