"""Stops that riders see as one place, and stops whose coordinates cannot be right."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from transitlens.functions.components import connected_groups
from transitlens.operators.walking import CUBE_PART, great_circle_m, near_pairs, stop_positions

# Spark has no Unicode normalisation, so names pass through pandas; executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PLACE_M = 150.0
# No scheduled bus is faster than this between two stops.
DEFAULT_LIMIT_KMH = 120.0


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in composed form and lower case, with single spaces; accents stay."""
    return names.str.normalize("NFC").str.lower().str.normalize("NFC").str.split().str.join(" ")


def stop_places(stops: DataFrame, *, place_m: float = DEFAULT_PLACE_M, cube_part: int = CUBE_PART) -> DataFrame:
    """``place_id`` and ``place_stops`` of every stop id: stops of one name, each near another of them.

    Rows without a name or a position join no stops. Stops at the very same
    position are joined first, so only different positions are compared.
    """
    named = stops.groupBy("stop_name").agg(F.count(F.lit(1))).select("stop_name", plain_name("stop_name").alias("name")).where("name <> ''")
    rows = stops.join(named, "stop_name").select("stop_id", "stop_lat", "stop_lon", "name")
    placed = stop_positions(rows, "name").checkpoint()
    spots = placed.groupBy("name", "lat", "lon").agg(F.min("stop_id").alias("first_id"))
    shared = placed.join(spots, ["name", "lat", "lon"]).select("stop_id", "first_id")
    near = near_pairs(spots.withColumnRenamed("first_id", "stop_id"), place_m, same=["name"], cube_part=cube_part)
    groups = connected_groups(shared.union(near.where("source > target").select("source", "target")))
    places = stops.select("stop_id").distinct().join(groups.withColumnRenamed("id", "stop_id"), "stop_id", "left").select(
        "stop_id", F.coalesce("group_id", "stop_id").alias("place_id")).checkpoint()
    sizes = places.groupBy("place_id").agg(F.count(F.lit(1)).alias("place_stops"))
    return places.join(sizes, "place_id").select("stop_id", "place_id", "place_stops")


def misplaced_stops(edges: DataFrame, stops: DataFrame, *, limit_kmh: float = DEFAULT_LIMIT_KMH) -> DataFrame:
    """Stops that every edge would have to reach or leave faster than ``limit_kmh``.

    One row per stop with an edge between two known positions. Position (0, 0)
    counts, as it is a common error. Of several positions of a stop id, the nearest count.
    """
    known = stops.select("stop_id", "stop_lat", "stop_lon").where("stop_lat is not null and stop_lon is not null").distinct()
    start, end = known.toDF("source", "lat", "lon"), known.toDF("target", "lat2", "lon2")
    speeds = edges.where("source <> target").join(start, "source").join(end, "target").groupBy("source", "target").agg(
        (F.lit(3.6) * F.min(great_circle_m("lat", "lon", "lat2", "lon2")) / F.first("weight")).alias("kmh"))
    return speeds.select(F.explode(F.array("source", "target")).alias("stop_id"), "kmh").groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("edges"), F.min("kmh").alias("slowest_kmh")).withColumn(
        "misplaced", F.col("slowest_kmh") > F.lit(float(limit_kmh)))
