"""Short walks between nearby stops, as further edges of the stop graph.

Stops are placed on the globe in metres and dealt to cubes as wide as the longest
walk, so a stop only meets those in its own and the neighbouring cubes. This works
alike at every latitude. A cube with very many stops is split into parts.

The pairs within a walk grow with the square of the density of stops, so they are not
sorted or shuffled once they are found, except those of stops with several positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.neighbours import tasks_for
from transitlens.session import written

EARTH_RADIUS_M = 6_371_000.0
DEFAULT_WALK_M = 200.0
DEFAULT_SPEED_M_S = 1.2
# Stops of one cube that meet in one task.
CUBE_PART = 2_000
_CUBE = ["cx", "cy", "cz"]
# Edges this many times longer than the longest walk are still told apart from walks by their ends.
_MARGIN = 1.01


def _cubes(width: float) -> list[Column]:
    """The cube of ``lat`` and ``lon`` on the globe, for cubes of ``width`` metres."""
    lat, lon = F.radians("lat"), F.radians("lon")
    globe = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x * F.lit(EARTH_RADIUS_M / width)).alias(c) for x, c in zip(globe, _CUBE, strict=True)]


def stop_positions(stops: DataFrame, *more: str) -> DataFrame:
    """Distinct ``stop_id``, ``lat``, ``lon`` and ``more`` columns; a null coordinate or (0, 0) is no position."""
    return stops.select("stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon"), *more).where(
        "stop_id is not null and lat is not null and lon is not null and not (lat = 0 and lon = 0)").distinct()


def great_circle_m(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Distance in metres on a sphere between two positions in degrees."""
    a, b, c, d = (F.radians(x) for x in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def near_pairs(placed: DataFrame, metres: float, *, same: Sequence[str] = (), cube_part: int = CUBE_PART) -> DataFrame:
    """``source``, ``target`` and ``metres`` for every ordered pair of different stops at most that far apart.

    ``placed`` holds ``stop_id``, ``lat``, ``lon`` and the columns ``same``, in which both
    stops must agree. Of several positions of a stop id, the nearest ones count.
    """
    # A chord is no longer than its arc; the small addition covers rounding at the border of a cube.
    cubes = _cubes(metres * 1.000001 + 0.001)
    keys = [*same, *_CUBE]
    moved = placed.groupBy("stop_id").agg((F.count(F.lit(1)) > 1).alias("moved"))
    placed = placed.join(moved, "stop_id").select("stop_id", "lat", "lon", "moved", *same, *cubes).checkpoint()
    sizes = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    parts = sizes.select(*keys, F.ceil(F.col("n") / F.lit(cube_part)).alias("parts"))
    # Few stops can make many pairs, so tasks are dealt by the pairs to compare: about nine cubes around each.
    tasks = tasks_for(placed, int(9 * (sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0)))
    near = placed.select(F.col("stop_id").alias("target"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.col("moved").alias("moved2"), *keys).join(
        parts, keys).withColumn("part", F.pmod(F.xxhash64("target", "lat2", "lon2"), "parts")).drop("parts")
    around = placed.select(F.col("stop_id").alias("source"), "lat", "lon", "moved", *same, *[
        F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c) if c == "cx" else F.col(c) for c in _CUBE])
    for c in ("cy", "cz"):
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    around = around.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")

    def meet(sources: DataFrame, targets: DataFrame) -> DataFrame:
        met = sources.join(targets, [*keys, "part"]).where(F.col("source") != F.col("target"))
        return met.select("source", "target", great_circle_m("lat", "lon", "lat2", "lon2").alias("metres")).where(F.col("metres") <= metres)

    # Two stops with one position each meet once; only the others can meet again elsewhere.
    again = meet(around.where("moved"), near).unionByName(meet(around.where("not moved"), near.where("moved2")))
    return meet(around.where("not moved").repartition(tasks, *keys, "part"), near.where("not moved2")).unionByName(
        again.groupBy("source", "target").agg(F.min("metres").alias("metres")))


def walk_edges(stops: DataFrame, *, walk_m: float = DEFAULT_WALK_M, speed: float = DEFAULT_SPEED_M_S,
               cube_part: int = CUBE_PART) -> DataFrame:
    """``source``, ``target`` and ``weight`` in seconds for every ordered pair of different stops within ``walk_m``."""
    pairs = near_pairs(stop_positions(stops), walk_m, cube_part=cube_part)
    return pairs.select("source", "target", (F.col("metres") / F.lit(float(speed))).alias("weight"))


def with_walks(edges: DataFrame, walks: DataFrame) -> DataFrame:
    """One edge for each pair of stops joined by a ride or a walk: the faster one, and which ``kind`` it is."""
    walking = walks.select("source", "target", F.col("weight").alias("walk"))
    ride = F.col("walk").isNull() | (F.col("weight") <= F.col("walk"))
    return edges.select("source", "target", "weight").join(walking, ["source", "target"], "full_outer").select(
        "source", "target", F.least("weight", "walk").alias("weight"), F.when(ride, "ride").otherwise("walk").alias("kind"))


def walks_along(edges: DataFrame, stops: DataFrame, walk_m: float = DEFAULT_WALK_M) -> DataFrame:
    """``source``, ``target`` and ``metres`` of the ``edges`` between two different stops at most ``walk_m`` apart."""
    placed = stop_positions(stops)
    ends = edges.where("source <> target").select("source", "target")
    ends = ends.join(placed.toDF("source", "lat", "lon"), "source").join(placed.toDF("target", "lat2", "lon2"), "target")
    return ends.groupBy("source", "target").agg(F.min(great_circle_m("lat", "lon", "lat2", "lon2")).alias("metres")).where(
        F.col("metres") <= walk_m)


def extended_edges(edges: DataFrame, stops: DataFrame, *, walk_m: float = DEFAULT_WALK_M, speed: float = DEFAULT_SPEED_M_S) -> DataFrame:
    """:func:`with_walks` for all walks between ``stops``, comparing only the few that run along an edge."""
    along = written(walks_along(edges, stops, walk_m * _MARGIN))
    walked = along.where(F.col("metres") <= walk_m).select("source", "target", (F.col("metres") / F.lit(float(speed))).alias("weight"))
    others = walk_edges(stops, walk_m=walk_m, speed=speed).join(along, ["source", "target"], "left_anti")
    return with_walks(edges, walked).unionByName(others.withColumn("kind", F.lit("walk")))


def joined_by_walks(extended: DataFrame, stops: DataFrame, walk_m: float = DEFAULT_WALK_M) -> DataFrame:
    """Edges that lead from each stop to the same stops as ``extended``, but far fewer where stops are dense.

    Stops of a cube less than ``walk_m`` across are all within a walk of each other, so one
    stands for all: the others have edges from and to it, and walks join those that stand
    for a cube. Rides stay as they are. Weights of walks are 1 and mean nothing.
    """
    placed = stop_positions(stops).select("stop_id", *_cubes(0.999 * walk_m / math.sqrt(3)))
    least = placed.groupBy(*_CUBE).agg(F.min("stop_id").alias("spot"))
    spots = written(placed.join(least, _CUBE).select("stop_id", "spot").distinct())
    one = written(spots.groupBy("stop_id").agg(F.min("spot").alias("spot")))
    walks = extended.where("kind = 'walk'").join(one.toDF("source", "a"), "source").join(one.toDF("target", "b"), "target")
    links = walks.select("a", "b").union(spots).union(spots.select("spot", "stop_id")).where("a <> b").distinct()
    return extended.where("kind = 'ride'").select("source", "target", "weight").union(links.withColumn("weight", F.lit(1.0)))
