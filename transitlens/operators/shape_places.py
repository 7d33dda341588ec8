"""Calls placed on the line that their trip follows, always onward in travel order.

Trips with the same line and the same stops are placed once. Each stop of such a
pattern may lie on any segment of the line, at the spot nearest to it. Of all choices
in which spots never move backwards, the one with the least sum of distances is
taken. So a stop that a line passes twice gets the passing that fits its neighbours.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.walking import stop_positions

# The placing runs inside Python tasks; executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

METRES_PER_DEGREE = 111_195.0
# Different stop sequences of one line that meet in one task.
PATTERNS_PER_TASK = 5_000
# Distances are added as whole micrometres, so that equal sums are equal.
_MICRO = 1e6
_NEVER = np.iinfo(np.int64).max // 4
_PLACED = "shape_id string, stops array<bigint>, along array<bigint>, offset array<bigint>"


def _nearest_spots(line: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each segment of ``line``: where along the line its spot nearest to a stop lies, and how far from it."""
    start, step = line[:-1], np.diff(line, axis=0)
    length = np.hypot(step[:, 0], step[:, 1])
    before = np.concatenate([[0.0], np.cumsum(length)[:-1]])
    away = positions[:, None, :] - start
    share = np.clip((away * step).sum(axis=2) / np.where(length > 0, length**2, 1.0), 0.0, 1.0)
    gap = away - share[:, :, None] * step
    distance = np.rint(np.hypot(gap[:, :, 0], gap[:, :, 1]) * _MICRO).astype(np.int64)
    nearest = distance.argmin(axis=0), np.arange(len(start))
    return np.rint((before + share[nearest] * length) * _MICRO).astype(np.int64), distance[nearest]


def _onward(spots: list[tuple[np.ndarray, np.ndarray]]) -> list[int] | None:
    """The segment of each stop in the best onward choice, or None if there is none.

    Costs are kept for the first stop of each block only and worked out again on the
    way back, so memory grows with the square root of the number of stops.
    """
    def advance(cost, i):
        """Least sums up to stop ``i`` by segment, and the segment of the stop before."""
        least = np.minimum.accumulate(cost)
        first = np.maximum.accumulate(np.where(np.concatenate([[True], cost[1:] < least[:-1]]), np.arange(len(cost)), 0))
        usable = np.searchsorted(spots[i - 1][0], spots[i][0], side="right") - 1
        reached = np.where(usable >= 0, least[usable], _NEVER)
        return np.minimum(reached + spots[i][1], _NEVER), first[usable]

    block = math.isqrt(len(spots)) + 1
    cost, kept = spots[0][1], {0: spots[0][1]}
    for i in range(1, len(spots)):
        cost, _ = advance(cost, i)
        if i % block == 0:
            kept[i] = cost
    if cost.min() >= _NEVER:
        return None
    chosen = [int(cost.argmin())]
    for begin in sorted(kept, reverse=True):
        cost, back = kept[begin], []
        for i in range(begin + 1, min(begin + block + 1, len(spots))):
            cost, came_from = advance(cost, i)
            back.append(came_from)
        for came_from in reversed(back):
            chosen.append(int(came_from[chosen[-1]]))
    return chosen[::-1]


def _place(patterns: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """Place the stops of each pattern on their line; ``points`` hold the line and the positions of the stops."""
    on_line = points["stop_id"].isna()
    line = points[on_line].sort_values(["seq", "lat", "lon"])
    if len(line) < 2:
        spots = {}
    else:
        scale = np.array([METRES_PER_DEGREE * math.cos(math.radians(line["lat"].iloc[0])), METRES_PER_DEGREE])
        flat = line[["lon", "lat"]].to_numpy() * scale
        spots = {int(stop): _nearest_spots(flat, at[["lon", "lat"]].to_numpy() * scale)
                 for stop, at in points[~on_line].groupby("stop_id")}
    rows = []
    for shape_id, stops in zip(patterns["shape_id"], patterns["stops"], strict=True):
        known = [i for i, stop in enumerate(stops) if stop in spots]
        chosen = _onward([spots[stops[i]] for i in known]) if known else None
        along, offset = [None] * len(stops), [None] * len(stops)
        for i, segment in zip(known, chosen or [], strict=False):
            along[i], offset[i] = (math.floor(int(values[segment]) / _MICRO + 0.5) for values in spots[stops[i]])
        rows.append((shape_id, list(stops), along, offset))
    return pd.DataFrame(rows, columns=["shape_id", "stops", "along", "offset"])


def stops_along_shapes(fact: DataFrame, trips: DataFrame, stops: DataFrame, shapes: DataFrame, *,
                       patterns_per_task: int = PATTERNS_PER_TASK) -> DataFrame:
    """Each call with ``along_m``, its place along the line of its trip, and ``offset_m``, how far its stop is from there.

    Trips without a known line have no rows; a trip given several lines has rows for
    each. Calls of stops without a position get nulls, as do all calls of a trip
    whose stops cannot be placed onward or whose line has a single point.
    """
    points = shapes.select("shape_id", F.col("shape_pt_sequence").alias("seq"), F.col("shape_pt_lat").alias("lat"),
                           F.col("shape_pt_lon").alias("lon")).where("lat is not null and lon is not null").distinct()
    followed = trips.select("trip_id", "shape_id").distinct().join(shapes.select("shape_id").distinct(), "shape_id", "left_semi")
    call = F.struct("stop_sequence", F.col("departure_sec").isNull().alias("untimed"), "departure_sec", "stop_id")
    runs = fact.groupBy("trip_id").agg(F.sort_array(F.collect_list(call)).alias("calls")).join(followed, "trip_id").select(
        "trip_id", "shape_id", F.col("calls.stop_sequence").alias("sequences"), F.col("calls.stop_id").alias("stops")).checkpoint()
    patterns = runs.select("shape_id", "stops").distinct().checkpoint()
    parts = patterns.groupBy("shape_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(patterns_per_task)).alias("parts"))
    split = patterns.join(parts, "shape_id").withColumn("part", F.pmod(F.xxhash64("stops"), "parts")).drop("parts")
    served = patterns.select("shape_id", F.explode("stops").alias("stop_id")).distinct().join(stop_positions(stops), "stop_id")
    around = points.withColumn("stop_id", F.lit(None).cast("bigint")).unionByName(served, allowMissingColumns=True).join(
        parts, "shape_id").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts")
    placed = split.groupBy("shape_id", "part").cogroup(around.groupBy("shape_id", "part")).applyInPandas(_place, _PLACED)
    each = F.explode(F.arrays_zip("sequences", "stops", "along", "offset")).alias("c")
    return runs.join(placed, ["shape_id", "stops"]).select("trip_id", "shape_id", each).select(
        "trip_id", "shape_id", F.col("c.sequences").alias("stop_sequence"), F.col("c.stops").alias("stop_id"),
        F.col("c.along").alias("along_m"), F.col("c.offset").alias("offset_m"))
