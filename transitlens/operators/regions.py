"""Travel times by planning area, so that a search over the network passes an area in one step.

Edges inside an area are *inner*, all others *outer*. What an area means for the
rest of the network is told by the fastest inner times between its border stops.
They are computed area by area, in as many tasks as there are areas. A search then
needs three steps: inside the area where it starts, over borders and outer edges
in distributed rounds, and from the borders into all areas at once.

Paths are compared by time, then by their number of stops. An area with very many
edges is searched in distributed rounds as well, as it may not fit in one task.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The searches run inside Python tasks; shipping them by value means that executors
# need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An area with more inner edges than this is not searched in one task.
AREA_EDGES = 1_000_000
LABEL = "stop_id bigint, total_sec double, stop_count int"


class Regions:
    """The edges of a stop graph sorted by area. A stop listed in several areas belongs to the least one."""

    def __init__(self, edges: DataFrame, stop_areas: DataFrame, area_edges: int = AREA_EDGES):
        self.area_of = stop_areas.where("area_id is not null").groupBy("stop_id").agg(F.min("area_id").alias("area_id")).checkpoint()
        ends = edges.select("source", "target", "weight")
        for end in ("source", "target"):
            ends = ends.join(self.area_of.toDF(end, f"{end}_area"), end, "left")
        ends = ends.withColumn("inner", F.coalesce(F.col("source_area") == F.col("target_area"), F.lit(False))).checkpoint()
        self.inner = ends.where("inner").select(F.col("source_area").alias("area_id"), "source", "target", "weight")
        self.outer = ends.where("not inner").select("source", "target", "weight")
        self.border = ends.where("not inner").select(F.explode(F.array(
            F.struct(F.col("source").alias("stop_id"), F.col("source_area").alias("area_id")),
            F.struct(F.col("target").alias("stop_id"), F.col("target_area").alias("area_id")))).alias("b")).select("b.*").where(
            "area_id is not null").distinct()
        self.large = self.inner.groupBy("area_id").count().where(F.col("count") > area_edges).select("area_id").checkpoint()


def fastest(links: dict[int, list[tuple[int, float]]], starts: dict[int, tuple[float, int]]) -> dict[int, tuple[float, int]]:
    """Least (seconds, stops) at every stop that can be reached from ``starts``, which already have some."""
    best = dict(starts)
    waiting = [(sec, stops, stop) for stop, (sec, stops) in starts.items()]
    heapq.heapify(waiting)
    while waiting:
        sec, stops, here = heapq.heappop(waiting)
        if (sec, stops) == best[here]:
            for there, weight in links.get(here, ()):
                new = (sec + weight, stops + 1)
                if there not in best or new < best[there]:
                    best[there] = new
                    heapq.heappush(waiting, (*new, there))
    return best


def _links(edges: pd.DataFrame) -> dict[int, list[tuple[int, float]]]:
    links = defaultdict(list)
    for source, target, weight in zip(edges["source"].tolist(), edges["target"].tolist(), edges["weight"].tolist(), strict=True):
        links[source].append((target, weight))
    return links


def _rounds(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Least ``total_sec`` and ``stop_count`` for each ``origin`` and ``stop_id``, passing one edge in a round.

    An edge has ``weight`` and ``steps``, the stops that it adds.
    """
    key, value = ["origin", "stop_id"], F.struct("total_sec", "stop_count")
    best = starts.select(*key, "total_sec", "stop_count").checkpoint()
    latest = best
    while not latest.isEmpty():
        onward = latest.join(edges, F.col("stop_id") == F.col("source")).select(
            "origin", F.col("target").alias("stop_id"), (F.col("total_sec") + F.col("weight")).alias("total_sec"),
            (F.col("stop_count") + F.col("steps")).cast("int").alias("stop_count")).groupBy(*key).agg(F.min(value).alias("new"))
        known = best.select(*key, value.alias("old"))
        latest = onward.join(known, key, "left").where("old is null or new < old").select(*key, "new.*").checkpoint()
        best = best.join(latest, key, "left_anti").unionByName(latest).checkpoint()
    return best


def region_times(regions: Regions) -> DataFrame:
    """Fastest inner time between every two different border stops of an area that inner edges connect.

    Columns: ``area_id``, ``origin``, ``destination``, ``total_sec`` and ``stop_count``, both ends included.
    """
    columns = "area_id bigint, origin bigint, destination bigint, total_sec double, stop_count int"

    def search(key, edges: pd.DataFrame, border: pd.DataFrame) -> pd.DataFrame:
        links, stops = _links(edges), border["stop_id"].tolist()
        rows = []
        for origin in stops:
            best = fastest(links, {origin: (0.0, 1)})
            rows += [(key[0], origin, stop, *best[stop]) for stop in stops if stop != origin and stop in best]
        return pd.DataFrame(rows, columns=["area_id", "origin", "destination", "total_sec", "stop_count"])

    small = [df.join(regions.large, "area_id", "left_anti").groupBy("area_id") for df in (regions.inner, regions.border)]
    found = small[0].cogroup(small[1]).applyInPandas(search, columns)
    if regions.large.isEmpty():
        return found
    border = regions.border.join(regions.large, "area_id", "left_semi")
    starts = border.select(F.col("stop_id").alias("origin"), "stop_id", F.lit(0.0).alias("total_sec"), F.lit(1).alias("stop_count"))
    reached = _rounds(starts, regions.inner.join(regions.large, "area_id", "left_semi").withColumn("steps", F.lit(1)))
    return found.unionByName(reached.where("origin <> stop_id").join(border, "stop_id").select(
        "area_id", "origin", F.col("stop_id").alias("destination"), "total_sec", "stop_count"))


def _into_areas(regions: Regions, labels: DataFrame) -> DataFrame:
    """Carry times known at some stops on to all stops that inner edges lead to."""
    placed = labels.join(regions.area_of, "stop_id", "left").select("area_id", "stop_id", "total_sec", "stop_count").checkpoint()

    def search(edges: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        starts = {stop: (sec, stops) for stop, sec, stops in known[["stop_id", "total_sec", "stop_count"]].itertuples(index=False)}
        rows = [(stop, *label) for stop, label in fastest(_links(edges), starts).items()]
        return pd.DataFrame(rows, columns=["stop_id", "total_sec", "stop_count"])

    inside = placed.where("area_id is not null")
    entered = inside.select("area_id").distinct()
    small = [df.join(regions.large, "area_id", "left_anti").groupBy("area_id")
             for df in (regions.inner.join(entered, "area_id", "left_semi"), inside)]
    found = placed.where("area_id is null").drop("area_id").unionByName(small[0].cogroup(small[1]).applyInPandas(search, LABEL))
    if regions.large.isEmpty():
        return found
    starts = inside.join(regions.large, "area_id", "left_semi").withColumn("origin", F.lit(0))
    return found.unionByName(_rounds(starts, regions.inner.join(regions.large, "area_id", "left_semi").withColumn(
        "steps", F.lit(1))).drop("origin"))


def times_from(regions: Regions, times: DataFrame, origin: DataFrame) -> DataFrame:
    """Fastest time and fewest stops from one stop (column ``origin``) to every stop that it reaches, itself included.

    ``times`` are those of :func:`region_times`. The result equals a search over all edges.
    """
    start = origin.select(F.col("origin").alias("stop_id"), F.lit(0.0).alias("total_sec"), F.lit(1).alias("stop_count"))
    across = regions.outer.withColumn("steps", F.lit(1)).unionByName(times.select(
        F.col("origin").alias("source"), F.col("destination").alias("target"), F.col("total_sec").alias("weight"),
        (F.col("stop_count") - 1).alias("steps"))).checkpoint()
    near = _into_areas(regions, start).withColumn("origin", F.lit(0))
    return _into_areas(regions, _rounds(near, across).drop("origin"))
