"""The stop graph: hops between consecutive calls and median-weighted edges.

A hop pairs each call of a trip with the next call of the same trip; its travel
time runs from departure to next departure, so the dwell at the next stop is
included. Hops with zero, negative or missing time are dropped and not bridged.
An edge joins two stops that some trip serves one after the other; its weight is
the exact median travel time of its hops over all trips, routes and hours. Edges
carry no route, so a path may change routes at any shared stop for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import stop_label
from transitlens.functions.neighbours import HOT_GROUP_ROWS, neighbour_in_group, tasks_for


def _paired_calls(fact: DataFrame, hot_rows: int) -> DataFrame:
    order = [F.col("stop_sequence").asc(), F.col("departure_sec").asc_nulls_last(), F.col("stop_id").asc()]
    calls = fact.select("trip_id", "stop_sequence", "stop_id", "departure_sec")
    paired = neighbour_in_group(
        calls, ["trip_id"], order, {"stop_id": "next_stop_id", "departure_sec": "next_departure_sec"},
        found="has_next", direction="next", min_hot_rows=hot_rows,
    )
    return paired.where(F.col("has_next")).select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        "next_stop_id",
        (F.col("next_departure_sec") - F.col("departure_sec")).alias("travel_sec"),
    )


def stop_hops(fact: DataFrame, *, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Consecutive call pairs of every trip with a positive travel time in seconds.

    A trip above ``hot_rows`` calls is split across tasks
    (see :mod:`transitlens.functions.neighbours`).
    """
    return _paired_calls(fact, hot_rows).where(F.col("travel_sec") > 0).select(
        "trip_id", "stop_sequence", "stop_id", "next_stop_id", "travel_sec"
    )


def dropped_hops(fact: DataFrame, *, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Pairs discarded by :func:`stop_hops`, counted by reason: zero, negative or null time."""
    pairs = _paired_calls(fact, hot_rows)
    t = F.col("travel_sec")
    counts = pairs.agg(
        F.count_if(t == 0).alias("zero"),
        F.count_if(t < 0).alias("negative"),
        F.count_if(t.isNull()).alias("null_time"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("zero").alias("reason"), F.col("zero").alias("pairs")),
                F.struct(F.lit("negative").alias("reason"), F.col("negative").alias("pairs")),
                F.struct(F.lit("null_time").alias("reason"), F.col("null_time").alias("pairs")),
            )
        ).alias("r")
    ).select("r.reason", "r.pairs")


def graph_edges(hops: DataFrame) -> DataFrame:
    """One directed edge per (stop, next stop) with the exact median hop time as weight.

    The median of an even count is the mean of the two middle values, so weights
    are multiples of 0.5 s. The median's buffer per edge holds the distinct
    travel times of that edge only, and is combined map-side before the shuffle.
    """
    return hops.groupBy(
        F.col("stop_id").alias("source"), F.col("next_stop_id").alias("target")
    ).agg(
        F.median("travel_sec").cast("double").alias("weight"),
        F.count(F.lit(1)).alias("observations"),
    )


def stop_names(stops: DataFrame) -> DataFrame:
    """One row per stop id of ``stops``: the least non-null name in code-point order."""
    return stops.groupBy("stop_id").agg(F.min("stop_name").alias("stop_name"))


def graph_vertices(stops: DataFrame, edges: DataFrame) -> DataFrame:
    """Every stop id of ``stops`` plus every edge endpoint, with its name if known."""
    named = stop_names(stops).withColumn("in_stops", F.lit(True))
    endpoints = edge_endpoints(edges)
    return (
        endpoints.join(named, "stop_id", "full_outer")
        .select(
            "stop_id",
            "stop_name",
            F.coalesce(F.col("in_stops"), F.lit(False)).alias("in_stops"),
        )
    )


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Distinct stop ids that are a source or target of an edge."""
    return (
        edges.select(F.explode(F.array("source", "target")).alias("stop_id"))
        .distinct()
    )


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: vertex and edge counts."""
    nodes = vertices.select(F.count(F.lit(1))).scalar()
    return edges.agg(F.count(F.lit(1)).alias("edges")).select(nodes.alias("nodes"), "edges")


def edge_list_graph(edges: DataFrame) -> DataFrame:
    """Size of the graph rebuilt from an edge list alone: endpoints and edges."""
    nodes = edge_endpoints(edges).select(F.count(F.lit(1))).scalar()
    return edges.agg(F.count(F.lit(1)).alias("edges")).select(nodes.alias("nodes"), "edges")


def isolated_stops(vertices: DataFrame, edges: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Vertices no edge touches, and whether any call names them."""
    lonely = vertices.join(edge_endpoints(edges), "stop_id", "left_anti")
    called = stop_times.select("stop_id").distinct().withColumn("served", F.lit(True))
    return lonely.join(called, "stop_id", "left").select(
        "stop_id", "stop_name", F.coalesce(F.col("served"), F.lit(False)).alias("served")
    )


def transfer_stops(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Stops served by two or more routes, with their distinct routes and trips."""
    routes = trips.groupBy("trip_id").agg(F.collect_set(F.struct("route_id")).alias("routes"))
    # Nearly all pairs of stop and trip differ, so they are compared after they are dealt out, in tasks of bounded size.
    calls = stop_times.select("stop_id", "trip_id").repartition(tasks_for(stop_times, stop_times.count()), "trip_id").distinct()
    served = calls.join(routes, "trip_id").select("stop_id", F.posexplode("routes").alias("place", "route"))
    # A trip counts with the first of its routes.
    by_route = served.groupBy("stop_id", "route.route_id").agg(F.count_if(F.col("place") == 0).alias("trips"))
    return by_route.groupBy("stop_id").agg(F.count("route_id").alias("routes"), F.sum("trips").alias("trips")).where(F.col("routes") >= 2)


def stop_labels(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Label of each stop id that a call names: its least name, or the id as text."""
    ids = stop_times.select("stop_id").distinct()
    return ids.join(stop_names(stops), "stop_id", "left").select(
        "stop_id", stop_label("stop_id", "stop_name").alias("label")
    )
