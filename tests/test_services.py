"""Service dates, headways per service and date, running-time spread and district matrices."""

from __future__ import annotations

import math
import statistics

import pytest
from conftest import hand_feed

from transitlens.operators import crowding, dimensions, graph, routing

WEEKEND = "service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, " \
          "saturday int, sunday int, start_date string, end_date string"


def test_district_matrix_keeps_unreachable_pairs(spark):
    feed = hand_feed(spark)
    edges = graph.graph_edges(graph.stop_hops(dimensions.fact_stop_times(feed["stop_times"])))
    vertices = graph.graph_vertices(feed["stops"], edges)
    areas = spark.createDataFrame([(1, 10), (1, 10), (1, 40), (2, 40), (2, 99), (3, 20)], "area_id bigint, stop_id bigint")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in routing.district_matrix(areas, edges, vertices).collect()}
    assert set(found) == {(1, 10, 40), (1, 40, 10), (2, 40, 99), (2, 99, 40)}
    # Medians: Alpha to Bravo 330.5 s, Bravo to Cross 300 s, Cross to Delta 600 s; the direct hop to Cross takes 900 s.
    assert found[1, 10, 40] == (1230.5, 4)
    assert found[1, 40, 10] == found[2, 40, 99] == (None, None)


def test_trips_are_dealt_out_like_their_calls(spark):
    """However small their files look, no task gets all trips."""
    calls = spark.range(20).selectExpr("id % 4 as trip_id", "id as stop_id", "28800 + id as arrival_sec", "8 as hour_of_day")
    trips = spark.range(4).selectExpr("id as trip_id", "id % 2 as route_id", "'WEEKDAY' as service_id")
    routes = spark.range(2).selectExpr("id as route_id", "'1' as route_short_name", "'One' as route_long_name")
    peak = crowding.peak_stop_times(calls, trips, routes, trip_columns=["service_id"])
    assert "ShuffledHashJoin [trip_id" in peak._jdf.queryExecution().executedPlan().toString()
    assert {(r["trip_id"], r["route_id"]) for r in peak.collect()} == {(i, i % 2) for i in range(4)}
    assert peak.count() == 20
