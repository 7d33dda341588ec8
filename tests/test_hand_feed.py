"""Known answers on a seven-trip feed whose headways, scores, edges and paths are worked by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import hand_feed
from transitlens.operators import activity, crowding, dimensions, graph, routing


@pytest.fixture(scope="module")
def feed(spark):
    return hand_feed(spark)


@pytest.fixture(scope="module")
def model(feed):
    fact = dimensions.fact_stop_times(feed["stop_times"])
    trips = dimensions.dim_trips(feed["trips"])
    routes = dimensions.dim_routes(feed["routes"])
    peak = crowding.peak_stop_times(fact, trips, routes)
    hw = crowding.headways(peak)
    risk = crowding.route_risk(crowding.route_headway_stats(hw))
    edges = graph.graph_edges(graph.stop_hops(fact))
    vertices = graph.graph_vertices(feed["stops"], edges)
    return {"fact": fact, "peak": peak, "headways": hw, "risk": risk, "edges": edges, "vertices": vertices,
            "routes": routes}


def test_route_risk_values(model):
    rows = {r["route_id"]: r for r in model["risk"].collect()}
    assert set(rows) == {1, 2}, "route 3 has a single trip, hence no headway"
    r1, r2 = rows[1], rows[2]
    assert r1["avg_headway_min"] == pytest.approx(299.166667, abs=1e-6)
    assert r1["headway_std"] == pytest.approx(305.076319, abs=1e-6)
    assert (r1["peak_trip_count"], r1["stops_served"]) == (2, 3)
    assert r1["crowding_risk_score"] == pytest.approx(1.0, abs=1e-6)
    assert r1["risk_rank"] == 1
    assert r2["avg_headway_min"] == pytest.approx(119.983333, abs=1e-6)
    assert r2["headway_std"] == 0.0
    assert (r2["peak_trip_count"], r2["stops_served"]) == (1, 1)
    assert r2["crowding_risk_score"] == 0.0
    assert r2["risk_rank"] == 2


def test_midday_gap_counts_as_a_headway(model):
    gaps = model["headways"].where((F.col("route_id") == 1) & (F.col("stop_id") == 10)).orderBy("arrival_sec")
    assert [r["headway_min"] for r in gaps.collect()] == [20.0, 580.0]


def test_network_median_wait(model):
    row = crowding.network_median_wait(model["risk"]).collect()[0]
    assert row["routes"] == 2
    assert row["median_wait_min"] == pytest.approx(209.575, abs=1e-9)


def test_split_windows_remove_the_midday_gap(model):
    split = crowding.route_headway_stats(crowding.headways_split(model["peak"]))
    r1 = split.where("route_id = 1").collect()[0]
    assert r1["avg_headway_min"] == pytest.approx(20.677778, abs=1e-6)


def test_past_midnight_and_unpadded_times(spark):
    df = spark.createDataFrame([("7:05:00", "31:00:00")], "a string, b string")
    fact = dimensions.fact_stop_times(
        df.select(F.lit(1).cast("bigint").alias("trip_id"), F.col("a").alias("arrival_time"),
                  F.col("b").alias("departure_time"), F.lit(1).cast("bigint").alias("stop_id"),
                  F.lit(1).alias("stop_sequence"))
    ).collect()[0]
    assert (fact["arrival_sec"], fact["departure_sec"], fact["hour_of_day"]) == (25500, 111600, 7)


def test_edges_and_half_second_median(model):
    edges = {(r["source"], r["target"]): r["weight"] for r in model["edges"].collect()}
    assert edges == {(10, 20): 330.5, (20, 30): 300.0, (30, 40): 600.0, (10, 30): 900.0}


def test_graph_sizes(model):
    size = graph.graph_size(model["vertices"], model["edges"]).collect()[0]
    assert (size["nodes"], size["edges"]) == (5, 4)
    alone = graph.edge_list_graph(model["edges"]).collect()[0]
    assert (alone["nodes"], alone["edges"]) == (4, 4)


def test_route_type_counts(model):
    counts = {r["Type"]: r["Routes"] for r in activity.route_type_counts(model["routes"]).collect()}
    assert counts == {"Bus": 2, "Other": 1}


def test_itinerary_labels(spark, model):
    pairs = spark.createDataFrame([(1, 10, 40)], "pair_no int, origin bigint, destination bigint")
    eta = routing.eta_pairs(model["edges"], model["vertices"], pairs)
    row = routing.eta_itinerary(eta, model["vertices"]).collect()[0]
    assert row["path_names"] == ["Alpha", "Bravo", "Cross", "Delta"]
    assert row["path_text"] == "Alpha → Bravo → Cross → Delta"
    assert row["eta_min"] == pytest.approx(1230.5 / 60)


def test_route_figures_do_not_copy_the_headways(spark):
    """Trips and stops are counted without a copy of every headway for each count."""
    rows = [(1, "a", "A", 5, t, 60 * t, 60 * t - 60, 1.0) for t in (1, 2, 2)] + [(1, "a", "A", 6, 3, 90, 30, 1.0)]
    table = spark.createDataFrame(rows, "route_id bigint, route_short_name string, route_long_name string, stop_id bigint, "
                                        "trip_id bigint, arrival_sec bigint, prev_arrival bigint, headway_min double")
    stats = crowding.route_headway_stats(table)
    assert "Expand" not in stats._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in stats.collect()] == [(1, "a", "A", 1.0, 0.0, 3, 2)]


def test_demo_searches_once(feed, model):
    """The answer and its labels come from one search."""
    demo = routing.eta_demo(feed["stops"], model["edges"], model["vertices"])
    assert len(demo.collect()) == 1
    assert demo._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("MapInPandas") <= 1
