"""Named graph and travel-time queries over a feed folder: each takes (spark, feed_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import changes, graph, places, reach, routing
from transitlens.operators.stops import busiest_stop_ids
from transitlens.plans.common import model


def stop_hops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Consecutive stop pairs of every trip with a positive travel time."""
    return model(spark, feed_dir).hops


def dropped_hops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Pairs discarded for zero, negative or missing travel time."""
    return graph.dropped_hops(model(spark, feed_dir).fact)


def graph_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Median-weighted directed stop graph edges."""
    return model(spark, feed_dir).edges


def graph_vertices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every stop plus every edge endpoint, with its name."""
    return model(spark, feed_dir).vertices


def graph_size(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Vertex and edge counts."""
    m = model(spark, feed_dir)
    return graph.graph_size(m.vertices, m.edges)


def isolated_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Vertices that no edge touches."""
    m = model(spark, feed_dir)
    return graph.isolated_stops(m.vertices, m.edges, m.feed["stop_times"])


def transfer_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops shared by two or more routes."""
    m = model(spark, feed_dir)
    return graph.transfer_stops(m.feed["stop_times"], m.feed["trips"])


def stop_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Display label of each stop id that a call names."""
    m = model(spark, feed_dir)
    return graph.stop_labels(m.feed["stop_times"], m.feed["stops"])


def sample_stop_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """300 seeded random pairs of distinct stop ids."""
    return routing.sample_stop_pairs(model(spark, feed_dir).feed["stops"])


def eta_sample_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fastest time and path for every sampled pair."""
    m = model(spark, feed_dir)
    return routing.eta_pairs(m.edges, m.vertices, routing.sample_stop_pairs(m.feed["stops"]))


def eta_itinerary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Readable itinerary for every sampled pair."""
    m = model(spark, feed_dir)
    eta = routing.eta_pairs(m.edges, m.vertices, routing.sample_stop_pairs(m.feed["stops"]))
    return routing.eta_itinerary(eta, m.vertices)


def eta_demo(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Travel time between two seeded random stops with a short route text."""
    m = model(spark, feed_dir)
    return routing.eta_demo(m.feed["stops"], m.edges, m.vertices)


def eta_by_name(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fastest travel time for 300 seeded random pairs of stop names."""
    m = model(spark, feed_dir)
    return routing.eta_by_name(m.feed["stops"], m.edges, m.vertices)


def dashboard_eta_default(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Travel time from the first to the second stop name in sorted order."""
    m = model(spark, feed_dir)
    return routing.dashboard_eta_default(m.feed["stops"], m.edges, m.vertices)


def eta_from_busiest_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fastest time from the busiest stop to every stop it reaches."""
    m = model(spark, feed_dir)
    return routing.eta_from_busiest_stop(m.feed["stop_times"], m.edges, m.vertices)


def fewest_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Journeys from the busiest stop to every stop, from the fewest changes of route to the fastest."""
    m = model(spark, feed_dir)
    hops = m.hops.checkpoint(eager=True)
    edges = changes.route_edges(hops, m.feed["trips"], graph.graph_edges(hops))
    return changes.fewest_changes(edges, busiest_stop_ids(m.feed["stop_times"], 1).select("stop_id"))


def misplaced_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops that no bus could reach or leave in the scheduled time, by their coordinates."""
    m = model(spark, feed_dir)
    return places.misplaced_stops(m.edges, m.feed["stops"])


def stop_places(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The place of each stop id: near stops of the same name."""
    return places.stop_places(model(spark, feed_dir).feed["stops"])


def stop_reach_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For every stop, how many stops it reaches and with how many it is linked both ways."""
    m = model(spark, feed_dir)
    return reach.stop_reach_counts(m.vertices, m.edges)


def hub_eta_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Travel time matrix among the 20 busiest stops."""
    m = model(spark, feed_dir)
    return routing.hub_eta_matrix(m.feed["stop_times"], m.edges, m.vertices)


def stop_pair_od_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Travel time matrix among the stops of every district."""
    m = model(spark, feed_dir)
    return routing.district_matrix(m.feed["stop_areas"], m.edges, m.vertices)


def reachability_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of sampled stop pairs that the graph connects."""
    m = model(spark, feed_dir)
    eta = routing.eta_pairs(m.edges, m.vertices, routing.sample_stop_pairs(m.feed["stops"]),
                            with_path=False)
    return routing.reachability_rate(eta)
