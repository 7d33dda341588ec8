"""Named stop, coverage and activity queries over a feed folder: each takes (spark, feed_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import activity, crowding, graph, stops
from transitlens.plans.common import model


def dim_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop dimension."""
    return model(spark, feed_dir).dim_stops


def dim_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Route dimension with a type label."""
    return model(spark, feed_dir).dim_routes


def dim_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar dimension."""
    return model(spark, feed_dir).dim_calendar


def dim_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trip dimension."""
    return model(spark, feed_dir).dim_trips


def fact_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fact table of scheduled calls with seconds and the wrapped hour."""
    return model(spark, feed_dir).fact


def stop_directory(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct stop names in code-point order."""
    return stops.stop_directory(model(spark, feed_dir).feed["stops"])


def stop_name_to_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stop name with the largest id carrying it."""
    return stops.stop_name_to_id(model(spark, feed_dir).feed["stops"])


def ambiguous_stop_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop names shared by several ids."""
    return stops.ambiguous_stop_names(model(spark, feed_dir).feed["stops"])


def unserved_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops that no call uses."""
    m = model(spark, feed_dir)
    return stops.unserved_stops(m.feed["stops"], m.feed["stop_times"])


def stop_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Coordinates of every stop row with a position."""
    return stops.stop_points(model(spark, feed_dir).dim_stops)


def stop_density(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stops per 0.01-degree grid cell."""
    return stops.stop_density(model(spark, feed_dir).dim_stops)


def busiest_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 20 stops with the most calls."""
    m = model(spark, feed_dir)
    return stops.busiest_stops(m.feed["stop_times"], m.feed["trips"], m.feed["stops"], 20)


def trips_per_route(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips and calls per route."""
    m = model(spark, feed_dir)
    return activity.trips_per_route(m.feed["routes"], m.feed["trips"], m.feed["stop_times"])


def hourly_stop_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calls, trips and stops per hour of the day."""
    return activity.hourly_stop_events(model(spark, feed_dir).fact)


def trip_run_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running time of every trip."""
    return activity.trip_run_times(model(spark, feed_dir).fact)


def route_type_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routes per type label."""
    return activity.route_type_counts(model(spark, feed_dir).dim_routes)


def stage_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts at each stage of the feed-to-graph jobs."""
    m = model(spark, feed_dir)
    return crowding.stage_counts([
        ("fact_rows", m.fact),
        ("peak_rows", m.stored_peak),
        ("headways", m.headways),
        ("routes_scored", m.route_risk),
        ("hops", m.hops),
        ("edges", m.edges),
        ("nodes", m.vertices),
        ("stops", m.dim_stops),
    ])



