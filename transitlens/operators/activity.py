"""Service activity reports: trips per route, calls per hour, trip running times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trips_per_route(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Distinct trips and calls of each route id of ``routes``; 0 when none.

    Calls are counted per trip before the join, so the big table is aggregated
    map-side and only one row per trip meets the route assignment. A repeated
    trip row does not multiply calls; a trip naming two routes counts for both.
    """
    trip_routes = trips.select("trip_id", "route_id").distinct()
    calls = stop_times.groupBy("trip_id").agg(F.count(F.lit(1)).alias("calls"))
    per_route = (
        trip_routes.join(calls, "trip_id", "left")
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.coalesce("calls", F.lit(0))).alias("calls"))
    )
    ids = routes.select("route_id").distinct()
    return ids.join(per_route, "route_id", "left").select(
        "route_id",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
    )


def hourly_stop_events(fact: DataFrame) -> DataFrame:
    """Calls, distinct trips and distinct stops per wrapped hour of the day."""
    return (
        fact.where(F.col("hour_of_day").isNotNull())
        .groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("stop_events"),
            F.count_distinct("trip_id").alias("trips"),
            F.count_distinct("stop_id").alias("stops"),
        )
    )


def trip_run_times(fact: DataFrame) -> DataFrame:
    """Calls, first departure, last arrival and running minutes of every trip id."""
    return (
        fact.groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.min("departure_sec").alias("first_departure_sec"),
            F.max("arrival_sec").alias("last_arrival_sec"),
        )
        .withColumn(
            "run_min", (F.col("last_arrival_sec") - F.col("first_departure_sec")) / F.lit(60.0)
        )
    )


def route_type_counts(dim_routes: DataFrame) -> DataFrame:
    """Routes per type label, most frequent first."""
    return (
        dim_routes.groupBy(F.col("route_type_desc").alias("Type"))
        .agg(F.count(F.lit(1)).alias("Routes"))
        .orderBy(F.col("Routes").desc(), F.col("Type"))
    )
