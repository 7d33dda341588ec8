"""The star schema: four dimensions and the stop-time fact table.

Every builder is a narrow projection of one feed table, so the warehouse build
never shuffles. Rows are neither dropped nor repaired: repeated rows, orphan
references, nulls and unparseable times all pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.labels import route_type_label
from transitlens.functions.service_time import hour_of_day, seconds_from_parts, time_parts
from transitlens.schema import DIM_CALENDAR


def dim_stops(stops: DataFrame) -> DataFrame:
    """One row per stop row: id, name and the coordinates renamed."""
    return stops.select(
        "stop_id",
        "stop_name",
        F.col("stop_lat").alias("latitude"),
        F.col("stop_lon").alias("longitude"),
    )


def dim_routes(routes: DataFrame) -> DataFrame:
    """One row per route row with a ``Bus``/``Other`` type label."""
    return routes.select(
        "route_id",
        "route_short_name",
        "route_long_name",
        route_type_label("route_type").alias("route_type_desc"),
    )


def dim_calendar(calendar: DataFrame) -> DataFrame:
    """The service calendar passed through; dates stay ``YYYYMMDD`` text."""
    return calendar.select(*[name for name, _ in DIM_CALENDAR])


def dim_trips(trips: DataFrame) -> DataFrame:
    """Six trip columns; a feed without ``shape_id`` gets a null shape."""
    shape = F.col("shape_id") if "shape_id" in trips.columns else F.lit(None).cast("string")
    return trips.select(
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        shape.alias("shape_id"),
    )


def fact_stop_times(stop_times: DataFrame, strict: bool = False) -> DataFrame:
    """One row per scheduled call with arrival and departure seconds and the wrapped hour.

    With ``strict`` a malformed time text fails the job instead of giving null.
    """
    staged = stop_times.select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        time_parts("arrival_time").alias("__tl_arrival_parts"),
        time_parts("departure_time").alias("__tl_departure_parts"),
    )
    return staged.select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
        seconds_from_parts("arrival_time", "__tl_arrival_parts", strict).alias("arrival_sec"),
        seconds_from_parts("departure_time", "__tl_departure_parts", strict).alias("departure_sec"),
    ).withColumn("hour_of_day", hour_of_day("arrival_sec"))
