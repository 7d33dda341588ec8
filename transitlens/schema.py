"""Declared column types of a GTFS feed and of the tables built from it.

Feed columns are matched by name, never by position. Identifiers that the
jobs join on (route, stop and trip ids) are 64-bit integers; names, codes,
service times and dates stay text; sequence numbers, flags, types and
directions are ints; coordinates and distances are doubles.
"""

from __future__ import annotations

# The eight tables of a feed, in the order the audit reports them.
FEED_TABLES = (
    "agency",
    "feed_info",
    "calendar",
    "routes",
    "stops",
    "trips",
    "stop_times",
    "shapes",
)

# Declared Spark SQL type of every known feed column.
FEED_COLUMN_TYPES: dict[str, dict[str, str]] = {
    "agency": {
        "agency_id": "string",
        "agency_name": "string",
        "agency_url": "string",
        "agency_timezone": "string",
        "agency_lang": "string",
        "agency_phone": "string",
        "agency_email": "string",
    },
    "feed_info": {
        "feed_publisher_name": "string",
        "feed_publisher_url": "string",
        "feed_lang": "string",
        "feed_start_date": "string",
        "feed_end_date": "string",
        "feed_version": "string",
        "feed_contact_url": "string",
    },
    "calendar": {
        "service_id": "string",
        "monday": "int",
        "tuesday": "int",
        "wednesday": "int",
        "thursday": "int",
        "friday": "int",
        "saturday": "int",
        "sunday": "int",
        "start_date": "string",
        "end_date": "string",
    },
    "routes": {
        "route_id": "bigint",
        "agency_id": "string",
        "route_short_name": "string",
        "route_long_name": "string",
        "route_type": "int",
        "route_color": "string",
    },
    "stops": {
        "stop_id": "bigint",
        "stop_code": "string",
        "stop_name": "string",
        "stop_lat": "double",
        "stop_lon": "double",
        "zone_id": "string",
        "wheelchair_boarding": "int",
    },
    "trips": {
        "trip_id": "bigint",
        "route_id": "bigint",
        "service_id": "string",
        "trip_headsign": "string",
        "direction_id": "int",
        "shape_id": "string",
    },
    "stop_times": {
        "trip_id": "bigint",
        "arrival_time": "string",
        "departure_time": "string",
        "stop_id": "bigint",
        "stop_sequence": "int",
        "stop_headsign": "string",
        "pickup_type": "int",
        "drop_off_type": "int",
        "shape_dist_traveled": "double",
        "timepoint": "int",
    },
    "shapes": {
        "shape_id": "string",
        "shape_pt_lat": "double",
        "shape_pt_lon": "double",
        "shape_pt_sequence": "int",
        "shape_dist_traveled": "double",
    },
    "calendar_dates": {
        "service_id": "string",
        "date": "string",
        "exception_type": "int",
    },
    "stop_areas": {
        "area_id": "bigint",
        "stop_id": "bigint",
    },
}

# Columns the jobs read; a table without one of them cannot be processed.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "agency": ("agency_id",),
    "feed_info": (),
    "calendar": (
        "service_id",
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
        "start_date",
        "end_date",
    ),
    "routes": ("route_id", "route_short_name", "route_long_name", "route_type"),
    "stops": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "trips": ("trip_id", "route_id", "service_id", "trip_headsign", "direction_id"),
    "stop_times": ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"),
    "shapes": ("shape_id",),
    "calendar_dates": ("service_id", "date", "exception_type"),
    "stop_areas": ("area_id", "stop_id"),
}

# Optional columns that the jobs read; when a feed lacks one it is added as null.
OPTIONAL_FILLED_COLUMNS: dict[str, tuple[str, ...]] = {
    "trips": ("shape_id",),
}

# Star schema and derived tables: column name and type, in output order.
DIM_STOPS = (
    ("stop_id", "bigint"),
    ("stop_name", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
)
DIM_ROUTES = (
    ("route_id", "bigint"),
    ("route_short_name", "string"),
    ("route_long_name", "string"),
    ("route_type_desc", "string"),
)
DIM_CALENDAR = tuple(
    (name, FEED_COLUMN_TYPES["calendar"][name]) for name in REQUIRED_COLUMNS["calendar"]
)
DIM_TRIPS = (
    ("trip_id", "bigint"),
    ("route_id", "bigint"),
    ("service_id", "string"),
    ("trip_headsign", "string"),
    ("direction_id", "int"),
    ("shape_id", "string"),
)
FACT_STOP_TIMES = (
    ("trip_id", "bigint"),
    ("stop_id", "bigint"),
    ("stop_sequence", "int"),
    ("arrival_time", "string"),
    ("departure_time", "string"),
    ("arrival_sec", "bigint"),
    ("departure_sec", "bigint"),
    ("hour_of_day", "int"),
)
ROUTE_RISK = (
    ("route_id", "bigint"),
    ("route_short_name", "string"),
    ("route_long_name", "string"),
    ("avg_headway_min", "double"),
    ("headway_std", "double"),
    ("peak_trip_count", "bigint"),
    ("stops_served", "bigint"),
    ("headway_score", "double"),
    ("variability_score", "double"),
    ("crowding_risk_score", "double"),
    ("risk_rank", "int"),
)
GRAPH_EDGES = (
    ("source", "bigint"),
    ("target", "bigint"),
    ("weight", "double"),
)

WAREHOUSE_SCHEMAS = {
    "dim_stops": DIM_STOPS,
    "dim_routes": DIM_ROUTES,
    "dim_calendar": DIM_CALENDAR,
    "dim_trips": DIM_TRIPS,
    "fact_stop_times": FACT_STOP_TIMES,
}


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    """Spark DDL string for a column list, e.g. ``"stop_id bigint, stop_name string"``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
