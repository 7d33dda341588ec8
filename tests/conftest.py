"""Shared fixtures: one local Spark session and small feeds built in the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from transitlens.sources.feed import feed_from_frames


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("transitlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        folder = tempfile.mkdtemp(prefix="transitlens-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 feeds."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for the outputs of one test."""
    return tempfile.mkdtemp(prefix="transitlens-run-")


STOPS = [
    (10, "Alpha", 18.50, 73.80),
    (20, "Bravo", 18.51, 73.81),
    (30, "Cross", 18.52, 73.82),
    (40, "Delta", 18.53, 73.83),
    (50, "Alpha", 18.54, 73.84),
]
ROUTES = [(1, "A1", "1", "Route one", 3), (2, "A1", "2", "Route two", 3), (3, "A1", "3", "Route three", 0)]
TRIPS = [
    ("t1", 1), ("t2", 1), ("t3", 1), ("t4", 1), ("t5", 2), ("t6", 2), ("t7", 3),
]
TRIP_IDS = {f"t{i}": i for i in range(1, 8)}
# (trip, stop, arrival, departure) in call order.
CALLS = [
    ("t1", 10, "07:00:00", "07:00:00"), ("t1", 20, "07:05:00", "07:05:00"), ("t1", 30, "07:10:00", "07:10:00"),
    ("t2", 10, "07:20:00", "07:20:00"), ("t2", 20, "07:26:01", "07:26:01"), ("t2", 30, "07:31:01", "07:31:01"),
    ("t3", 10, "17:00:00", "17:00:00"), ("t3", 20, "17:05:00", "17:05:00"), ("t3", 30, "17:05:00", "17:05:00"),
    ("t4", 10, "25:10:00", "25:10:00"), ("t4", 20, "25:17:00", "25:17:00"), ("t4", 30, "25:23:00", "25:23:00"),
    ("t5", 30, "08:00:00", "08:00:00"), ("t5", 40, "08:10:00", "08:10:00"),
    ("t6", 30, "09:59:59", "09:59:59"), ("t6", 40, "10:09:59", "10:09:59"),
    ("t7", 10, "08:00:00", "08:00:00"), ("t7", 30, "08:14:00", "08:15:00"),
]


def hand_frames(spark, *, stops=None, routes=None, trips=None, calls=None, drop_shape=False):
    """DataFrames of the small hand-checked feed; every argument can replace a table's rows."""
    stops = STOPS if stops is None else stops
    routes = ROUTES if routes is None else routes
    trips = TRIPS if trips is None else trips
    calls = CALLS if calls is None else calls
    seq: dict[int, int] = {}
    call_rows = []
    for trip, stop, arr, dep in calls:
        tid = TRIP_IDS.get(trip, trip) if isinstance(trip, str) else trip
        seq[tid] = seq.get(tid, 0) + 1
        call_rows.append((tid, arr, dep, stop, seq[tid]))
    trip_rows = [
        (TRIP_IDS.get(t, t) if isinstance(t, str) else t, r, "WEEKDAY", "head", 0, "s1")
        for t, r in trips
    ]
    frames = {
        "agency": spark.createDataFrame([("A1", "Agency", "http://a", "UTC")],
                                        "agency_id string, agency_name string, agency_url string, agency_timezone string"),
        "feed_info": spark.createDataFrame([("P", "http://p", "en", "20260101", "20261231", "1", "http://c")],
                                           "feed_publisher_name string, feed_publisher_url string, feed_lang string, "
                                           "feed_start_date string, feed_end_date string, feed_version string, "
                                           "feed_contact_url string"),
        "calendar": spark.createDataFrame([("WEEKDAY", 1, 1, 1, 1, 1, 1, 1, "20260101", "20261231")],
                                          "service_id string, monday int, tuesday int, wednesday int, thursday int, "
                                          "friday int, saturday int, sunday int, start_date string, end_date string"),
        "routes": spark.createDataFrame(routes, "route_id bigint, agency_id string, route_short_name string, "
                                                "route_long_name string, route_type int"),
        "stops": spark.createDataFrame(stops, "stop_id bigint, stop_name string, stop_lat double, stop_lon double"),
        "trips": spark.createDataFrame(trip_rows, "trip_id bigint, route_id bigint, service_id string, "
                                                  "trip_headsign string, direction_id int, shape_id string"),
        "stop_times": spark.createDataFrame(call_rows, "trip_id bigint, arrival_time string, departure_time string, "
                                                       "stop_id bigint, stop_sequence int"),
        "shapes": spark.createDataFrame([("s1", 18.5, 73.8, 1, 0.0)], "shape_id string, shape_pt_lat double, "
                                        "shape_pt_lon double, shape_pt_sequence int, shape_dist_traveled double"),
    }
    if drop_shape:
        frames["trips"] = frames["trips"].drop("shape_id")
    return frames


def hand_feed(spark, **changes):
    """The hand-checked feed as a typed :class:`Feed`."""
    return feed_from_frames(hand_frames(spark, **changes))
