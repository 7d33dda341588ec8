"""Access by timetable, walks between stops and feed cleaning, against plain calculations on small random feeds."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest

from transitlens.operators import  walking


@pytest.mark.parametrize("cube_part", [2000, 2])
def test_walks(spark, cube_part):
    draw = random.Random(4)
    centres = [(18.5, 73.8), (-0.0001, 0.0001), (89.9999, 10.0), (60.0, 179.9999), (60.0, -179.9999)]
    rows = [(k, lat + draw.uniform(-.002, .002), lon + draw.uniform(-.002, .002)) for k in range(60) for lat, lon in [draw.choice(centres)]]
    rows += [rows[0], (1, 18.5, 73.8), (90, None, 73.8), (91, 0.0, 0.0), (92, 18.5, None)]

    def metres(a, b):
        p, q = ([math.cos(math.radians(x[1])) * math.cos(math.radians(x[2])), math.cos(math.radians(x[1])) * math.sin(math.radians(x[2])),
                 math.sin(math.radians(x[1]))] for x in (a, b))
        return 2 * 6_371_000 * math.asin(min(1, math.dist(p, q) / 2))

    want, placed = {}, [r for r in rows if None not in r and r[1:] != (0.0, 0.0)]
    for a in placed:
        for b in placed:
            if a[0] != b[0] and metres(a, b) <= 200:
                want[a[0], b[0]] = min(metres(a, b) / 1.2, want.get((a[0], b[0]), 10**9))
    got = walking.walk_edges(spark.createDataFrame(rows, "stop_id bigint, stop_lat double, stop_lon double"), cube_part=cube_part)
    assert {(r[0], r[1]): r[2] for r in got.collect()} == pytest.approx(want, abs=1e-4)


def test_faster_of_ride_and_walk(spark):
    rides = spark.createDataFrame([(1, 2, 60.0), (2, 1, 10.0), (3, 3, 5.0), (4, 5, 7.0)], "source bigint, target bigint, weight double")
    walks = spark.createDataFrame([(1, 2, 30.0), (2, 1, 10.0), (5, 4, 8.0)], "source bigint, target bigint, weight double")
    assert {tuple(r) for r in walking.with_walks(rides, walks).collect()} == {
        (1, 2, 30.0, "walk"), (2, 1, 10.0, "ride"), (3, 3, 5.0, "ride"), (4, 5, 7.0, "ride"), (5, 4, 8.0, "walk")}


def _reach(edges, start):
    seen, todo = {start}, [start]
    while todo:
        todo = [b for a, b in edges if a in todo and b not in seen]
        seen.update(todo)
    return seen


def test_dense_stops_are_joined_by_few_edges(spark):
    """Paths are looked for among few edges, however many stops lie within a walk of each other."""
    draw = random.Random(8)
    rows = [(k, 18.5 + draw.uniform(-.001, .001) + k % 4 * .004, 73.8 + draw.uniform(-.001, .001)) for k in range(200)]
    rows += [(1, 18.6, 73.8), (300, 18.6, 73.8001), (301, 18.7, 73.8), (302, None, 73.8), (5, 18.5, 73.8)]
    stops = spark.createDataFrame(rows, "stop_id bigint, stop_lat double, stop_lon double")
    rides = [(0, 1, 60.0), (4, 8, 1.0), (8, 4, 1.0), (8, 12, 900.0), (2, 301, 9.0), (302, 3, 5.0), (7, 7, 3.0)]
    edges = spark.createDataFrame(rides, "source bigint, target bigint, weight double")
    extended = walking.extended_edges(edges, stops).cache()
    got = sorted(map(tuple, extended.collect()))
    assert got == sorted(map(tuple, walking.with_walks(edges, walking.walk_edges(stops)).collect()))
    few = {(r[0], r[1]) for r in walking.joined_by_walks(extended, stops).collect()}
    assert len(few) < 800 < 5_000 < len(got)
    for start in (0, 1, 2, 3, 300, 301, 302):
        assert _reach(few, start) == _reach({r[:2] for r in got}, start)


# Made-up feed with faults: repeats, keys with different rows, missing parents and bad times.
FAULTY = {
    "stops": ("stop_id bigint, stop_name string", [(1, "a"), (1, "a"), (2, "b"), (2, None), (2, "b"), (3, None), (3, None), (4, "d")]),
    "routes": ("route_id bigint, route_color string", [(1, None), (2, "x"), (2, "y"), (3, "z")]),
    "trips": ("trip_id bigint, route_id bigint, service_id string",
              [(1, 1, "wk"), (2, 2, "wk"), (3, 3, "none"), (4, 3, "extra"), (5, 1, "wk"), (5, 3, "wk"), (6, 9, "wk"), (4, 3, "extra")]),
    "stop_times": ("trip_id bigint, stop_id bigint, stop_sequence int, arrival_time string, departure_time string",
                   [(1, 1, 1, "7:00:00", "07:00:00"), (1, 3, 2, None, None), (1, 3, 2, None, None), (1, 2, 3, "8:00:00", "8:00:00"),
                    (1, 4, 4, "xx:00:00", None), (1, 4, 5, None, ""), (2, 1, 1, "9:00", "9:00:00"), (4, 1, 1, "25:00:00", "25:00:00"),
                    (4, 1, 2, "9:00:00", None), (4, 3, 2, "9:00:00", None), (4, 3, 2, "9:00:00", None), (99, 1, 1, None, None)]),
    "calendar": ("service_id string", [("wk",)]),
    "calendar_dates": ("service_id string", [("extra",)]),
}
