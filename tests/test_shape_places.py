"""Calls placed along their lines, against trying every choice of segments on small made-up lines."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from transitlens.operators import shape_places


def spot(a, b, p):
    """Share of the way from ``a`` to ``b`` nearest to ``p``, and the distance."""
    d = (b[0] - a[0], b[1] - a[1])
    size = d[0] ** 2 + d[1] ** 2
    t = min(1, max(0, ((p[0] - a[0]) * d[0] + (p[1] - a[1]) * d[1]) / size)) if size else 0
    return t, math.dist(p, (a[0] + t * d[0], a[1] + t * d[1]))


def best_choice(line, places):
    """Along and offset of each place in the best onward choice, trying all; ties take the earlier spots."""
    options = []
    for positions in places:
        here, before = [], 0.0
        for a, b in itertools.pairwise(line):
            t, off = min((spot(a, b, p) for p in positions), key=lambda s: s[1])
            here.append((round(before + t * math.dist(a, b), 6), off))
            before += math.dist(a, b)
        options.append(here)
    onward = [c for c in itertools.product(*options) if all(x[0] <= y[0] for x, y in itertools.pairwise(c))]
    return min(onward, key=lambda c: (round(sum(o for _, o in c), 4), [a for a, _ in c]), default=None)


@pytest.mark.parametrize("per_task", [5_000, 1])
def test_stops_along_shapes(spark, per_task):
    draw = random.Random(4)
    near = lambda: (18.5 + draw.randrange(60) / 10_000, 73.8 + draw.randrange(60) / 10_000)
    lines = {k: [near() for _ in range(5)] for k in "abc"}
    out = [(18.5, 73.8), (18.5, 73.805), (18.503, 73.805)]
    lines["there and back"] = out + out[-2::-1]
    lines["point"] = [(18.5, 73.8)]
    shapes = [(k, *p, i) for k, line in lines.items() for i, p in enumerate(line)]
    stops = [(s, *near()) for s in range(12)] + [(3, *near()), (12, 0.0, 0.0), (13, None, 73.8), (14, 18.5001, 73.802)]
    trips = [(t, draw.choice(list("abc"))) for t in range(12)] + [(0, "b"), (1, "gone"), (20, "there and back"), (21, "point"), (22, "gone")]
    calls = [(t, n, n * 60, s) for t in range(12) for n, s in enumerate(draw.choices(range(14), k=5))]
    calls += [(20, 1, 0, 14), (20, 2, 60, 14), (20, 3, 90, 12), (21, 1, 0, 14), (22, 1, 0, 14), calls[0]]
    want = []
    for trip, shape in set(trips):
        if shape not in lines:
            continue
        turn = math.cos(math.radians(lines[shape][0][0]))
        flat = lambda lat, lon, turn=turn: (111195 * lon * turn, 111195 * lat)
        run = sorted(c for c in calls if c[0] == trip)
        at = [[flat(*p[1:]) for p in stops if p[0] == c[3] and p[1]] for c in run]
        found = iter(best_choice([flat(*p) for p in lines[shape]], [p for p in at if p]) or [] if len(lines[shape]) > 1 else [])
        want += [(trip, shape, c[1], c[3], *(next(found, (None, None)) if p else (None, None))) for c, p in zip(run, at, strict=True)]
    got = shape_places.stops_along_shapes(
        spark.createDataFrame(calls, "trip_id bigint, stop_sequence int, departure_sec bigint, stop_id bigint"),
        spark.createDataFrame(trips, "trip_id bigint, shape_id string"),
        spark.createDataFrame(stops, "stop_id bigint, stop_lat double, stop_lon double"),
        spark.createDataFrame(shapes + shapes[:3], "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence int"),
        patterns_per_task=per_task).collect()
    order = lambda r: (r[0], r[1], r[2], r[3], r[4] or 0)
    assert len(got) == len(want)
    for g, w in zip(sorted(map(tuple, got), key=order), sorted(want, key=order), strict=True):
        assert g[:4] == w[:4] and [x is None for x in g[4:]] == [x is None for x in w[4:]]
        assert all(x is None or abs(x - y) <= 0.501 for x, y in zip(g[4:], w[4:], strict=True)), (g, w)
    assert sum(w[4] is not None for w in want) > 30


def test_long_trips_are_placed_in_blocks():
    line = np.array([[0.0, 0.0], [100.0, 0.0], [100.0, 50.0], [0.0, 50.0]])
    places = [(float(x), 1.0) for x in range(0, 100, 3)] + [(float(x), 49.0) for x in range(99, 0, -3)]
    spots = [shape_places._nearest_spots(line, np.array([p])) for p in places]
    assert shape_places._onward(spots) == [0] * 34 + [1] + [2] * 32
