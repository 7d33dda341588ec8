"""Travel times by area and vehicles in service, against plain calculations on small random feeds."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from transitlens.operators import fleet, regions


@pytest.mark.parametrize(("seed", "area_edges"), [(1, 10**6), (2, 10**6), (3, 0), (4, 6)])
def test_regions(spark, seed, area_edges):
    draw = random.Random(seed)
    area = {s: draw.choice([1, 1, 2, 3, None]) for s in range(24)}
    edges = {}
    while len(edges) < 60:
        a, b = draw.randrange(24), draw.randrange(24)
        if area[a] == area[b] or draw.random() < .2:
            edges[a, b] = draw.choice([1.0, 2.0, 2.5, 7.0])
    listed = [(k, s) for s, k in area.items() if k] + [(9, s) for s, k in area.items() if k == 1] + [(None, 2)]
    links = defaultdict(list)
    for (a, b), w in edges.items():
        links[a].append((b, w))
    inner = {e: w for e, w in edges.items() if area[e[0]] and area[e[0]] == area[e[1]]}

    def shortest(edges, origin):
        best, changed = {origin: (0.0, 1)}, True
        while changed:
            changed = False
            for (a, b), w in edges.items():
                if a in best and (best[a][0] + w, best[a][1] + 1) < best.get(b, (10**9, 0)):
                    best[b], changed = (best[a][0] + w, best[a][1] + 1), True
        return best

    border = {s for e in edges if e not in inner for s in e if area[s]}
    want = {(area[a], a, b, *label) for a in border for b, label in shortest(inner, a).items() if b in border and b != a}
    parts = regions.Regions(spark.createDataFrame([(*e, w) for e, w in edges.items()], "source bigint, target bigint, weight double"),
                            spark.createDataFrame(listed, "area_id bigint, stop_id bigint"), area_edges)
    times = regions.region_times(parts).checkpoint()
    assert {tuple(r) for r in times.collect()} == want
    for origin in (0, 5):
        got = regions.times_from(parts, times, spark.createDataFrame([(origin,)], "origin bigint")).collect()
        assert sorted((r[0], (r[1], r[2])) for r in got) == sorted(shortest(edges, origin).items())


@pytest.mark.parametrize("seed", [1, 2])
def test_vehicles(spark, seed):
    draw = random.Random(seed)
    days = [date(2026, 2, 27) + timedelta(k) for k in range(5)]
    dates = [(d.strftime("%Y%m%d"), s) for d in days for s in "xyz" if draw.random() < .6]
    calls, trips = [], []
    for trip in range(12):
        start = draw.choice([0, 3600, 5000, 80_000, 86_400]) + draw.randrange(3)
        end = start + draw.choice([0, 10, 3600, 9000, 20_000])
        calls += [(trip, start, start), (trip, end, end), (trip, None, None)]
        trips += [(trip, s) for s in draw.choice(["x", "y", "xz", "xx"])]
    under_way = defaultdict(int)
    for trip in range(12):
        start, end = calls[3 * trip][1], calls[3 * trip + 1][1]
        for day in {d for d, s in dates if (trip, s) in trips}:
            base = date(int(day[:4]), int(day[4:6]), int(day[6:])).toordinal() * 86_400
            for second in range(base + start, base + end):
                under_way[second] += 1
    want = {}
    for second, n in under_way.items():
        key = (date.fromordinal(second // 86_400).strftime("%Y%m%d"), second // 3600 % 24)
        peak, total = want.get(key, (0, 0))
        want[key] = (max(peak, n), total + n)
    fact = spark.createDataFrame(calls, "trip_id bigint, departure_sec bigint, arrival_sec bigint")
    got = fleet.vehicles_in_service(fact, spark.createDataFrame(trips, "trip_id bigint, service_id string"),
                                    spark.createDataFrame(dates, "service_date string, service_id string"))
    assert {(r[0], r[1]): (r[2], round(r[3] * 3600)) for r in got.collect()} == want
