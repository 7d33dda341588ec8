"""Places, misplaced stops and journeys by changes, against plain calculations on small made-up networks."""

from __future__ import annotations

import math
import random
import unicodedata

import pytest

from transitlens.functions.components import connected_groups
from transitlens.operators import places

STOP_ROW = "stop_id bigint, stop_name string, stop_lat double, stop_lon double"


def metres(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in at] for at in (a, b)]
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def least_ids(ids, links):
    """The least connected id of each id."""
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_groups(spark, seed):
    draw = random.Random(seed)
    links = [(k, k + 1) for k in range(100, 140)] + [(draw.randrange(60), draw.randrange(60)) for _ in range(40)] + [(7, 7), (300, 300)]
    draw.shuffle(links)
    got = {tuple(r) for r in connected_groups(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert got == set(least_ids({i for e in links for i in e}, links).items())


@pytest.mark.parametrize("cube_part", [2_000, 2])
def test_stop_places(spark, cube_part):
    draw = random.Random(5)
    names = ["Old  Market", " old market", "Café", "CAFÉ", "Cafe", None, "  "]
    rows = [(draw.randrange(150), draw.choice(names), 18.5 + draw.random() * .02, 73.8 + draw.random() * .02) for _ in range(160)]
    rows += rows[:9] + [(200, "Cafe", 0.0, 0.0), (201, "Cafe", 0.0, 0.0), (202, "Cafe", None, 73.8), (203, "Cafe", 18.7, 73.8), (204, "cafe", 18.7, 73.8)]

    def plain(name):
        return " ".join(unicodedata.normalize("NFC", name or "").lower().split())

    good = [r for r in rows if plain(r[1]) and r[2] and r[3]]
    links = [(a[0], b[0]) for a in good for b in good if plain(a[1]) == plain(b[1]) and metres(a[2:], b[2:]) <= 150]
    group = least_ids({r[0] for r in rows}, links)
    want = {(i, g, list(group.values()).count(g)) for i, g in group.items()}
    got = places.stop_places(spark.createDataFrame(rows, STOP_ROW), cube_part=cube_part).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert 5 < len({g for _, g, n in want if n > 1})


def test_misplaced_stops(spark):
    draw = random.Random(3)
    rows = [(s, "x", 18.5 + draw.random() * .1, 73.8 + draw.random() * .1) for s in range(20)]
    rows += [rows[0], (1, "x", 18.5, 73.8), (20, "x", 0.0, 0.0), (21, "x", None, 73.8)]
    edges = {(draw.randrange(23), draw.randrange(23)): draw.choice([60.0, 300.5, 900.0]) for _ in range(60)} | {(3, 20): 60.0, (4, 4): 60.0}
    at = {s: [r[2:] for r in rows if r[0] == s and r[2] is not None] for s in range(23)}
    speeds = {}
    for (a, b), weight in edges.items():
        if a != b and at[a] and at[b]:
            kmh = 3.6 * min(metres(p, q) for p in at[a] for q in at[b]) / weight
            speeds.setdefault(a, []).append(kmh)
            speeds.setdefault(b, []).append(kmh)
    got = places.misplaced_stops(spark.createDataFrame([(*e, w) for e, w in edges.items()], "source bigint, target bigint, weight double"),
                                 spark.createDataFrame(rows, STOP_ROW)).collect()
    assert {r["stop_id"]: (r["edges"], r["misplaced"]) for r in got} == {s: (len(v), min(v) > 120) for s, v in speeds.items()}
    assert all(r["slowest_kmh"] == pytest.approx(min(speeds[r["stop_id"]])) for r in got)
    assert {r["misplaced"] for r in got} == {True, False}
