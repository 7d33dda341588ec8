"""Groups of stops and reach counts against a plain search from every stop."""

import random

import pytest

from transitlens.operators.reach import stop_reach_counts


def _reached(edges, start):
    seen, todo = {start}, [start]
    while todo:
        here = todo.pop()
        for source, target in edges:
            if source == here and target not in seen:
                seen.add(target)
                todo.append(target)
    return seen


def _plain(stops, edges):
    reach = {s: _reached(edges, s) for s in stops}
    out = {}
    for stop in stops:
        group = [s for s in reach[stop] if stop in reach[s]]
        out[stop] = (min(group), len(group), len(reach[stop]))
    return out


def test_counts_equal_a_search_from_every_stop(spark):
    draw = random.Random(4)
    graphs = [
        [(5, 3), (3, 9), (9, 1), (1, 7), (7, 2)],
        [(1, 1), (2, 3), (3, 2), (3, 4), (4, 5), (5, 4), (5, 5)],
        [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (8, 1), (6, 9), (6, 9)],
        [(draw.randrange(16), draw.randrange(16)) for _ in range(20)],
    ]
    edges = [(20 * i + a, 20 * i + b) for i, graph in enumerate(graphs) for a, b in graph]
    stops = list(range(80))
    rows = stop_reach_counts(spark.createDataFrame([(s,) for s in stops], "stop_id bigint"),
                             spark.createDataFrame(edges, "source bigint, target bigint")).collect()
    assert len(rows) == len(stops)
    assert {r["stop_id"]: (r["group_id"], r["group_stops"], r["reachable_stops"]) for r in rows} == _plain(stops, edges)


def test_many_stops_beyond_a_group_are_estimated_closely(spark):
    edges = spark.range(1, 20001).selectExpr("0L as source", "id as target").union(
        spark.range(1, 10001).selectExpr("-1L as source", "id as target"))
    stops = spark.range(-1, 20001).withColumnRenamed("id", "stop_id")
    counts = {r["stop_id"]: r["reachable_stops"] for r in stop_reach_counts(stops, edges).where("stop_id < 2").collect()}
    assert counts[1] == 1
    assert counts[0] == pytest.approx(20001, rel=0.1)
    assert counts[-1] == pytest.approx(10001, rel=0.1)
