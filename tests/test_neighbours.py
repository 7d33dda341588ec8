"""The neighbour helper's split path against brute force and against the plain window."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from transitlens.functions import neighbours
from transitlens.functions.neighbours import neighbour_in_group
from transitlens.operators import crowding, graph
from transitlens.plans.common import model

# (g, t, v): group, order key, value. Group "b" repeats one row three times, group None is a
# null key, group "c" has one row, and "a" has a repeated row in the middle of its order.
ROWS = [
    ("a", 1, 10), ("a", 2, 20), ("a", 2, 20), ("a", 5, 50), ("a", 9, 90),
    ("b", 3, 30), ("b", 3, 30), ("b", 3, 30), ("b", 4, None),
    (None, 1, 11), (None, 7, 77),
    ("c", 8, 80),
]


def brute(rows, direction):
    """(g, t, v, neighbour v, found) by sorting each group in Python."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        members = sorted(members, key=lambda r: r[1])
        for i, (g, t, v) in enumerate(members):
            j = i - 1 if direction == "previous" else i + 1
            if 0 <= j < len(members):
                out.append((g, t, v, members[j][2], True))
            else:
                out.append((g, t, v, None, False))
    return Counter(out)


def run(spark, direction, **kw):
    df = spark.createDataFrame(ROWS, "g string, t int, v int")
    got = neighbour_in_group(df, ["g"], [F.col("t").asc()], {"v": "nv"}, "found", direction, **kw)
    return Counter(tuple(r) for r in got.select("g", "t", "v", "nv", "found").collect())


def test_window_path_matches_brute_force(spark):
    for direction in ("previous", "next"):
        assert run(spark, direction) == brute(ROWS, direction)


def test_split_path_matches_brute_force(spark):
    for direction in ("previous", "next"):
        assert run(spark, direction, min_hot_rows=0) == brute(ROWS, direction)


def test_split_path_with_small_copy_chunks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COPY_CHUNK_ROWS", 1)
    rows = ROWS + [("b", 3, 30)] * 5
    df = spark.createDataFrame(rows, "g string, t int, v int")
    got = neighbour_in_group(df, ["g"], [F.col("t").asc()], {"v": "nv"}, "found",
                             min_hot_rows=0)
    assert Counter(tuple(r) for r in got.select("g", "t", "v", "nv", "found").collect()) == brute(rows, "previous")


def test_only_groups_above_the_threshold_are_hot(spark):
    df = spark.createDataFrame(ROWS, "g string, t int, v int")
    keys = neighbours.hot_group_keys(df, ["g"], min_rows=3)
    assert sorted(r["g"] for r in keys.collect()) == ["a", "b"]
    assert neighbours.hot_group_keys(df, ["g"], min_rows=5) is None
    # However many groups there are, each one above the threshold is split.
    assert neighbours.hot_group_keys(df, ["g"], min_rows=0).count() == df.select("g").distinct().count()


def _feed_model(spark, name):
    return model(spark, os.path.join(os.environ["TEST_DATA_DIR"], name))


def test_headways_and_hops_agree_with_hot_series_split(spark):
    for name in ("sf0.01", "odd"):
        m = _feed_model(spark, name)
        cols = ["route_id", "stop_id", "trip_id", "arrival_sec", "prev_arrival", "headway_min"]
        plain = Counter(tuple(r) for r in crowding.headways(m.peak).select(*cols).collect())
        split = Counter(tuple(r) for r in crowding.headways(m.peak, hot_rows=0).select(*cols).collect())
        assert plain == split and plain
        plain_hops = Counter(tuple(r) for r in graph.stop_hops(m.fact).collect())
        split_hops = Counter(tuple(r) for r in graph.stop_hops(m.fact, hot_rows=0).collect())
        assert plain_hops == split_hops and plain_hops


def test_tasks_have_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 50)
    df = spark.range(3000).selectExpr("id % 600 as g", "id as t")
    got = neighbour_in_group(df, ["g"], [F.col("t").asc()], {"t": "before"}, "found")
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 150
