"""Streamed headways against sorting all calls at once, with late calls and restarts, on a made-up day."""

from __future__ import annotations

import itertools
import random
from transitlens.streaming.live_headways import PARTS, read_live_headways, start_live_headways

CALL = "trip_id bigint, stop_id bigint, arrival_sec bigint"


def gaps(calls, routes, longest=7200):
    series = {}
    for trip, stop, arrival in calls:
        for route in {r for t, r in routes if t == trip and arrival is not None}:
            series.setdefault((route, stop), set()).add((arrival, trip))
    return {(*key, t, a, p, (a - p) / 60) for key, s in series.items() for (p, _), (a, t) in itertools.pairwise(sorted(s)) if a - p <= longest}


def test_late_calls_and_restarts(spark, scratch):
    draw = random.Random(8)
    calls = [(draw.randrange(9), draw.choice([1, 1, 2]), draw.choice([None, *(600 * k for k in range(-2, 150))])) for _ in range(90)]
    calls += [(1, 3, 0), (1, 3, 7200), (2, 3, 14_401), (2, 3, 14_401), (3, 3, 14_401)]
    draw.shuffle(calls)
    routes = [(t, t % 2) for t in range(8)] + [(3, 5)]
    running = spark.createDataFrame(routes, "trip_id bigint, route_id bigint")
    for part in range(3):
        spark.createDataFrame(calls[part::3], CALL).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        fact = spark.readStream.schema(CALL).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        for _ in range(1 + (part == 2)):  # the last start finds nothing new
            start_live_headways(fact, running, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
        got = read_live_headways(spark, f"{scratch}/out").collect()
        want = gaps([c for k in range(part + 1) for c in calls[k::3]], routes)
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len(want) > 30


def test_few_states_for_many_series(spark, scratch):
    spark.range(3000).selectExpr("id as trip_id", "id % 1000 as stop_id", "36000 + id as arrival_sec").write.parquet(f"{scratch}/in")
    running = spark.range(3000).selectExpr("id as trip_id", "id % 1000 div 10 as route_id")
    query = start_live_headways(spark.readStream.schema(CALL).parquet(f"{scratch}/in"), running, f"{scratch}/out", f"{scratch}/ck")
    query.awaitTermination()
    assert read_live_headways(spark, f"{scratch}/out").count() == 2000
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= PARTS
