"""A warehouse brought up to date with new feed versions, against one built anew."""

import os
from collections import Counter

from conftest import CALLS, ROUTES, STOPS, TRIPS, hand_feed
from transitlens.sources.updates import TABLES, list_changes, read_followed_warehouse, update_warehouse


def files(root):
    return {f"{folder}/{f}" for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet") and "/parts/" not in folder}


def update(spark, root, feed):
    """The changes, after checking that the stored tables equal those built from ``feed``."""
    changes = {tuple(row) for row in list_changes(update_warehouse(feed, root, buckets=8)).collect()}
    stored = read_followed_warehouse(spark, root, buckets=8)
    for source, (_, name, build) in TABLES.items():
        assert stored[name].columns == build(feed[source]).columns
        assert Counter(map(tuple, stored[name].collect())) == Counter(map(tuple, build(feed[source]).collect())), name
    return changes


def test_updates_equal_a_new_build_and_rewrite_only_changed_buckets(spark, scratch):
    first = hand_feed(spark)
    stops = [(10, None, 18.50, 73.80), *STOPS[2:], STOPS[2], (60, "Echo", 1.0, 2.0)]
    second = hand_feed(spark, stops=stops, calls=CALLS[:-1])
    assert len(update(spark, scratch, first)) == len(STOPS) + len(ROUTES) + 2 * len(TRIPS)
    before = files(scratch)
    assert update(spark, scratch, first) == set()
    assert files(scratch) == before
    forward = {("stops", 10, "changed"), ("stops", 20, "removed"), ("stops", 30, "changed"), ("stops", 60, "added"),
               ("stop_times", 7, "changed")}
    assert update(spark, scratch, second) == forward
    new = files(scratch) - before
    assert before < files(scratch)
    assert not any("/dim_routes/" in f or "/dim_trips/" in f for f in new)
    assert len({os.path.dirname(f) for f in new if "/fact_stop_times/" in f}) == 1
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert update(spark, scratch, first) == {(table, key, swap[change]) for table, key, change in forward}


def test_bucket_without_rows_stays_empty(spark, scratch):
    one, other = hand_feed(spark, stops=STOPS[:1]), hand_feed(spark, stops=STOPS[1:2])
    for feed in (one, other, one, other):
        update(spark, scratch, feed)
