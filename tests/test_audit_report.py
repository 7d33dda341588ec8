"""The one-pass audit report agrees with the separate audit checks it combines."""

from __future__ import annotations

import os

import pytest

from transitlens.operators import quality
from transitlens.plans.common import read_feed


@pytest.mark.parametrize("feed_name", ["sf0.001", "odd"])
def test_report_sections_match_the_separate_checks(spark, feed_name):
    feed = read_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], feed_name))
    report = quality.feed_audit(feed).collect()

    def section(name):
        return {(r["subject"], r["measure"]): r["value"] for r in report if r["section"] == name}

    shapes = {(r["table_name"], "rows"): float(r["rows"]) for r in quality.table_shapes(feed).collect()}
    nulls = {
        (f"{r['table_name']}.{r['column_name']}", "null_count"): float(r["null_count"])
        for r in quality.null_counts(feed).collect()
    }
    dupes = {(r["table_name"], "duplicates"): float(r["duplicates"]) for r in quality.duplicate_rows(feed).collect()}
    assert section("shapes") == shapes
    assert section("nulls") == nulls
    assert section("duplicate_rows") == dupes
    assert len(report) == len({(r["section"], r["subject"], r["measure"]) for r in report})


@pytest.mark.parametrize("limit", [10**6, 0])
def test_only_rows_with_a_repeated_key_are_compared(spark, monkeypatch, limit):
    """Rows are compared column by column only where a key stands twice, and copies are found all the same."""
    monkeypatch.setattr(quality, "BROADCAST_KEYS", limit)
    rows = [(t, n, "x") for t in range(50) for n in range(10)]
    rows += [(3, 4, "x"), (3, 4, "x"), (3, 4, "y"), (None, 1, "x"), (None, 1, "x"), (7, None, "x"), (7, None, None), (8, None, "x")]
    table = spark.createDataFrame(rows, "trip_id bigint, stop_sequence int, note string")
    compared = quality._maybe_repeated(table, ("trip_id", "stop_sequence"))
    assert compared.count() == (len(rows) if limit == 0 else 13 + 2 + 12)
    found = spark.range(1).select(
        quality.surplus_rows(compared), quality.surplus_rows(table, ("trip_id", "stop_sequence")), quality.surplus_rows(table, ("trip_id",)))
    assert tuple(found.first()) == (3, 5, len(rows) - 51)
