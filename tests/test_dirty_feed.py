"""Audit and model behaviour on the hand-checked feed with one defect added at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import CALLS, ROUTES, STOPS, TRIPS, hand_feed
from transitlens.operators import crowding, dimensions, quality
from transitlens.sources.feed import FeedError, load_feed


def _dupes(df):
    return {(r["table_name"]): r["duplicates"] for r in df.collect()}


def test_repeated_stop_rows(spark):
    feed = hand_feed(spark, stops=STOPS + [STOPS[1], STOPS[1]])
    assert _dupes(quality.duplicate_rows(feed))["stops"] == 2
    keys = {r["table_name"]: r["duplicates"] for r in quality.duplicate_keys(feed).collect()}
    assert keys["stops"] == 2


def test_repeated_composite_key_with_other_time(spark):
    feed = hand_feed(spark)
    st = feed.tables["stop_times"]
    extra = st.where("trip_id = 1 AND stop_sequence = 1").withColumn("arrival_time", F.lit("07:00:30"))
    feed.tables["stop_times"] = st.unionByName(extra)
    assert _dupes(quality.duplicate_rows(feed))["stop_times"] == 0
    keys = {(r["table_name"], r["key_columns"]): r["duplicates"] for r in quality.duplicate_keys(feed).collect()}
    assert keys[("stop_times", "trip_id,stop_sequence")] == 1


def test_unknown_stop_is_one_orphan_value(spark):
    feed = hand_feed(spark, calls=CALLS + [("t1", 99, "07:40:00", "07:40:00"), ("t2", 99, "07:50:00", "07:50:00")])
    ri = {r["child"]: r for r in quality.referential_integrity(feed).collect()}
    assert (ri["stop_times.stop_id"]["distinct_keys"], ri["stop_times.stop_id"]["orphan_keys"]) == (5, 1)
    orphans = quality.orphan_keys(feed).where("child = 'stop_times.stop_id'").collect()
    assert [r["key_value"] for r in orphans] == ["99"]


def test_unknown_route_drops_the_trip_from_the_star_join(spark):
    feed = hand_feed(spark, trips=[("t1", 9)] + TRIPS[1:])
    ri = {r["child"]: r["orphan_keys"] for r in quality.referential_integrity(feed).collect()}
    assert ri["trips.route_id"] == 1
    fact = dimensions.fact_stop_times(feed["stop_times"])
    peak = crowding.peak_stop_times(fact, dimensions.dim_trips(feed["trips"]), dimensions.dim_routes(feed["routes"]))
    assert peak.where("trip_id = 1").count() == 0


def test_unknown_service_is_an_orphan_but_keeps_the_trip(spark):
    feed = hand_feed(spark)
    feed.tables["trips"] = feed.tables["trips"].withColumn(
        "service_id", F.when(F.col("trip_id") == 1, F.lit("NOPE")).otherwise(F.col("service_id"))
    )
    ri = {r["child"]: r["orphan_keys"] for r in quality.referential_integrity(feed).collect()}
    assert ri["trips.service_id"] == 1
    fact = dimensions.fact_stop_times(feed["stop_times"])
    peak = crowding.peak_stop_times(fact, dimensions.dim_trips(feed["trips"]), dimensions.dim_routes(feed["routes"]))
    assert peak.where("trip_id = 1").count() == 3


def test_null_shape_is_not_an_orphan_and_absent_column_is_skipped(spark):
    feed = hand_feed(spark)
    feed.tables["trips"] = feed.tables["trips"].withColumn(
        "shape_id", F.when(F.col("trip_id") == 1, F.lit(None)).otherwise(F.col("shape_id"))
    )
    ri = {r["child"]: r for r in quality.referential_integrity(feed).collect()}
    assert ri["trips.shape_id"]["orphan_keys"] == 0
    dropped = hand_feed(spark, drop_shape=True)
    assert "trips.shape_id" not in {r["child"] for r in quality.referential_integrity(dropped).collect()}
    dim = dimensions.dim_trips(dropped["trips"])
    assert dim.where(F.col("shape_id").isNotNull()).count() == 0


def test_null_short_name_unscores_the_route(spark):
    routes = [ROUTES[0], (2, "A1", None, "Route two", 3), ROUTES[2]]
    feed = hand_feed(spark, routes=routes)
    nulls = {(r["table_name"], r["column_name"]): r["null_count"] for r in quality.null_counts(feed).collect()}
    assert nulls[("routes", "route_short_name")] == 1
    fact = dimensions.fact_stop_times(feed["stop_times"])
    peak = crowding.peak_stop_times(fact, dimensions.dim_trips(feed["trips"]), dimensions.dim_routes(feed["routes"]))
    risk = crowding.route_risk(crowding.route_headway_stats(crowding.headways(peak))).collect()
    assert [(r["route_id"], r["crowding_risk_score"]) for r in risk] == [(1, 0.0)]


@pytest.mark.parametrize("text", ["", "10:00", "aa:00:00", "1 2:00:00", "+7:00:00"])
def test_malformed_times_give_null_or_fail_when_strict(spark, text):
    calls = [("t1", 10, text, text)]
    feed = hand_feed(spark, calls=calls)
    assert dimensions.fact_stop_times(feed["stop_times"]).collect()[0]["arrival_sec"] is None
    audit = {r["column_name"]: r for r in quality.service_time_audit(feed["stop_times"]).collect()}
    assert audit["arrival_time"]["unparsed"] == 1
    with pytest.raises(Exception):
        dimensions.fact_stop_times(feed["stop_times"], strict=True).collect()


def test_header_only_tables(spark):
    feed = hand_feed(spark, stops=[], routes=[], trips=[], calls=[])
    cov = quality.coverage_summary(feed).collect()[0]
    assert (cov["total_trips"], cov["stop_time_records"], cov["avg_stops_per_trip"]) == (0, 0, None)
    bounds = quality.stop_bounds(feed["stops"]).collect()[0]
    assert bounds["lat_min"] is None
    fact = dimensions.fact_stop_times(feed["stop_times"])
    peak = crowding.peak_stop_times(fact, dimensions.dim_trips(feed["trips"]), dimensions.dim_routes(feed["routes"]))
    risk = crowding.route_risk(crowding.route_headway_stats(crowding.headways(peak)))
    assert risk.count() == 0
    med = crowding.network_median_wait(risk).collect()[0]
    assert (med["routes"], med["median_wait_min"]) == (0, None)


def test_csv_feed_read_by_name(spark, scratch):
    # Made-up feed text: a BOM, reordered columns, a doubled quote inside quotes and an NA token.
    folder = scratch
    tables = {
        "agency": "agency_name,agency_id,agency_url,agency_timezone\nAg,A1,http://a,UTC\n",
        "feed_info": "feed_publisher_name\nP\n",
        "calendar": "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
                    "WEEKDAY,1,1,1,1,1,1,1,20260101,20261231\n",
        "routes": "route_long_name,route_id,route_short_name,route_type,agency_id\n"
                  '"The ""Loop"", north",7,NA,3,A1\n',
        "stops": "﻿stop_id,stop_name,stop_lat,stop_lon\n1,One,18.5,73.8\n",
        "trips": "trip_id,route_id,service_id,trip_headsign,direction_id\n1,7,WEEKDAY,h,0\n",
        "stop_times": "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n1,07:00:00,07:00:00,1,1\n",
        "shapes": "shape_id\ns1\n",
    }
    for name, text in tables.items():
        with open(f"{folder}/{name}.txt", "w", encoding="utf-8") as fh:
            fh.write(text)
    feed = load_feed(spark, folder, fmt="csv")
    route = feed["routes"].collect()[0]
    assert route["route_long_name"] == 'The "Loop", north'
    assert route["route_id"] == 7 and route["route_short_name"] is None
    assert feed["stops"].collect()[0]["stop_id"] == 1
    assert "shape_id" in feed["trips"].columns
    with pytest.raises(FeedError):
        load_feed(spark, folder + "/missing", fmt="csv")
