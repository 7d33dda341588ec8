"""Loads take every file and only the tables they need; jobs report their answers; null requests change nothing."""

from __future__ import annotations

import logging
import os
import time

import pytest
from conftest import hand_frames
from transitlens.plans import jobs, service
from transitlens.sources.feed import load_feed
from transitlens.streaming.fact_stream import follow_stop_times, start_fact_stream

CALL = "trip_id bigint, arrival_time string, departure_time string, stop_id bigint, stop_sequence int"


def write_tables(spark, folder, *names):
    for name, df in hand_frames(spark).items():
        if name in names:
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_stream_loads_files_of_any_age(spark, scratch):
    source = f"{scratch}/in"
    for day, trip in ((0, 1), (30, 2)):
        spark.createDataFrame([(trip, "07:00:00", "07:00:00", 1, 1)], CALL).coalesce(1).write.parquet(f"{source}/{trip}")
        for name in os.listdir(f"{source}/{trip}"):
            os.utime(f"{source}/{trip}/{name}", (time.time() - day * 86400,) * 2)
        start_fact_stream(spark, f"{source}/*", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_stream_query_follows_a_replaced_file(spark, scratch):
    write_tables(spark, scratch, "stop_times")
    first = jobs.fact_stop_times_stream_query(spark, scratch).count()
    spark.createDataFrame([(9, "07:00:00", "07:00:00", 1, 1)], CALL).write.mode("overwrite").parquet(f"{scratch}/stop_times.parquet")
    assert first == 18
    assert [r["trip_id"] for r in jobs.fact_stop_times_stream_query(spark, scratch).collect()] == [9]


def test_followed_files_are_loaded_one_by_one(spark, scratch):
    def put(name, *trips):
        rows = [(trip, "07:00:00", "07:00:00", 1, 1) for trip in trips]
        spark.createDataFrame(rows, CALL).coalesce(1).write.parquet(f"{scratch}/made/{name}-{len(trips)}")
        made = next(f for f in os.listdir(f"{scratch}/made/{name}-{len(trips)}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.replace(f"{scratch}/made/{name}-{len(trips)}/{made}", f"{scratch}/in/{name}.parquet")

    def load():
        rows = follow_stop_times(spark, f"{scratch}/in/*.parquet", f"{scratch}/out", f"{scratch}/ck").collect()
        written = {(folder, f) for folder, _, files in os.walk(f"{scratch}/out") for f in files if f.endswith(".parquet")}
        return sorted(r["trip_id"] for r in rows), written

    put("a", 1, 1)
    put("b", 2)
    trips, before = load()
    assert trips == [1, 1, 2]
    put("c", 3)
    trips, added = load()
    assert trips == [1, 1, 2, 3]
    assert before < added and len(added) == 3
    put("a", 4, 5, 6)
    trips, replaced = load()
    assert trips == [2, 3, 4, 5, 6]
    assert len(replaced & added) == 2 and len(replaced) == 3
    assert load() == (trips, replaced)
    os.replace(f"{scratch}/in/b.parquet", f"{scratch}/made/b.parquet")
    assert load() == ([3, 4, 5, 6], replaced)


def test_queries_read_only_the_tables_they_need(spark, scratch):
    write_tables(spark, scratch, "stops")
    assert service.dim_stops(spark, scratch).count() == 5
    write_tables(spark, scratch, *jobs.STAR_SOURCES)
    assert jobs.star_schema_build_query(spark, scratch).count() > 0


def test_jobs_report_top_routes_and_demonstration(spark, scratch, caplog):
    write_tables(spark, scratch, *jobs.STAR_SOURCES)
    with caplog.at_level(logging.INFO):
        jobs.crowding_risk_report_query(spark, scratch)
        jobs.eta_graph_build_query(spark, scratch)
    assert "risk rank 1: " in caplog.text
    assert "demonstration query: " in caplog.text


def test_large_text_files_are_split(spark, scratch):
    with open(f"{scratch}/stop_times.txt", "w", encoding="utf-8") as out:
        out.write("trip_id,arrival_time,departure_time,stop_id,stop_sequence\n")
        out.writelines(f"{k},07:00:00,07:00:00,1,1\n" for k in range(20_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        calls = load_feed(spark, scratch, ("stop_times",), fmt="csv")["stop_times"]
        assert calls.rdd.getNumPartitions() > 3
        assert calls.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
