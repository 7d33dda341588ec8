"""Distributed ranking and medians, seeded sampling, CSV round trips and the fact stream."""

from __future__ import annotations

import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens.functions.ranking import exact_median, global_row_number, seeded_top
from transitlens.operators.routing import sample_name_pairs, sample_stop_pairs
from transitlens.sources.exports import read_export, same_rows, write_export
from transitlens.streaming.fact_stream import start_fact_stream


def test_global_row_number_matches_sorted_order(spark):
    rnd = random.Random(7)
    values = [(i, rnd.randrange(50)) for i in range(500)]
    df = spark.createDataFrame(values, "id long, v long").repartition(5)
    ranked = global_row_number(df, [F.col("v").desc(), "id"], "r").collect()
    want = sorted(values, key=lambda x: (-x[1], x[0]))
    got = sorted(ranked, key=lambda r: r["r"])
    assert [r["r"] for r in got] == list(range(1, 501))
    assert [(r["id"], r["v"]) for r in got] == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=0, max_size=40))
def test_exact_median_matches_statistics(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    row = exact_median(df, "x").collect()[0]
    assert row["n"] == len(values)
    if values:
        assert row["median"] == pytest.approx(statistics.median(values), rel=1e-12, abs=1e-9)
    else:
        assert row["median"] is None


def test_seeded_sample_ignores_partitioning(spark):
    ids = spark.range(1000).select(F.col("id").alias("stop_id"))
    a = sample_stop_pairs(ids.repartition(1), 50).orderBy("pair_no").collect()
    b = sample_stop_pairs(ids.repartition(7), 50).orderBy("pair_no").collect()
    assert a == b and len(a) == 50
    drawn = [r["origin"] for r in a] + [r["destination"] for r in a]
    assert len(set(drawn)) == 100
    small = sample_stop_pairs(spark.range(7).select(F.col("id").alias("stop_id")), 300).count()
    assert small == 3
    assert seeded_top(ids, "stop_id", 5, 1).count() == 5


def test_name_pairs_are_distinct_and_bounded(spark):
    names = spark.createDataFrame([(f"n{i}",) for i in range(6)], "stop_name string")
    pairs = [(r["origin_name"], r["destination_name"]) for r in sample_name_pairs(names, 300).collect()]
    assert len(pairs) == 30 and len(set(pairs)) == 30
    assert all(a != b for a, b in pairs)
    many = spark.createDataFrame([(f"n{i}",) for i in range(1000)], "stop_name string")
    got = [(r["origin_name"], r["destination_name"]) for r in sample_name_pairs(many, 300).collect()]
    assert len(set(got)) == 300


def test_csv_export_round_trip(spark, scratch):
    # Made-up names covering quoting, white space, line breaks, accents and null versus empty text.
    rows = [
        (1, "", 1.5, 2.0), (2, None, None, 0.1 + 0.2), (3, " lead, trail ", 18.5, 73.8),
        (4, 'say "hi"', 1e-300, -0.0), (5, "two\nlines\r\nhere", 1.0, 1.0), (6, "Café é", 2.0, 2.0),
        (6, "Café é", 2.0, 2.0), (7, "NA", 3.0, 3.0),
    ]
    df = spark.createDataFrame(rows, "stop_id bigint, stop_name string, latitude double, longitude double")
    path = f"{scratch}/dim_stops"
    write_export(df, path)
    write_export(df, path)
    back = read_export(spark, path, (("stop_id", "bigint"), ("stop_name", "string"),
                                     ("latitude", "double"), ("longitude", "double")))
    assert back.count() == len(rows)
    assert same_rows(back, df).collect()[0]["same"] is True
    assert same_rows(back, df.limit(3)).collect()[0]["same"] is False


def test_fact_stream_resumes_without_loss_or_repeats(spark, scratch):
    source = f"{scratch}/incoming"

    def arrive(i):
        part = spark.createDataFrame(
            [(i * 10 + j, f"0{7 + j}:00:00", f"0{7 + j}:00:00", 100 + j, j) for j in range(2)],
            "trip_id bigint, arrival_time string, departure_time string, stop_id bigint, stop_sequence int",
        )
        part.coalesce(1).write.mode("overwrite").parquet(f"{source}/batch={i}")

    out, ck = f"{scratch}/fact", f"{scratch}/ck"
    arrive(0)
    start_fact_stream(spark, f"{source}/*", out, ck, max_files_per_trigger=1).awaitTermination()
    assert spark.read.parquet(out).count() == 2
    arrive(1)
    arrive(2)
    start_fact_stream(spark, f"{source}/*", out, ck, max_files_per_trigger=1).awaitTermination()
    start_fact_stream(spark, f"{source}/*", out, ck).awaitTermination()
    final = spark.read.parquet(out)
    assert final.count() == 6
    assert final.select("trip_id", "stop_sequence").distinct().count() == 6
    assert final.where("hour_of_day = 7").count() == 3
