"""Gaps between buses at every stop of every route, kept up to date as calls come in.

Calls may arrive in any order. The series of calls, one for each route and stop, are
dealt to a fixed number of parts. A state holds the calls of one part in one stretch
of the day, a few times as long as the longest gap that counts, and the last call of
each series before that stretch. Few states that hold many series cost far less than
one state for each, and a busy stop still spreads over several tasks.

A call that arrives late splits a gap. The later call is then written again with its
new predecessor. Calls are only ever added, so the row with the latest predecessor
is the valid one, and reading needs no other mark. Spark's checkpoint and sink log
let a restart go on without lost or repeated calls.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

# The state function runs inside Python tasks; executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BREAK_MIN = 120
# Length of a stretch of the day, in longest gaps: shorter ones mean smaller states, but more of them.
STRETCH_GAPS = 4
# Parts to which the series are dealt. Stored states depend on it.
PARTS = 512
GAPS = "route_id bigint, stop_id bigint, trip_id bigint, arrival_sec bigint, prev_arrival bigint"
_STATE = "calls binary"


def _merged(known: np.ndarray, new: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """The different rows ``(route, stop, arrival, trip)`` in order, and which of them are new.

    Of the calls before ``begin`` only the last of each series stays.
    """
    calls = np.concatenate([known, new])
    added = np.arange(len(calls)) >= len(known)
    order = np.lexsort((added, *calls.T[::-1]))
    calls, added = calls[order], added[order]
    keep = np.ones(len(calls), bool)
    keep[1:] = (calls[1:] != calls[:-1]).any(axis=1)
    calls, added = calls[keep], added[keep]
    keep = np.ones(len(calls), bool)
    keep[:-1] = (calls[1:, :2] != calls[:-1, :2]).any(axis=1) | (calls[1:, 2] >= begin)
    keep |= calls[:, 2] >= begin
    return calls[keep], added[keep]


def follow_headways(calls: DataFrame, break_min: int = DEFAULT_BREAK_MIN) -> DataFrame:
    """New and changed gaps for a stream of ``route_id``, ``stop_id``, ``trip_id`` and ``arrival_sec``."""
    longest = break_min * 60
    length = longest * STRETCH_GAPS

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        begin = key[1] * length
        known = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 4) if state.exists else np.empty((0, 4), np.int64)
        new = [batch[["route_id", "stop_id", "arrival_sec", "trip_id"]].to_numpy(np.int64) for batch in batches]
        merged, added = _merged(known, np.concatenate(new), begin)
        state.update((merged.tobytes(),))
        here, before = merged[1:], merged[:-1]
        changed = (here[:, :2] == before[:, :2]).all(axis=1) & (here[:, 2] >= begin) & (
            here[:, 2] - before[:, 2] <= longest) & (added[1:] | added[:-1])
        route, stop, arrival, trip = here[changed].T
        yield pd.DataFrame({"route_id": route, "stop_id": stop, "trip_id": trip, "arrival_sec": arrival, "prev_arrival": before[changed, 2]})

    arrival = F.col("arrival_sec")
    stretch = F.floor(arrival / F.lit(length))
    # A call near the end of a stretch may also stand before the first one of the next.
    uses = F.when((stretch + 1) * length - arrival <= longest, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))
    return calls.where("arrival_sec is not null").select(
        "route_id", "stop_id", "trip_id", "arrival_sec", F.pmod(F.xxhash64("route_id", "stop_id"), F.lit(PARTS)).alias("part"),
        F.explode(uses).alias("stretch")).groupBy("part", "stretch").applyInPandasWithState(
        update, GAPS, _STATE, "append", GroupStateTimeout.NoTimeout)


def start_live_headways(fact: DataFrame, running: DataFrame, output: str, checkpoint: str, *,
                        break_min: int = DEFAULT_BREAK_MIN, processing_time: str | None = None) -> StreamingQuery:
    """Start storing gaps in ``output`` for a stream of fact rows.

    ``running`` lists ``trip_id`` and ``route_id`` of the day's trips. The stream stops when all
    files present are read, or goes on every ``processing_time`` (e.g. ``'1 minute'``).
    """
    calls = fact.join(running, "trip_id").select("route_id", "stop_id", "trip_id", "arrival_sec")
    writer = follow_headways(calls, break_min).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint).option("path", output)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def read_live_headways(spark: SparkSession, output: str) -> DataFrame:
    """The valid gap before each call, from all calls stored so far."""
    return spark.read.schema(GAPS).parquet(output).groupBy("route_id", "stop_id", "trip_id", "arrival_sec").agg(
        F.max("prev_arrival").alias("prev_arrival")).withColumn(
        "headway_min", (F.col("arrival_sec") - F.col("prev_arrival")) / F.lit(60.0))
