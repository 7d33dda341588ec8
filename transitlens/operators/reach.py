"""How far riders get from each stop: groups with travel both ways, and stops within reach.

A stop pair belongs to one group if each can reach the other. Every stop learns the
least id that reaches it and the least id that it reaches; where both are the same
stop, that stop's group is known. The rest is cut wherever the two ends of an edge
learnt different ids, since no group spans such an edge, and treated again.

Between groups the graph has no circles, so reach is summed up from the ends of the
network backwards. Each group passes on one sketch of fixed size that stands for the
set of stops it reaches, however many there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import written

# Sketches have 2**12 registers: a standard error of 1.6 %, and 4 KB for each group.
SKETCH_BITS = 12


def _least_reaching(edges: DataFrame, name: str) -> DataFrame:
    """For each end of an edge ``(source, target)``, the least id with a path to it, itself included."""
    labels = written(edges.select(F.explode(F.array("source", "target")).alias("stop")).distinct().select(
        "stop", F.col("stop").alias("least"), F.lit(True).alias("changed")))
    while not labels.where("changed").isEmpty():
        offers = labels.where("changed").join(edges, F.col("stop") == F.col("source")).select(
            F.col("target").alias("stop"), "least", F.lit(None).cast("bigint").alias("known"))
        labels = written(offers.union(labels.select("stop", "least", F.col("least").alias("known"))).groupBy("stop").agg(
            F.min("least").alias("least"), F.min("known").alias("known")).select(
            "stop", "least", (F.col("least") < F.col("known")).alias("changed")))
    return labels.select("stop", F.col("least").alias(name))


def two_way_groups(edges: DataFrame) -> DataFrame:
    """``stop`` and ``group_id``, the least id of its group, for stops that share a group with another."""
    spark = edges.sparkSession
    left = written(edges.select("source", "target").where("source <> target").distinct())
    found = [spark.createDataFrame([], "stop bigint, group_id bigint")]
    while not left.isEmpty():
        back = left.select(F.col("target").alias("source"), F.col("source").alias("target"))
        labels = written(_least_reaching(left, "before").join(_least_reaching(back, "after"), "stop"))
        found.append(labels.where("before = after").select("stop", F.col("before").alias("group_id")))
        open_ends = labels.where("before <> after").select("stop", F.struct("before", "after").alias("label"))
        left = written(left.join(open_ends.toDF("source", "a"), "source").join(open_ends.toDF("target", "b"), "target").where(
            "a = b").select("source", "target"))
    return reduce(DataFrame.union, found)


def _stops_beyond(groups: DataFrame, links: DataFrame, bits: int) -> DataFrame:
    """``group_id`` and ``beyond``, the estimated number of stops in the other groups that it reaches.

    A group is finished once all groups after it are, and then passes its sketch on
    to those before it, so every link is used once.
    """
    own = groups.groupBy("group_id").agg(F.hll_sketch_agg("stop_id", bits).alias("own"))
    after = links.groupBy("source").agg(F.count(F.lit(1)).alias("pending"))
    waiting = written(own.join(after, F.col("group_id") == F.col("source"), "left").select(
        "group_id", "own", F.lit(None).cast("binary").alias("beyond"), F.coalesce("pending", F.lit(0)).alias("pending")))
    counted = []
    while not waiting.isEmpty():
        ready = waiting.where("pending = 0")
        counted.append(ready.select("group_id", F.coalesce(F.hll_sketch_estimate("beyond"), F.lit(0)).alias("beyond")))
        reached = ready.select(F.col("group_id").alias("target"), F.coalesce(F.hll_union("own", "beyond"), "own").alias("beyond"))
        news = links.join(reached, "target").select(
            F.col("source").alias("group_id"), F.lit(None).cast("binary").alias("own"), "beyond", F.lit(-1).alias("pending"))
        waiting = written(waiting.where("pending > 0").union(news).groupBy("group_id").agg(
            F.max("own").alias("own"), F.hll_union_agg("beyond").alias("beyond"), F.sum("pending").alias("pending")))
    return reduce(DataFrame.union, counted) if counted else groups.select("group_id", F.lit(0).cast("bigint").alias("beyond"))


def stop_reach_counts(vertices: DataFrame, edges: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """For every vertex its group, the size of that, and how many stops it can reach, itself included.

    ``reachable_stops`` is exact for the stops of the own group and estimated for
    those beyond. Waiting and travel times don't matter.
    """
    found = two_way_groups(edges)
    groups = written(vertices.select("stop_id").join(found, F.col("stop_id") == F.col("stop"), "left").select(
        "stop_id", F.coalesce("group_id", "stop_id").alias("group_id")))
    ends = groups.select("stop_id", "group_id")
    links = written(edges.select("source", "target").join(ends.toDF("source", "a"), "source").join(
        ends.toDF("target", "b"), "target").where("a <> b").select(F.col("a").alias("source"), F.col("b").alias("target")).distinct())
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_stops"))
    counts = sizes.join(_stops_beyond(groups, links, bits), "group_id").select(
        "group_id", "group_stops", (F.col("group_stops") + F.col("beyond")).cast("double").alias("reachable_stops"))
    return groups.join(counts, "group_id").select("stop_id", "group_id", "group_stops", "reachable_stops")
