"""Shared steps of the named queries: load a feed folder and build its model."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import crowding, dimensions, graph
from transitlens.schema import FEED_TABLES
from transitlens.session import shared_dir
from transitlens.sources.feed import Feed, load_feed


def read_feed(spark: SparkSession, feed_dir: str, tables=FEED_TABLES, fmt: str = "parquet") -> Feed:
    """Load the feed stored in ``feed_dir``; also makes sure a checkpoint folder is set."""
    shared_dir(spark)
    return load_feed(spark, feed_dir, tables, fmt)


class FeedTables(dict):
    """The tables of a feed folder, each read when it is first asked for; the others may be absent."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        super().__init__()
        self.spark, self.feed_dir = spark, feed_dir

    def __missing__(self, table: str) -> DataFrame:
        self[table] = read_feed(self.spark, self.feed_dir, (table,))[table]
        return self[table]


@dataclass
class Model:
    """The star schema and the derived crowding and graph frames of one feed.

    Every frame is lazy except the edge table, which is an aggregate read by
    several steps of each path query and so is stored once in the shared
    checkpoint folder; a property builds its plan the first time it is read.
    """

    feed: Feed | FeedTables

    @cached_property
    def dim_stops(self) -> DataFrame:
        return dimensions.dim_stops(self.feed["stops"])

    @cached_property
    def dim_routes(self) -> DataFrame:
        return dimensions.dim_routes(self.feed["routes"])

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return dimensions.dim_calendar(self.feed["calendar"])

    @cached_property
    def dim_trips(self) -> DataFrame:
        return dimensions.dim_trips(self.feed["trips"])

    @cached_property
    def fact(self) -> DataFrame:
        return dimensions.fact_stop_times(self.feed["stop_times"])

    @cached_property
    def peak(self) -> DataFrame:
        return crowding.peak_stop_times(self.fact, self.dim_trips, self.dim_routes)

    @cached_property
    def stored_peak(self) -> DataFrame:
        """The peak calls, checkpointed: pairing them reads them twice, and parsing times costs more than that."""
        return self.peak.checkpoint(eager=True)

    @cached_property
    def headways(self) -> DataFrame:
        return crowding.headways(self.stored_peak)

    @cached_property
    def headways_split(self) -> DataFrame:
        return crowding.headways_split(self.stored_peak)

    @cached_property
    def route_stats(self) -> DataFrame:
        return crowding.route_headway_stats(self.headways)

    @cached_property
    def route_risk(self) -> DataFrame:
        return crowding.route_risk(self.route_stats)

    @cached_property
    def hops(self) -> DataFrame:
        return graph.stop_hops(self.fact)

    @cached_property
    def edges(self) -> DataFrame:
        """The edge table, checkpointed: every path query reads it several times."""
        return graph.graph_edges(self.hops).checkpoint(eager=True)

    @cached_property
    def vertices(self) -> DataFrame:
        return graph.graph_vertices(self.feed["stops"], self.edges)


def model(spark: SparkSession, feed_dir: str) -> Model:
    """The lazy model of the feed in ``feed_dir``."""
    return Model(FeedTables(spark, feed_dir))
