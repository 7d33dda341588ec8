"""Named crowding queries over a feed folder: each takes (spark, feed_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import crowding
from transitlens.plans.common import model


def peak_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Peak-hour calls joined to their trip and route."""
    return model(spark, feed_dir).peak


def headways(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gaps between consecutive peak arrivals of a route at a stop, both peaks in one series."""
    return model(spark, feed_dir).headways


def headways_split(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Peak headways within each peak window and service day."""
    return model(spark, feed_dir).headways_split


def route_headway_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per route: mean and spread of peak headways, peak trips and stops served."""
    return model(spark, feed_dir).route_stats


def route_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every scored route ranked by crowding risk."""
    return model(spark, feed_dir).route_risk


def route_risk_split(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Crowding risk from headways split by peak window and service day."""
    m = model(spark, feed_dir)
    return crowding.route_risk(crowding.route_headway_stats(m.headways_split))


def top_risk_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten highest-risk routes."""
    return crowding.top_risk_routes(model(spark, feed_dir).route_risk, 10)


def network_median_wait(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Median over routes of the mean peak headway."""
    return crowding.network_median_wait(model(spark, feed_dir).route_stats)


def crowding_stage_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of the crowding stages."""
    m = model(spark, feed_dir)
    return crowding.stage_counts(
        [("peak_rows", m.stored_peak), ("headways", m.headways), ("routes_scored", m.route_stats)]
    )


def peak_window_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips and arrivals of each route in each peak window."""
    return crowding.peak_window_trips(model(spark, feed_dir).peak)


def route_stop_headways(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headway figures per route at each stop."""
    return crowding.route_stop_headways(model(spark, feed_dir).headways)
