"""Named feed-audit queries over a feed folder: each takes (spark, feed_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import quality
from transitlens.plans.common import read_feed


def feed_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read all eight tables by column name with declared types; rows read per table."""
    return quality.feed_row_counts(read_feed(spark, feed_dir))


def table_shapes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row count and stored column list of each table."""
    return quality.table_shapes(read_feed(spark, feed_dir))


def column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Position, type and non-null count of every column."""
    return quality.column_profile(read_feed(spark, feed_dir))


def null_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Columns with missing values and their counts."""
    return quality.null_counts(read_feed(spark, feed_dir))


def duplicate_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Surplus repeated rows per table."""
    return quality.duplicate_rows(read_feed(spark, feed_dir))


def duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Surplus repeated values of the four feed keys."""
    return quality.duplicate_keys(read_feed(spark, feed_dir))


def referential_integrity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct and orphan key values of each reference."""
    return quality.referential_integrity(read_feed(spark, feed_dir))


def orphan_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every orphan key value."""
    return quality.orphan_keys(read_feed(spark, feed_dir))


def coverage_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Network size and average stops per trip."""
    return quality.coverage_summary(read_feed(spark, feed_dir))


def stop_bounds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bounding box of the stop coordinates."""
    return quality.stop_bounds(read_feed(spark, feed_dir, ("stops",))["stops"])


def service_time_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Null, unparseable and past-midnight service times per time column."""
    return quality.service_time_audit(read_feed(spark, feed_dir, ("stop_times",))["stop_times"])


def feed_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole audit as one long report."""
    return quality.feed_audit(read_feed(spark, feed_dir))
