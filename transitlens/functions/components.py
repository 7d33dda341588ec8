"""Connected groups in a table of links, found by joins and grouping alone.

Every round first points the larger neighbours of each id to the least id around
it, then does the same for the smaller ones. Each group ends as a star around its
least id, after a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_least(links: DataFrame) -> DataFrame:
    """Links ``(a, b)`` with the least ``b`` of each ``a``, or ``a`` itself if that is smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group_id``, the least id connected with it, for every id of a link.

    ``links`` has two columns of ids; direction, repeats and links of an id with itself don't matter.
    """
    first, second = links.columns
    pairs = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    alone = pairs.select("a").union(pairs.select("b")).distinct()
    star = pairs.where("a <> b").distinct().checkpoint()
    while True:
        both = star.union(star.select("b", "a"))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _toward_least(large)
        merged = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", "least")).distinct().checkpoint()
        settled = merged.exceptAll(star).isEmpty() and star.exceptAll(merged).isEmpty()
        star = merged
        if settled:
            return alone.join(star, "a", "left").select(F.col("a").alias("id"), F.coalesce("b", "a").alias("group_id"))
