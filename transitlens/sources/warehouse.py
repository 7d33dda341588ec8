"""The stored star schema: five Parquet tables under one folder.

Each build replaces every table, so all tables always come from one input.
Parquet keeps the declared types, and the stored seconds and hour columns let
later jobs push their filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.schema import WAREHOUSE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def store_tables(tables: Mapping[str, DataFrame], root: str) -> None:
    """Write every table as Parquet under ``root``, replacing what was there."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; a missing table is an error."""
    return spark.read.parquet(table_path(root, name))


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five star-schema tables, each with its declared column order."""
    out = {}
    for name, columns in WAREHOUSE_SCHEMAS.items():
        df = read_table(spark, root, name)
        out[name] = df.select(*[F.col(c) for c, _ in columns])
    return out


def table_counts(spark: SparkSession, root: str, names) -> DataFrame:
    """One row per stored table: ``table_name`` and its row count."""
    parts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
