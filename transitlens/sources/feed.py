"""Reading a GTFS feed into DataFrames.

A feed is a folder of eight tables, stored either as Parquet (``<name>.parquet``)
or as the comma-separated text files of the GTFS standard (``<name>.txt``).
Columns are found by header name and cast to the declared types of
:mod:`transitlens.schema`; values are otherwise kept exactly as stored, with
no trimming, case change or dropping of repeated rows, nulls or orphans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.schema import (
    FEED_COLUMN_TYPES,
    FEED_TABLES,
    OPTIONAL_FILLED_COLUMNS,
    REQUIRED_COLUMNS,
)

# Text that pandas reads as a missing value by default; GTFS text files written
# by spreadsheet tools use them for empty cells.
DEFAULT_NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class FeedError(ValueError):
    """A feed table is missing or lacks a column the jobs need."""


@dataclass
class Feed:
    """The tables of one feed, each with the column order it was stored in."""

    tables: dict[str, DataFrame]
    stored_columns: dict[str, list[str]] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        try:
            return self.tables[name]
        except KeyError:
            raise FeedError(f"feed has no table {name!r}") from None

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def names(self) -> list[str]:
        return [n for n in FEED_TABLES if n in self.tables] + sorted(
            n for n in self.tables if n not in FEED_TABLES
        )

    def stored(self, name: str) -> DataFrame:
        """The table with only the columns it was stored with, in stored order."""
        df = self[name]
        cols = self.stored_columns.get(name, df.columns)
        return df.select(*[F.col(f"`{c}`") for c in cols])


def _typed(df: DataFrame, table: str, cast: bool) -> tuple[DataFrame, list[str]]:
    declared = FEED_COLUMN_TYPES.get(table, {})
    stored = list(df.columns)
    missing = [c for c in REQUIRED_COLUMNS.get(table, ()) if c not in stored]
    if missing:
        raise FeedError(f"table {table!r} lacks required column(s) {missing}")
    exprs: list[Column] = []
    current = dict(df.dtypes)
    for name in stored:
        col = F.col(f"`{name}`")
        dtype = declared.get(name)
        if dtype is not None and current[name] != dtype:
            col = col.try_cast(dtype) if cast else col.cast(dtype)
        exprs.append(col.alias(name))
    for name in OPTIONAL_FILLED_COLUMNS.get(table, ()):
        if name not in stored:
            exprs.append(F.lit(None).cast(declared[name]).alias(name))
    return df.select(*exprs), stored


def read_feed_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                    na_tokens: Iterable[str] = DEFAULT_NA_TOKENS) -> tuple[DataFrame, list[str]]:
    """Read one table of a feed folder by column name with declared types."""
    if fmt == "parquet":
        raw = spark.read.parquet(f"{path}/{table}.parquet")
        return _typed(raw, table, cast=False)
    if fmt == "csv":
        raw = read_csv_text(spark, f"{path}/{table}.txt")
        tokens = list(na_tokens)
        if tokens:
            raw = raw.select(*[
                F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
                for c in raw.columns
            ])
        return _typed(raw, table, cast=True)
    raise FeedError(f"unknown feed format {fmt!r}")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV file as text columns, quotes doubled inside quoted fields.

    Feed values hold no line breaks by the format's rules, so Spark may split a
    large file anywhere between lines and read it in many tasks.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def load_feed(spark: SparkSession, path: str, tables: Iterable[str] = FEED_TABLES,
              fmt: str = "parquet", na_tokens: Iterable[str] = DEFAULT_NA_TOKENS) -> Feed:
    """Read the named tables of the feed at ``path``; a missing table is an error."""
    loaded: dict[str, DataFrame] = {}
    stored: dict[str, list[str]] = {}
    for table in tables:
        try:
            df, cols = read_feed_table(spark, path, table, fmt, na_tokens)
        except FeedError:
            raise
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                raise FeedError(f"feed at {path!r} has no table {table!r}") from exc
            raise
        loaded[table] = df
        stored[table] = cols
    return Feed(loaded, stored)


def feed_from_frames(frames: Mapping[str, DataFrame]) -> Feed:
    """Wrap DataFrames already in memory as a feed, applying the declared types."""
    loaded: dict[str, DataFrame] = {}
    stored: dict[str, list[str]] = {}
    for table, df in frames.items():
        loaded[table], stored[table] = _typed(df, table, cast=False)
    return Feed(loaded, stored)
