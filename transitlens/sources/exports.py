"""Comma-separated exports for light consumers, and reading them back by header name.

An export is a folder of CSV part files with one header line each, written by
the executors in parallel. Text with commas, quotes, line breaks or non-ASCII
characters is quoted (quotes doubled), white space is kept, null is an empty
field and empty text is ``""``, so reading an export back with
:func:`read_export` gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A read-side null marker that no export contains: unquoted empty fields read as
# null, while a quoted empty field stays empty text.
_READ_NULL_MARKER = "\u0001"


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at ``path``, replacing an earlier export."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Read a headed CSV export, finding ``columns`` (name, type) by header name.

    A missing folder or column is an error; text is cast to the declared types.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    missing = [name for name, _ in columns if name not in raw.columns]
    if missing:
        raise ValueError(f"export {path!r} lacks column(s) {missing}")
    return raw.select(*[
        (F.col(f"`{name}`") if dtype == "string" else F.col(f"`{name}`").try_cast(dtype)).alias(name)
        for name, dtype in columns
    ])


def same_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``rows`` in ``left`` and ``same``, whether both frames hold equal rows as multisets.

    Distributed in one shuffle: each row is tagged +1 (left) or -1 (right) and
    grouped by the full row; the frames are equal when every group sums to 0.
    Grouping treats nulls as equal, as a multiset comparison should.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_side")).unionByName(
        right.select(*cols, F.lit(-1).alias("_side"))
    )
    return (
        tagged.groupBy(*cols)
        .agg(F.sum("_side").alias("_balance"), F.count_if(F.col("_side") == 1).alias("_left"))
        .agg(
            F.coalesce(F.sum("_left"), F.lit(0)).alias("rows"),
            (F.count_if(F.col("_balance") != 0) == 0).alias("same"),
        )
    )
