"""Reading corpus tables and passing their texts to Python in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.session import shared_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet under the shared folder and read back.

    Unlike after a checkpoint, the size is known, so Spark broadcasts the table
    only if it is small enough. The shuffle files of the write go when it is done.
    """
    spark = rows.sparkSession
    path = f"{shared_dir(spark)}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[object, bytes | None], tuple]],
              schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row per document, computed from its id and its UTF-8 text.

    ``make`` runs once per task and returns the row function, so a function can
    keep tables and caches for the whole task. Only the two named columns leave
    the JVM, and rows never move between tasks. A null text arrives as None.
    """
    names = [field.split()[0] for field in schema.split(",")]
    frame = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    arrow_types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(),
                   "double": pa.float64(), "binary": pa.binary()}
    types = [arrow_types[field.split()[1]] if field.split()[1] != "id" else None
             for field in schema.split(",")]
    id_type = docs.schema[id_col].dataType.simpleString()
    spark_schema = ", ".join(
        f"{n} {id_type if t is None else field.split()[1]}"
        for n, t, field in zip(names, types, schema.split(","), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = make()
        for batch in batches:
            ids = batch.column(0)
            rows = [row(i, t) for i, t in zip(ids.to_pylist(), batch.column(1).to_pylist(), strict=True)]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, ids.type if t is None else t) for c, t in zip(columns, types, strict=True)],
                names=names)

    return frame.mapInArrow(run, spark_schema)
