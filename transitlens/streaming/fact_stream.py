"""Incremental load of the fact table from stop-time files as they arrive.

A file-source stream picks up new ``stop_times`` files in a folder, turns each
row into a fact row with the same column expressions as the batch build, and
appends to a Parquet file sink. Each row stands alone, so no watermark or state
is needed and late or out-of-order files are handled as they come. The sink's
commit log and the checkpoint make the load exactly-once: a restart after a
stop, at any point, resumes from the last committed batch and neither loses
nor repeats rows. Such a load takes files as final.

:func:`follow_stop_times` also follows files that are replaced or taken away. It
keeps the rows of each file in a partition of their own, so that a new file adds
its partition, a replaced file rewrites only its own, and a batch that is repeated
after a stop writes the same partitions again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.operators.dimensions import fact_stop_times
from transitlens.schema import FACT_STOP_TIMES, FEED_COLUMN_TYPES, ddl

# Spark skips files much older than the newest one unless told otherwise; a feed's
# files count whatever their date.
ANY_AGE = "36500d"


def stop_times_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over stop-time files at ``source`` (a folder or a glob)."""
    schema = ddl(tuple(FEED_COLUMN_TYPES["stop_times"].items()))
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(source)
    if fmt == "csv":
        return reader.option("header", True).option("escape", '"').csv(source)
    raise ValueError(f"unknown stream format {fmt!r}")


def start_fact_stream(spark: SparkSession, source: str, output: str, checkpoint: str, *,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True, once: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the load from ``source`` into the Parquet folder ``output``.

    ``available_now`` processes every file present and stops; ``once`` processes
    one batch and stops; ``processing_time`` (e.g. ``'1 minute'``) keeps running.
    """
    facts = fact_stop_times(stop_times_stream(spark, source, fmt, max_files_per_trigger))
    writer = (
        facts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif once:
        writer = writer.trigger(once=True)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def load_fact_incrementally(spark: SparkSession, source: str, output: str, checkpoint: str,
                            **options) -> DataFrame:
    """Run the load until every available file is in, then read the stored fact rows."""
    query = start_fact_stream(spark, source, output, checkpoint, available_now=True, **options)
    query.awaitTermination()
    return spark.read.parquet(output)


def _with_version(rows: DataFrame) -> DataFrame:
    """``rows`` of files with the file that each comes from and that file's date and size."""
    return rows.select(
        "*",
        F.sha2("_metadata.file_path", 256).alias("file"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_size").alias("file_size"),
    )


def _store_files(rows: DataFrame, output: str) -> None:
    """Write the rows of whole files, each to its own partition in place of what that held."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(output)


def _stored_files(spark: SparkSession, output: str) -> DataFrame:
    columns = (*FACT_STOP_TIMES, ("file_time", "timestamp"), ("file_size", "bigint"), ("file", "string"))
    try:
        return spark.read.schema(ddl(columns)).parquet(output)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl(columns))


def follow_stop_times(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Bring the stored fact rows up to date with the Parquet files at ``source`` and return them.

    Files that are new since the last call are read as a stream. A file that was
    replaced, which a stream does not notice, is read again and only its rows are
    written. Rows of files that are gone are no longer returned.
    """
    stream = _with_version(fact_stop_times(stop_times_stream(spark, source)))
    stream.writeStream.foreachBatch(lambda rows, _: _store_files(rows, output)).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()

    version = ["file", "file_time", "file_size"]
    files = _with_version(spark.read.format("binaryFile").load(source).select("path")).checkpoint()
    stale = files.join(_stored_files(spark, output).select(*version).distinct(), version, "left_anti")
    paths = [row["path"] for row in stale.select("path").collect()]
    if paths:
        schema = ddl(tuple(FEED_COLUMN_TYPES["stop_times"].items()))
        _store_files(_with_version(fact_stop_times(spark.read.schema(schema).parquet(*paths))), output)
    return _stored_files(spark, output).join(files, version, "left_semi").select(*[name for name, _ in FACT_STOP_TIMES])
