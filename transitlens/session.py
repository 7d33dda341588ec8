"""Spark session settings and the shared folder that jobs write to.

Jobs that store tables (the warehouse, exports, the fact stream) write under
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``, so
every executor can read what another wrote and a lost executor loses nothing.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for: adaptive execution (partition coalescing,
# skew-join splitting, runtime broadcast choice) and UTC so no time zone enters.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "transitlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set, as in a local test session, a fresh folder is created
    and set as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="transitlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def feed_workspace(spark: SparkSession, feed_dir: str, *parts: str) -> str:
    """A stable folder under the shared folder for outputs built from ``feed_dir``.

    The same feed always maps to the same folder, so a rerun replaces the earlier
    outputs instead of adding new ones.
    """
    clean = os.path.normpath(str(feed_dir))
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", os.path.basename(clean)) or "feed"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return "/".join([shared_dir(spark), "transitlens", f"{slug}-{digest}", *parts])


def written(rows: DataFrame) -> DataFrame:
    """``rows`` written under the shared folder and read back, for large tables and loops with many rounds of joins.

    A checkpoint keeps the size that was estimated for its plan, which grows with
    every join until planning fails. A written table has its real size, and
    takes a fraction of the disk, as its columns are compressed.
    """
    path = f"{shared_dir(rows.sparkSession)}/transitlens/rounds/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def files_version(spark: SparkSession, *paths: str) -> str:
    """A name made from the paths, sizes and dates of all files under ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select(F.hex(F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0)))).first()[0]
