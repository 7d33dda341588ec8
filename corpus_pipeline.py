"""From raw documents to a training mix, one stored stage after another.

Each stage takes the documents that the one before kept, as stored, and the
folder of the other corpus tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.contamination import without_benchmark_text
from transitlens.llm.mixing import mixed_texts
from transitlens.llm.ngram_join import one_of_each_group
from transitlens.llm.quality_rules import keep_good_documents
from transitlens.llm.credentials import redact_secrets
from transitlens.llm.tables import read_table
from transitlens.session import shared_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs fitted to this folder's labels."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a notable part of benchmark text."""
    return without_benchmark_text(docs, read_table(spark, data_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with credentials masked and their length brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents repeated and cut to the sources' targets, in the order of ``mix_slot`` and ``mix_place``."""
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scans", secret_redaction),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents. Each result is stored in the shared folder and read back."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
