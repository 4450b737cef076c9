"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the one before kept, and its result is
written as Parquet and read again, so a lost executor costs at most one stage.
All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.decontamination import without_leaks
from aerolake.llm.quality_classifier import keep_good
from aerolake.llm.shared import new_folder, table
from aerolake.llm.shingle_join import keep_one_each
from aerolake.llm.source_mixing import curriculum
from aerolake.llm.token_shards import TOKENIZER_FILE, read_tokens, write_tokens


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources: each document as often as its source's target asks, in training order."""
    return curriculum(docs)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards in the order in which the documents lie in their files, and describe each document.

    `docs` must come straight from files.
    """
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))
    folder = new_folder(spark, "training-tokens")
    write_tokens(placed, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), order_by=("_file", "_row"))
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("quality_classifier", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("source_mixing", training_order),
    ("token_files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the written documents with their tokens' places."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
