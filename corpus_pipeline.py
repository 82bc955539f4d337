"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes a session, the documents that the stage before
it wrote and the folder of tables, and returns a DataFrame; all but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import stages
from orderlens.llm.tables import saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return stages.good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return stages.distinct_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return stages.dissimilar_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for."""
    return stages.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences."""
    return stages.packed_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality rules", quality_rules), ("exact copies", exact_copies), ("near copies", near_copies),
          ("source mix", source_mix), ("packing", packed_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each result stored before the next starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
