"""Runnable corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import divergence, exact, mixing, packing, quality, repeats, search, secrets, sharding, similar
from orderlens.llm.tables import numbered


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts; the one with the largest id stays."""
    return exact.exact_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are in a mix that weighs sources 5, 2, 1 in turn and holds
    one and a half times the corpus."""
    rows = numbered(documents(spark, folder)).select("row_id", "doc.doc_id", "doc.text", "doc.source")
    mixed, pieces = mixing.mix_sources(rows, row_col="row_id")
    blocks = mixing.cut_texts(rows.select("row_id", "text"), pieces)
    return mixing.words_taken(mixed, blocks).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, with checksums of the tokens;
    the folder with the vocabulary is named by TOKENIZER_DIR."""
    return packing.with_checksums(packing.pack(documents(spark, folder), os.environ["TOKENIZER_DIR"], read_specials=True))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return (sharding.shard_by_bytes(documents(spark, folder), 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for every document."""
    return quality.quality_verdicts(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets."""
    return secrets.secret_lists(secrets.find_secrets(documents(spark, folder)))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: linked by 85% of their 4-word shingles."""
    return (similar.similar_groups(documents(spark, folder), length=4, percent=85)
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another."""
    return repeats.repeated_passages(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find benchmark texts in the corpus."""
    return search.ranked_search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the terms that set each of them apart."""
    return divergence.source_divergence(documents(spark, folder))
