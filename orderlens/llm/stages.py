"""Corpus operators as filters: documents in, the documents that stay out.

Each stage names the rows by their place in the stored input, judges them by that name, and drops
or rewrites them, so ids may be null or repeated and columns may have any name. Null and empty
texts fail the quality rules; in the later stages they count as equal texts without words, which
the mix does not take and packing turns into an end token each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm import exact, mixing, packing, quality, similar
from orderlens.llm.tables import in_stored_order, numbered, without_rows


def _fields(rows: DataFrame, *names: str) -> DataFrame:
    return rows.select("row_id", *[F.col(f"doc.{name}").alias(name) for name in names])


def _documents(rows: DataFrame) -> DataFrame:
    return rows.select("doc.*")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows whose text passes the quality rules."""
    rows = numbered(docs)
    verdicts = quality.quality_verdicts(_fields(rows, "text", "lang", "source"), id_col="row_id")
    return _documents(without_rows(rows, verdicts.where("NOT kept")))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts."""
    rows = numbered(docs)
    groups = exact.exact_duplicates(_fields(rows, "text"), id_col="row_id")
    return _documents(without_rows(rows, groups.where("NOT kept")))


def dissimilar_documents(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies: texts linked by 80% of their five-word n-grams."""
    rows = numbered(docs)
    groups = similar.similar_groups(_fields(rows, "text"), id_col="row_id")
    return _documents(without_rows(rows, groups.where("row_id != component_id")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The source mix, shard by shard: a row for each stretch of a document that the mix reads at
    once, with that text and the document's other columns. ``n_chars`` follows the text."""
    rows = numbered(docs)
    _, pieces = mixing.mix_sources(_fields(rows, "text", "source"), id_col="row_id", row_col="row_id")
    kinds = {f.name: f.dataType for f in rows.schema["doc"].dataType.fields}
    others = [name for name in kinds if name not in ("text", "n_chars")]
    texts = rows.select("row_id", F.col("doc.text").alias("_text"), *[F.col("doc")[name].alias(f"_{i}") for i, name in enumerate(others)])
    changed = {"text": F.col("_text"), "n_chars": F.length("_text")} | {name: F.col(f"_{i}") for i, name in enumerate(others)}
    return mixing.in_shards(mixing.cut_texts(texts, pieces, text_col="_text")).select(
        *[changed[name].cast(kind).alias(name) for name, kind in kinds.items()])


def packed_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """All documents in token sequences, in the order in which they are stored."""
    return packing.pack(in_stored_order(docs), tokenizer_dir)
