"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is an ascending array of at most ``k`` 64-bit hashes. Those of several texts merge
into the fingerprint of all of them together, and two of them tell how alike their texts are, how
much of one is in the other, and how many different shingles there are. Everything here is made
of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import SPACE

HASHES = 64
SHINGLE_WORDS = 5


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def smallest(hashes: Column, k: int = HASHES) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = HASHES, length: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest hashes of the runs of ``length`` words of ``text``. A shorter text is one
    run; a null text, or one without words, has an empty fingerprint."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+", -1), lambda word: word != "")
    hashes = _bound(words, lambda held: F.when(F.size(held) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(held) - length + 1, F.lit(1))),
        lambda at: F.xxhash64(F.slice(held, at, length)))).otherwise(F.array().cast("array<bigint>")))
    return smallest(hashes, k)


def merged(left: Column, right: Column, k: int = HASHES) -> Column:
    """The fingerprint of two texts together."""
    return smallest(F.concat(left, right), k)


def merged_by(rows: DataFrame, group: str, sketch_col: str = "fingerprint", k: int = HASHES) -> DataFrame:
    """One fingerprint for each value of ``group``. Each task first keeps the ``k`` smallest hashes
    of its own rows, so a group of any size is merged from a few hashes. Groups without any
    words get an empty fingerprint; null is a group of its own."""
    hashes = rows.select(F.col(group).alias("_group"), F.explode_outer(sketch_col).alias("_hash"))
    in_order = Window.partitionBy("_group").orderBy(F.col("_hash").asc_nulls_last())
    return (hashes.withColumn("_at", F.dense_rank().over(in_order)).where(F.col("_at") <= k)
            .groupBy("_group").agg(F.sort_array(F.collect_set("_hash")).alias(sketch_col)).withColumnRenamed("_group", group))


def distinct_shingles(sketch: Column, k: int = HASHES) -> Column:
    """How many different shingles the texts behind a fingerprint have; exact below ``k``. The
    larger the ``k``-th smallest hash among all 2^64 values, the fewer there are."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def resemblance(left: Column, right: Column, k: int = HASHES) -> Column:
    """The share of common shingles among those of both texts, from 0 to 1: how many of the ``k``
    smallest hashes of the union are in both. Two texts without words are alike."""
    union = merged(left, right, k)
    both = F.array_intersect(F.array_intersect(left, right), union)
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(F.size(both) / F.size(union))


def containment(left: Column, right: Column, k: int = HASHES) -> Column:
    """The share of ``left``'s shingles that ``right`` has too, from 0 to 1; 1 if ``left`` has none."""
    common = resemblance(left, right, k) * distinct_shingles(merged(left, right, k), k)
    return F.when(F.size(left) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(left, k)))


def as_text(sketch: Column) -> Column:
    """A fingerprint as text: 16 hex digits a hash."""
    return F.array_join(F.transform(sketch, lambda value: F.lpad(F.lower(F.hex(value)), 16, "0")), "")


def fingerprints(docs: DataFrame, k: int = HASHES, length: int = SHINGLE_WORDS, text_col: str = "text",
                 out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` as ``out_col``, which replaces a column of that name."""
    return docs.withColumn(out_col, fingerprint(F.col(text_col), k, length))
