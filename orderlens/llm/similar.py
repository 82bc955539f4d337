"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import MAX_BROADCAST_IDS, discard, saved, without_rows
from orderlens.llm.words import gram_hashes, word_hashes
from orderlens.llm.workers import ship_package
from orderlens.plans.components import connected_components
from orderlens.plans.joins import bounded_broadcast

# An n-gram is counted as common when one task sees it in this many different texts.
LOCALLY_COMMON = 4
# Common n-grams sent to every task: 12 bytes each.
MAX_COMMON = 1_000_000
# The n-gram order is cut into fragments: ranges of hash values, and the common n-grams last.
FRAGMENTS = 5


def gram_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, ascending by hash."""
    for _, bounds, hashes in word_hashes(texts, lower=True):
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(gram_hashes(hashes[start:end], length))


def summarize(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For each row of ``(row, text)`` the size and a 128-bit digest of its n-gram set; then, for
    each n-gram that several different texts of this task share, how many do."""
    seen: set[bytes] = set()
    grams: list[np.ndarray] = []
    counted: list[tuple[np.ndarray, np.ndarray]] = []

    def count() -> None:
        if grams:
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            counted.append((values[counts >= LOCALLY_COMMON], counts[counts >= LOCALLY_COMMON]))
            grams.clear()

    for batch in batches:
        sizes, digests, held = [], [], 0
        for grams_of in gram_sets(batch.column(1), length):
            sizes.append(len(grams_of))
            digests.append(hashlib.blake2b(grams_of.tobytes(), digest_size=16).digest())
            if digests[-1] not in seen:
                seen.add(digests[-1])
                grams.append(grams_of)
                held += len(grams_of)
            if held > 4_000_000:
                count()
                held = 0
        none = pa.nulls(len(sizes), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), none, none],
                                         ["row", "size", "digest", "gram", "texts"])
    count()
    for values, counts in counted:
        none = pa.nulls(len(values), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(values), pa.binary()), pa.array(values.view(np.int64)),
                                          pa.array(counts, pa.int64())], ["row", "size", "digest", "gram", "texts"])


def common_grams(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams, at most ``MAX_COMMON``, ascending, and the logarithm of how many
    texts have each. They only decide the order, so leaving rarer ones out costs no link."""
    totals = saved(counts.groupBy("gram").agg(F.sum("texts").alias("texts")), "common")
    by_level = dict(totals.groupBy(F.floor(F.log2("texts")).alias("level")).count().collect())
    kept, least = 0, 0
    for level in sorted(by_level, reverse=True):
        kept += by_level[level]
        if kept > MAX_COMMON:
            least = level + 1
            break
    table = totals.where(F.floor(F.log2("texts")) >= least).toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.log2(table["texts"].to_numpy()[order]).astype(np.uint8) + np.uint8(1)


def levels(grams: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """0 for an n-gram that is not common, else more the more texts have it."""
    values, level = common
    if not len(values):
        return np.zeros(len(grams), np.uint8)
    at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
    return np.where(values[at] == grams, level[at], 0).astype(np.uint8)


def least_overlap(size: Column, other: Column, percent: int) -> Column:
    """The fewest common n-grams with which two sets of these sizes are similar."""
    return F.ceil(percent * (size + other) / (100 + percent) - 1e-9)


def enough_rare(pairs: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that can still be similar once the first fragment is counted: the rarest
    n-grams of each text, which the posting lists hold. All others together add less than
    ``percent`` of the larger text."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    rare = lists.select("row", "gram").join(met, "row", "left_semi").groupBy("row").agg(F.collect_list("gram").alias("rare"))
    both = (pairs.join(rare.select(F.col("row").alias("a"), F.col("rare").alias("_a")), "a")
            .join(rare.select(F.col("row").alias("b"), F.col("rare").alias("_b")), "b"))
    others = F.ceil(percent * F.greatest("size_a", "size_b") / 100 - 1e-9) - 1
    return both.where(F.size(F.array_intersect("_a", "_b")) + others >= least_overlap(F.col("size_a"), F.col("size_b"), percent)).drop("_a", "_b")


def count_overlaps(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """``pairs`` of rows ``a`` and ``b`` with ``overlap``: n-grams that both have are counted in
    each fragment by itself, and the counts are summed per pair."""
    left = fragments.select(F.col("row").alias("a"), "fragment", F.col("grams").alias("_a"))
    right = fragments.select(F.col("row").alias("b"), "fragment", F.col("grams").alias("_b"))
    return (pairs.join(left, "a").join(right, ["b", "fragment"])
            .groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("_a", "_b"))).alias("overlap")))


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Link all texts whose sets of ``length``-word n-grams have a Jaccard similarity of at least
    ``percent`` / 100, and name the groups that the links form.

    Words are compared with A-Z lowered; a shorter text is one n-gram. All n-grams lie in one
    global order, common ones last. Two similar texts share one of the first n-grams of each, so
    only texts that meet in such a posting list are compared; how many rarer n-grams each has
    before the shared one rules out most. First every text meets only the one of its list with
    fewest rarer n-grams, which joins a large group of near copies without pairing them all.
    What is still apart after that is paired in full, so no link between groups is lost.

    One row per input row: the id, ``size`` of its set and ``component_id``, the smallest id of its
    group. A text without words is linked with nothing; equal sets are always linked;
    null ids sort last. An empty table gives no rows."""
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              F.coalesce(F.col(text_col), F.lit("")).alias("text")), "texts")
    summary = saved(texts.select("row", "text").mapInArrow(
        lambda batches: summarize(batches, length), "row long, size long, digest binary, gram long, texts long"), "summary")
    rows = summary.where("row IS NOT NULL").select("row", "size", "digest")
    first = rows.where("size > 0").groupBy("digest").agg(F.min("row").alias("first"))
    common = context.broadcast(common_grams(summary.where("row IS NULL").select("gram", "texts")))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, grams in zip(batch.column(0).to_pylist(), gram_sets(batch.column(1), length), strict=True):
                kept = len(grams) - -(-percent * len(grams) // 100) + 1
                order = np.argsort(levels(grams, common.value), kind="stable")[:kept]
                out.append((np.full(len(order), row), grams[order].view(np.int64), np.full(len(order), len(grams)), np.arange(len(order))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["row", "gram", "size", "before"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, grams in zip(batch.column(0).to_pylist(), gram_sets(batch.column(1), length), strict=True):
                part = np.where(levels(grams, common.value) > 0, FRAGMENTS - 1,
                                (grams >> np.uint64(32)) * np.uint64(FRAGMENTS - 1) >> np.uint64(32))
                out.extend((row, int(f), grams[part == f].view(np.int64)) for f in np.unique(part))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["row", "fragment", "grams"])

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = saved(enough_rare(pairs, lists, percent), "pairs")
        met = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
        fragments = saved(texts.select("row", "text").join(bounded_broadcast(met, MAX_BROADCAST_IDS), "row", "left_semi")
                          .mapInArrow(cut, "row long, fragment long, grams array<long>"), "fragments")
        counted = count_overlaps(pairs.select("a", "b"), fragments).join(pairs, ["a", "b"])
        union = F.col("size_a") + F.col("size_b") - F.col("overlap")
        links = saved(counted.where(100 * F.col("overlap") >= percent * union).select("a", "b"), "links")
        discard(pairs, fragments)
        return links

    repeated = rows.join(first, "digest").where("row != first").select(F.col("row").alias("row_id"))
    distinct = without_rows(texts.select(F.col("row").alias("row_id"), "text"), repeated)
    postings = distinct.mapInArrow(prefixes, "row long, gram long, size long, before long")
    listed = Window.partitionBy("gram")
    lists = saved(postings.select("*", F.min(F.struct("before", "row", "size")).over(listed).alias("lead"),
                                  F.count("*").over(listed).alias("texts")).where("texts > 1"), "lists")
    size, before = F.col("size"), F.col("before")

    def possible(other_size: Column, other_before: Column) -> Column:
        """Whether two texts can be similar whose first common n-gram is this one."""
        return F.least(size - before, other_size - other_before) >= least_overlap(size, other_size, percent)

    stars = lists.where((F.col("row") != F.col("lead.row")) & possible(F.col("lead.size"), F.col("lead.before")))
    turned = F.col("row") > F.col("_row")
    pair = [F.least("row", "_row").alias("a"), F.greatest("row", "_row").alias("b"),
            F.when(turned, F.col("_size")).otherwise(size).alias("size_a"), F.when(turned, size).otherwise(F.col("_size")).alias("size_b")]
    tried = stars.select("*", F.col("lead.row").alias("_row"), F.col("lead.size").alias("_size")).select(*pair).distinct()
    tried = saved(tried, "tried")
    links = verified(tried)
    joined = saved(connected_components(links, "a", "b"), "joined")

    # Lists whose texts are all in one group by now are done.
    group = F.coalesce("component", "row")
    named = lists.drop("lead").join(joined.withColumnRenamed("node", "row"), "row", "left").withColumn("group", group)
    open_lists = saved(named.select("row", "gram", "size", "before", "group", (F.min("group").over(listed) != F.max("group").over(listed))
                                    .alias("open")).where("open").drop("open")
                       .withColumn("prior", F.lag("gram").over(Window.partitionBy("row").orderBy("before"))), "open_lists")
    other = open_lists.select("gram", *[F.col(c).alias(f"_{c}") for c in ("row", "size", "before", "group", "prior")])
    # Two texts that share the n-gram before this one as well have met in that list.
    met_before = F.coalesce(F.col("prior") == F.col("_prior"), F.lit(False))
    rest = (open_lists.join(other, "gram").where((F.col("group") < F.col("_group")) & ~met_before & possible(F.col("_size"), F.col("_before")))
            .select(*pair).distinct().join(tried, ["a", "b"], "left_anti"))
    links = links.unionByName(verified(rest))
    components = saved(connected_components(links, "a", "b"), "components")

    owned = rows.join(first, "digest", "left").select("row", "size", F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("row")).alias("first"))
    owned = owned.join(components.withColumnRenamed("node", "first"), "first", "left").withColumn("component", F.coalesce("component", "first"))
    owned = saved(owned.join(texts.select("row", "id"), "row").select("row", "id", "size", "component"), "owned")
    discard(texts, summary, lists, tried, joined, open_lists, components)
    names = owned.groupBy("component").agg(F.min("id").alias("component_id"))
    return owned.join(names, "component").select(F.col("id").alias(id_col), "size", "component_id")
