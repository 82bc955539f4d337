"""How the sources of each language differ: term by term, and every two sources as a whole."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import saved
from orderlens.llm.words import IS_NO_LETTER, LOWER
from orderlens.llm.workers import ship_package

# Terms and sources that one task compares at a time; they bound its memory, not the result.
TERMS_PER_SEGMENT = 4096
SOURCES_PER_BLOCK = 64
# Counts held in a task before they are passed on; a million take about half a gigabyte.
HELD_COUNTS = 200_000

_SPLIT = bytes(np.where(IS_NO_LETTER, 32, LOWER).astype(np.uint8))
NOTHING = -1  # the count of a leaf that only fills up a tree


def term_batches(batches: Iterator[pa.RecordBatch], most: int = HELD_COUNTS) -> Iterator[pa.RecordBatch]:
    """Counts of the terms in batches of ``lang, source, text``, passed on whenever ``most`` are held.

    A term whose counts were passed on comes up again in a later batch, so the batches are to be added up."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> pa.RecordBatch:
        of = np.repeat(np.arange(len(held)), [len(counts) + 1 for counts, _ in held.values()])
        names = [pa.array(column, pa.string()).take(pa.array(of)) for column in zip(*held)]
        terms = pa.array([term for counts, _ in held.values() for term in (*counts, None)], pa.binary()).cast(pa.string())
        counted = pa.array([count for counts, _ in held.values() for count in (*counts.values(), 0)], pa.int64())
        in_docs = pa.array([n for counts, docs in held.values() for n in (*map(docs.__getitem__, counts), 0)], pa.int64())
        held.clear()
        return pa.RecordBatch.from_arrays([*names, terms, counted, in_docs], ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        n_held = sum(len(counts) for counts, _ in held.values())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      batch.column(2).cast(pa.large_binary()), strict=True):
            counts, in_docs = held.setdefault((lang, source), (Counter(), Counter()))
            words, before = text.as_py().translate(_SPLIT).split(), len(counts)
            counts.update(words)
            in_docs.update(set(words))
            n_held += len(counts) - before
            if n_held >= most:
                yield flush()
                n_held = 0
    if held:
        yield flush()


def count_terms(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs``, the documents holding the term.

    Terms are runs of letters and of anything beyond ASCII; A-Z are lowered. Every source also
    has one row with a null term, so those without terms are there too. Each task adds its
    counts up before the shuffle. Nulls count as empty strings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return term_batches(batches)

    ship_package(docs.sparkSession)
    chosen = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                           for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    return (chosen.mapInArrow(run, "lang string, source string, term string, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def rates(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 2) / total)``, in three steps that stay within 64 bits. Leaves that
    hold nothing have rate 0."""
    rest, rate = counts + 2, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        rate, rest = rate * 1000 + rest // total, rest % total
    return np.where(counts == NOTHING, 0, rate + 1)


def price(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """The difference of two rates: their squared distance over their sum."""
    return (ours - theirs) ** 2 // np.maximum(ours + theirs, 1)


class Trees:
    """Segment trees over the same terms, one for each column of ``counts``, with shared nodes.

    Nodes are numbered level by level from the leaves up, and equal subtrees get one number,
    whichever tree and place they are in. ``counts`` has a row for each term; equal rows should
    be neighbours, as then large subtrees are equal."""

    def __init__(self, counts: np.ndarray):
        depth = max(len(counts) - 1, 0).bit_length()
        full = np.full((1 << depth, counts.shape[1]), NOTHING, np.int64)
        full[:len(counts)] = counts
        self.leaves, nodes = np.unique(full, return_inverse=True)
        nodes = nodes.reshape(full.shape)
        self.places = nodes
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # left and right child of each node
        while len(nodes) > 1:
            children, inverse = np.unique(nodes[::2] << 32 | nodes[1::2], return_inverse=True)
            self.levels.append((children >> 32, children & 0xFFFFFFFF))
            nodes = inverse.reshape(len(nodes) // 2, -1)
        self.roots = nodes[0]

    def leaf_pairs(self, ours: np.ndarray, theirs: np.ndarray, our_total: int, their_total: int) -> np.ndarray:
        return price(rates(self.leaves[ours], our_total), rates(self.leaves[theirs], their_total))

    def distance(self, one: int, other: int, total: int, other_total: int) -> int:
        """The summed price of all terms between two trees. Both are walked down together, and
        a pair of nodes that comes up in several places is followed and priced once."""
        pairs, ways = np.array([self.roots[one] << 32 | self.roots[other]]), []
        for left, right in reversed(self.levels):
            a, b = pairs >> 32, pairs & 0xFFFFFFFF
            pairs, way = np.unique(np.concatenate([left[a] << 32 | left[b], right[a] << 32 | right[b]]), return_inverse=True)
            ways.append(way)
        prices = self.leaf_pairs(pairs >> 32, pairs & 0xFFFFFFFF, total, other_total)
        for way in reversed(ways):
            both = prices[way]
            prices = both[:len(both) // 2] + both[len(both) // 2:]
        return int(prices[0])


def compare_segment(key: tuple, rows: pa.Table, top: int) -> pa.Table:
    """Compare the sources of two blocks over one segment of a language's terms.

    Rows without a term name a source and its totals; the others are counts of a term in a
    source and, as ``lang_count``, in the whole language. Returns the distance of every two
    sources over these terms, and each source's ``top`` terms that are more common in it."""
    lang, _, block, other_block = (part.as_py() for part in key)
    named = rows.filter(pa.compute.is_null(rows["term"])).sort_by("source")
    counted = rows.filter(pa.compute.is_valid(rows["term"]))
    sources, blocks = named["source"].to_pylist(), named["block"].to_pylist()
    totals, lang_total = named["total"].to_pylist(), named["lang_total"][0].as_py()
    terms = counted["term"].combine_chunks().dictionary_encode()
    place = {source: i for i, source in enumerate(sources)}
    counts = np.zeros((named["segment_terms"][0].as_py(), len(sources) + 1), np.int64)
    at = terms.indices.to_numpy()
    counts[at, [place[s] for s in counted["source"].to_pylist()]] = counted["count"].to_numpy()
    counts[at, -1] = counted["lang_count"].to_numpy()
    order = np.lexsort(counts.T)
    trees, names = Trees(counts[order]), np.array([*terms.dictionary.to_pylist(), *[None] * (len(counts) - len(terms.dictionary))], object)[order]
    out = []
    for i, source in enumerate(sources if len(counts) else []):
        for j in range(i + 1, len(sources)):
            if block == other_block or blocks[i] != blocks[j]:
                out.append((lang, source, "pair", sources[j], trees.distance(i, j, totals[i], totals[j])))
        if block == other_block:
            ours, theirs = trees.places[:len(counts), i], trees.places[:len(counts), -1]
            pairs, where = np.unique(ours << 32 | theirs, return_inverse=True)
            ours, theirs = pairs >> 32, pairs & 0xFFFFFFFF
            more = (trees.leaves[ours] > 0) & (rates(trees.leaves[ours], totals[i]) > rates(trees.leaves[theirs], lang_total))
            value = np.where(more, trees.leaf_pairs(ours, theirs, totals[i], lang_total), -1)[where]
            best = sorted(((-int(value[t]), names[t].encode()) for t in np.flatnonzero(value >= _kth(value, top))))[:top]
            out += [(lang, source, "term", term.decode(), -minus) for minus, term in best]
    if not len(counts):
        out = [(lang, a, "pair", b, 0) for i, a in enumerate(sources) for j, b in enumerate(sources)
               if i < j and (block == other_block or blocks[i] != blocks[j])]
    kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64())
    columns = zip(*out) if out else [()] * 5
    return pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                    ["lang", "source", "part", "item", "value"])


def _kth(values: np.ndarray, k: int) -> int:
    return max(0, int(np.partition(values, -k)[-k]) if len(values) >= k else 0)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Audit how the sources of each language differ in their terms.

    A language keeps the terms that at least ``least_docs`` of its documents hold. A term's rate in
    a source is its smoothed share of the source's kept terms, in billionths. Two rates differ by
    their squared distance over their sum. Columns: ``lang``, ``source``, ``part``, ``item``,
    ``value``, ``rank``. Part ``pair`` has every other source of the language with the summed
    difference over all kept terms; part ``term`` has the ``top`` terms that are more common in
    the source than in the language. Ranks go by value, then by item.

    The terms of a language are dealt to segments of about ``TERMS_PER_SEGMENT``, and each task
    compares two blocks of sources over one segment by trees that share their equal parts (see
    :class:`Trees`); sums over the segments give the distances. Null texts, languages and
    sources count as empty strings; a source without terms is compared like any other; repeated
    rows count each; an empty table gives no rows."""
    counts = saved(count_terms(docs, text_col, lang_col, source_col), "term-counts")
    terms = (counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
             .where(F.col("docs") >= least_docs))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("n_words"))
    sources = counts.where("term IS NULL").select("lang", "source")
    blocks = (sources.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES_PER_BLOCK).alias("blocks")).join(langs, "lang", "left")
              .select("lang", "blocks", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("n_words", F.lit(0)).alias("n_words"))
              .withColumn("segments", F.greatest(F.ceil(F.col("n_terms") / TERMS_PER_SEGMENT), F.lit(1))))
    langs = saved(blocks, "languages")
    segment = F.pmod(F.xxhash64("term"), F.col("segments")).alias("segment")
    kept = saved(terms.join(langs, "lang").select("lang", "term", "lang_count", segment), "kept-terms")
    rows = saved(counts.join(kept, ["lang", "term"]).select("lang", "segment", "source", "term", "count", "lang_count"), "kept-counts")
    totals = rows.groupBy("lang", "source").agg(F.sum("count").alias("n"))
    sizes = kept.groupBy("lang", "segment").agg(F.count("*").alias("segment_terms"))
    smoothing = F.greatest(2 * F.col("n_terms"), F.lit(1))
    named = (sources.join(totals, ["lang", "source"], "left").join(langs, "lang")
             .select("lang", "source", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)).alias("segment"),
                     (F.coalesce("n", F.lit(0)) + smoothing).alias("total"), (F.col("n_words") + smoothing).alias("lang_total"))
             .join(sizes, ["lang", "segment"], "left").withColumn("segment_terms", F.coalesce("segment_terms", F.lit(0))))
    block = F.pmod(F.xxhash64("source"), F.col("blocks"))
    dealt = (rows.unionByName(named, allowMissingColumns=True).join(langs.select("lang", "blocks"), "lang").withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("*", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high")).drop("with", "blocks"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        return compare_segment(key, table, top)

    found = dealt.groupBy("lang", "segment", "low", "high").applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    both = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
                  ).otherwise(F.array(F.struct("source", "item")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (summed.select("lang", "part", "value", F.explode(both).alias("_of")).select("lang", "_of.source", "part", "_of.item", "value")
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))
