"""Ranked lexical search: the best documents of a corpus for each text of a query set."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import saved
from orderlens.llm.words import IS_SIGN, word_hashes
from orderlens.llm.workers import ship_package

# Query texts answered in one pass over the corpus; bounds what the tasks hold.
ITEMS_PER_PASS = 20_000
NO_ID = np.iinfo(np.int64).max


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per text: its distinct terms as 64-bit hashes, how often each occurs, and the number of
    all terms. Terms are runs of letters, digits and anything beyond ASCII; A-Z are lowered."""
    for _, bounds, hashes in word_hashes(texts, lower=True, between=IS_SIGN):
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            terms, counts = np.unique(hashes[start:end], return_counts=True)
            yield terms.view(np.int64), counts, int(end - start)


def read_terms(docs: DataFrame, wanted: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Per row the id, ``n_terms``, and ``terms`` with their ``counts`` as far as they are in
    ``wanted``, an ascending array of hashes."""
    held = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        for batch in batches:
            found, sizes, lengths = [], [], []
            for terms, counts, length in term_counts(batch.column(1)):
                if len(known):
                    asked = known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms
                    found.append((terms[asked], counts[asked]))
                else:
                    found.append((terms[:0], counts[:0]))
                sizes.append(len(found[-1][0]))
                lengths.append(length)
            edges = np.cumsum([0, *sizes]).astype(np.int32)
            terms, counts = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(edges, terms.astype(np.int64)),
                 pa.ListArray.from_arrays(edges, counts.astype(np.int64))], ["id", "n_terms", "terms", "counts"])

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return chosen.mapInArrow(run, "id long, n_terms long, terms array<long>, counts array<long>")


@dataclass(frozen=True)
class Query:
    """The distinct terms of a query text, rarest first, each with its weight times its repeats."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Postings:
    """The rows of one block, listed by term: ``rows[i]`` holds its term with ``impact[i]`` for i
    from ``starts[t]`` to ``ends[t]``, and ``most[t]`` is the highest impact there."""

    terms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    impact: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, row: np.ndarray, term: np.ndarray, count: np.ndarray, norm: np.ndarray) -> Postings:
        order = np.argsort(term, kind="stable")
        row, term, count = row[order], term[order], count[order]
        impact = 1_000_000_000 * count // (1000 * count + 12 * norm[row])
        terms, starts = np.unique(term, return_index=True)
        most = np.maximum.reduceat(impact, starts) if len(starts) else impact
        return cls(terms, starts, np.append(starts[1:], len(term)), row, impact, most)


def best_rows(query: Query, postings: Postings, n_rows: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that may be among the ``k`` best of the corpus, with their exact scores.

    Terms are taken one at a time, the rarest first, and each row that holds one gets an
    accumulator. ``bound`` is what the terms still to come can add at most. Once it is below the
    ``k``-th best partial score, or below ``floor``, the ``k``-th best score of earlier blocks,
    a row without an accumulator cannot reach the result: no more are opened, and the
    other terms only update those that exist."""
    at = np.minimum(np.searchsorted(postings.terms, query.terms), max(len(postings.terms) - 1, 0))
    held = postings.terms[at] == query.terms if len(postings.terms) else np.zeros(len(query.terms), bool)
    at, weights = at[held], query.weights[held]
    bound = np.append(np.cumsum((weights * postings.most[at])[::-1])[::-1], 0)
    scores, is_open, open_rows = np.zeros(n_rows, np.int64), np.zeros(n_rows, bool), None
    for turn, (term, weight) in enumerate(zip(at, weights, strict=True)):
        part = slice(postings.starts[term], postings.ends[term])
        rows, gain = postings.rows[part], weight * postings.impact[part]
        if open_rows is None:
            kth = floor
            if floor <= bound[turn] < scores.max(initial=0):
                partial = scores[is_open]
                kth = max(floor, np.partition(partial, -k)[-k]) if len(partial) >= k else floor
            if bound[turn] < kth:
                open_rows = np.flatnonzero(is_open)
            else:
                is_open[rows] = True
        if open_rows is None:
            scores[rows] += gain
        elif len(open_rows) * 16 < len(rows):
            place = np.minimum(np.searchsorted(rows, open_rows), len(rows) - 1)
            hit = rows[place] == open_rows
            scores[open_rows[hit]] += gain[place[hit]]
        else:
            hit = is_open[rows]
            scores[rows[hit]] += gain[hit]
    found = np.flatnonzero(scores > max(floor - 1, 0))
    return found, scores[found]


def _queries(items: DataFrame, text_col: str) -> list[tuple[np.ndarray, np.ndarray]]:
    texts = pa.array([row[0] or "" for row in items.select(F.col(text_col).cast("string")).collect()], pa.string())
    return [(terms, counts) for terms, counts, _ in term_counts(texts)]


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``items``: the item's id, ``rank`` from 1, the
    document's id and its ``score``.

    A score sums over the item's terms, repeats included, the term's weight (the rarer in the
    corpus, the higher) times a saturating share of its occurrences, less in longer documents.
    Only documents with a score above 0 count; equal scores rank by id.

    The corpus is read once to find the query terms in it. Each task then answers all queries on
    its own part by :func:`best_rows`, and the parts' ``k`` best are ranked together. Queries
    are held ``ITEMS_PER_PASS`` at a time; more take further passes. Document ids are integers;
    rows without one rank last among equals. Null and empty texts hold no terms; repeated rows
    of ``docs`` rank each; equal rows of ``items`` count once; an empty table gives no rows."""
    spark = docs.sparkSession
    items = saved(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
                  .select(F.monotonically_increasing_id().alias("number"), "item", "text"), "queries")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    ranked = None
    for turn in range(passes):
        asked = items.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == turn).orderBy("number")
        part = _search_pass(docs, asked, k, id_col, text_col)
        ranked = part if ranked is None else ranked.unionByName(part)
    best = Window.partitionBy("number").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return (ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(items.select("number", "item"), "number")
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"))


def _search_pass(docs: DataFrame, items: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    numbers = np.array([row[0] for row in items.select("number").collect()], np.int64)
    texts = _queries(items, "text")
    wanted = np.unique(np.concatenate([np.zeros(0, np.int64), *[terms for terms, _ in texts]]))
    read = saved(read_terms(docs, wanted, id_col, text_col), "terms")
    n_docs, n_terms = read.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    found_in = read.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weights = found_in.select("term", "df", F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).alias("weight"))
    known = {row.term: (row.df, row.weight) for row in weights.collect()}  # at most the terms of ``wanted``
    queries = []
    for terms, counts in texts:
        held = sorted((known[term] + (term, count) for term, count in zip(terms.tolist(), counts.tolist(), strict=True) if term in known))
        queries.append(Query(np.array([t for _, _, t, _ in held], np.int64), np.array([w * c for _, w, _, c in held], np.int64)))
    shared = spark.sparkContext.broadcast((numbers, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            lists = batch.column(2)
            edges = lists.offsets.to_numpy()
            row = np.repeat(np.arange(len(batch)), np.diff(edges))
            part = slice(edges[0], edges[-1])
            norm = 75 + 25 * batch.column(1).to_numpy() * n_docs // max(n_terms, 1)
            postings = Postings.of(row, lists.values.to_numpy()[part], batch.column(3).values.to_numpy()[part], norm)
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for i, query in enumerate(queries):
                old_ids, old_scores = best[i]
                rows, scores = best_rows(query, postings, len(batch), k, int(old_scores[-1]) if len(old_scores) == k else 0)
                if len(rows):
                    all_ids, all_scores = np.concatenate([old_ids, ids[rows]]), np.concatenate([old_scores, scores])
                    top = np.lexsort((all_ids, -all_scores))[:k]
                    best[i] = all_ids[top], all_scores[top]
        sizes = [len(ids) for ids, _ in best]
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*best) if best else ((), ())))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(numbers, sizes)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         ["number", "id", "score"])

    return read.where(F.size("terms") > 0).mapInArrow(run, "number long, id long, score long")
