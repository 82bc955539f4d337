"""Passages that repeat across documents, found with a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import SPACE, discard, saved, without_rows
from orderlens.llm.words import gram_hashes, word_hashes
from orderlens.llm.workers import ship_package

# Words in the n-grams whose hashes select positions.
GRAM = 4
PLACES = "content long, row long, places array<long>"


def anchors(words: np.ndarray, passage: int, window: int) -> np.ndarray:
    """For each passage of ``passage`` words, by its start, the minimiser position it selects: the
    n-gram with the smallest hash among its first ``window``. Equal passages select the same."""
    if len(words) < passage:
        return np.zeros(0, np.int64)
    grams = np.lib.stride_tricks.sliding_window_view(gram_hashes(words, GRAM), window)
    starts = np.arange(len(words) - passage + 1)
    return starts + np.argmin(grams[:len(starts)], axis=1)


def each_text(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, bounds, hashes in word_hashes(batch.column(column)):
        for i in range(len(bounds) - 1):
            yield first + i, hashes[bounds[i]:bounds[i + 1]]


def by_content(row: int, places: np.ndarray, contents: np.ndarray) -> pa.RecordBatch:
    """One row of ``PLACES`` for each different content of a text, with all places that have it."""
    order = np.argsort(contents, kind="stable")
    values, begins = np.unique(contents[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)), pa.int32()), pa.array(places[order], pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.full(len(values), row, np.int64)), lists],
                                      ["content", "row", "places"])


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the rows whose neighbour in the order has the same content (``shared``), and the
    first and last row (``edge``), which may have such a neighbour in the part before or after."""
    def marked(table: pa.Table, shared: np.ndarray, edge: np.ndarray) -> list[pa.RecordBatch]:
        table = table.append_column("shared", pa.array(shared)).append_column("edge", pa.array(edge))
        return table.filter(pa.array(shared | edge)).to_batches()

    last, met, at_start = [], False, True
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*last, batch])
        content, row = table["content"].to_numpy(), table["row"].to_numpy()
        alike = (content[1:] == content[:-1]) & (row[1:] != row[:-1])
        shared, edge = np.append(met, alike) | np.append(alike, False), np.zeros(len(row), bool)
        edge[0] = at_start
        yield from marked(table.slice(0, len(row) - 1), shared[:-1], edge[:-1])
        last, met, at_start = table.slice(len(row) - 1).to_batches(), shared[-1], at_start and len(row) == 1
    if last:
        yield from marked(pa.Table.from_batches(last), np.array([met]), np.array([True]))


def places_in_two_texts(entries: DataFrame) -> DataFrame:
    """For each ``row``, the ``places`` whose content another row has too.

    The ``entries``, a stored table of ``PLACES``, are sorted by content in ranges and each is
    compared with its neighbours. Ties are ordered by row, so a content that very many texts have
    spreads over several ranges. Two edges of each range are compared among themselves."""
    order, schema = ["content", "row"], PLACES + ", shared boolean, edge boolean"
    compared = saved(entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare_neighbours, schema), "compared")
    edges = (compared.where("edge").select("content", "row", "places").repartition(1).sortWithinPartitions(*order)
             .mapInArrow(compare_neighbours, schema))
    shared = saved(compared.unionByName(edges).where("shared").groupBy("row")
                   .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places")), "shared")
    discard(compared)
    return shared


def repeated_passages(docs: DataFrame, passage: int = 50, window: int = 24, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Every stretch of a text of which each run of ``passage`` words is also in another text.

    The suffix array is sparse: of all suffixes, only those at minimiser positions are kept, about
    two in ``window`` + 1. They are sorted by the words they begin with and compared with their
    neighbours. A passage always holds such a position among its first ``window``, followed by
    the rest, so none is missed. Matches are then extended left and right: the neighbour that
    agrees on the right need not agree on the left, so all runs of ``passage`` words around a
    match are sorted and compared with their neighbours in turn. Words are sorted and compared by
    64-bit hashes; of equal texts, only one is searched.

    One row per stretch: the id, ``start_word`` and ``end_word`` (exclusive, from 0) and
    ``whole_copy``, true if the whole text has an identical copy in another row. Words are
    compared as they are. Texts under ``passage`` words, null and empty ones have no rows; equal
    rows each have theirs; a null id is passed through. An empty table gives no rows."""
    if window + GRAM - 1 > passage or passage > 64:
        raise ValueError("a passage must have 64 words at most and hold a whole window")
    ship_package(docs.sparkSession)
    head = passage - window + 1

    def keep_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            found = []
            for i, words in each_text(batch, 1):
                kept = np.unique(anchors(words, passage, window))
                found.append(by_content(rows[i], kept, gram_hashes(words, head)[kept]))
            yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else []

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            found = []
            for i, words in each_text(batch, 1):
                starts = np.flatnonzero(np.isin(anchors(words, passage, window), batch.column(2)[i].values.to_numpy()))
                found.append(by_content(rows[i], starts, gram_hashes(words, passage)[starts]))
            yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else []

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = saved(texts.withColumn("words", F.size(F.array_remove(F.split("text", SPACE + "+"), "")).cast("long"))
                  .where(F.col("text").isNotNull() & (F.col("words") >= passage)).withColumn("digest", F.unhex(F.md5("text"))), "texts")
    groups = texts.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    ids = saved(texts.select("row", "id", "words", "digest").join(groups, "digest").drop("digest"), "ids")
    distinct = without_rows(texts.select(F.col("row").alias("row_id"), "text"),
                            ids.where("row != first").select(F.col("row").alias("row_id"))).withColumnRenamed("row_id", "row")

    suffixes = saved(distinct.mapInArrow(keep_suffixes, PLACES), "suffixes")
    matches = places_in_two_texts(suffixes)
    runs = saved(distinct.join(matches, "row").mapInArrow(extend, PLACES), "runs")
    discard(texts, suffixes, matches)
    starts = places_in_two_texts(runs)
    discard(runs)

    # Runs that overlap or touch make up one stretch: it begins where the run before ended earlier.
    begins = F.filter("places", lambda s, i: F.coalesce(s - F.get("places", i - 1) > passage, F.lit(True)))
    ends = F.filter("places", lambda s, i: F.coalesce(F.get("places", i + 1) - s > passage, F.lit(True)))
    stretches = starts.select("row", F.explode(F.arrays_zip(begins.alias("start_word"), ends.alias("last"))).alias("stretch"))
    partly = (ids.where("copies = 1").join(stretches, "row")
              .select("id", F.col("stretch.start_word").alias("start_word"), (F.col("stretch.last") + passage).alias("end_word"),
                      F.lit(False).alias("whole_copy")))
    wholly = ids.where("copies > 1").select("id", F.lit(0).cast("long").alias("start_word"), F.col("words").alias("end_word"),
                                            F.lit(True).alias("whole_copy"))
    return partly.unionByName(wholly).withColumnRenamed("id", id_col)
