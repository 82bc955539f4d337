"""Balanced shards of a corpus in which equal texts stay together."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import saved, with_running_total

# Texts are ordered by hash and weighed in 2^16 hash ranges, whatever the corpus holds.
RANGE_BITS = 16


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The smallest capacity with which ``sizes``, in order, fill at most ``shards`` shards."""
    low, high = max([0, *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cut_points(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut_points(sizes: Sequence[int], capacity: int) -> list[int]:
    """Positions at which a new shard starts when each is filled up to ``capacity``."""
    cuts, held = [], 0
    for i, size in enumerate(sizes):
        if held and held + size > capacity:
            cuts.append(i)
            held = 0
        held += size
    return cuts


def even_cuts(sizes: Sequence[int], shards: int) -> list[int]:
    """Cuts under the smallest capacity, each as near to an even share of what is left as the
    shards after it allow; a plain greedy filling would leave the last shard short."""
    capacity = smallest_capacity(sizes, shards)
    upto = [0, *accumulate(sizes)]
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        most = bisect_right(upto, upto[start] + capacity) - 1
        even = min(upto[start] + (upto[-1] - upto[start]) / left, upto[most])
        low, high = start, most
        while low < high:  # the first cut after which the other shards can take the rest
            middle = (low + high) // 2
            if len(cut_points(sizes[middle:], capacity)) < left - 1:
                high = middle
            else:
                low = middle + 1
        near = bisect_right(upto, even) - 1
        near += near < most and upto[near + 1] - even < even - upto[near]
        start = min(max(low, near), most)
        cuts.append(start)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal every row to one of ``shards`` shards so that the fullest is as small as possible.

    Texts lie in hash order, so equal texts form one unit that is never cut. The bytes of each
    of 65,536 hash ranges are summed by Spark; a binary search on the driver over those sums
    finds the smallest capacity with which a greedy filling needs no more than ``shards``
    shards, and the cuts keep to it. The driver therefore holds 65,536 numbers at most, and the result is
    exact up to the size of a range.

    Columns: the id, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot``
    (position in the shard, gapless from 0). A null text counts as empty. Rows with a null or
    repeated id are each placed once. An empty table gives no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                             (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"),
                             F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).cast("int").alias("_range")),
                 "measured")
    weights = {r[0]: r[1] for r in rows.groupBy("_range").agg(F.sum("size")).collect()}
    ranges = sorted(weights)
    sizes = [weights[r] for r in ranges]
    cuts = [ranges[i] if i < len(ranges) else 1 << RANGE_BITS for i in even_cuts(sizes, shards)]
    shard = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= F.col("_range"))) if cuts else F.lit(0)
    placed = with_running_total(rows.select("*", shard.cast("int").alias("shard"), F.lit(1).cast("long").alias("_one")),
                                "shard", "_one", "slot", rows.count())
    return placed.select(F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot")
