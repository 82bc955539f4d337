"""Top-n rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], n: int,
                    salt_col: str, buckets: int = 64) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols`` and number
    them 1..n in a ``rank`` column.

    A single window per group would put a hot group in one task. Instead the
    rows are first ranked inside ``(group, hash(salt_col) % buckets)``, keeping
    at most n per bucket; the final ranking then sees at most
    ``n * buckets`` rows per group. The first n overall are always among the
    bucket winners, so the result is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    winners = (df.withColumn("_bucket", salt)
               .withColumn("_local_rank", F.row_number().over(local))
               .where(F.col("_local_rank") <= n)
               .drop("_local_rank", "_bucket"))
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return winners.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= n)
