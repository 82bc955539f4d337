"""Ordered per-key scans (previous row, running sum) that stay balanced when
one key holds a large share of the rows.

A window partitioned by the key would put all rows of a hot key in one task.
Instead rows are range-partitioned on ``(key, order columns)``, which splits
a hot key over several partitions in order; each part is scanned locally, and
the first row of a part is completed from the parts before it: one summary
row per (key, part), a table whose size is bounded by the number of
partitions per key, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def _ranged(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition on (key, order) and tag each row with its part; part
    numbers increase with (key, order).

    The tagged rows are checkpointed (to the shared checkpoint folder) so the
    local scan and the per-part summary read the same part numbers: two
    separately planned range shuffles could draw different bounds."""
    return df.repartitionByRange(key, *order_cols).withColumn(PART, F.spark_partition_id()).checkpoint(eager=True)


def with_previous(df: DataFrame, key: str, order_cols: Sequence[str], carry_cols: Sequence[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add ``<prefix><c>`` for each carry column: its value on the row just
    before, among rows with the same key in ``order_cols`` order (NULL for
    the first row of a key). ``order_cols`` must order rows of a key totally."""
    ranged = _ranged(df, key, order_cols)
    local = Window.partitionBy(key, PART).orderBy(*order_cols)
    scanned = ranged.select("*", F.row_number().over(local).alias("_rn"),
                            *[F.lag(c).over(local).alias(f"_lag_{c}") for c in carry_cols])
    last_of_part = (ranged.groupBy(key, PART)
                    .agg(F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                                        *[F.col(c).alias(f"_c_{c}") for c in carry_cols])).alias("_last")))
    before = Window.partitionBy(key).orderBy(PART)
    boundary = last_of_part.select(key, PART, F.lag("_last").over(before).alias("_before"))
    joined = scanned.join(boundary, [key, PART], "left")
    out = joined
    for c in carry_cols:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_rn") == 1, F.col("_before").getField(f"_c_{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    return out.drop("_rn", "_before", PART, *[f"_lag_{c}" for c in carry_cols])


def with_running_sum(df: DataFrame, key: str, order_cols: Sequence[str], value_col: str,
                     out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the rows of the same key
    up to and including this one, in ``order_cols`` order."""
    ranged = _ranged(df, key, order_cols)
    local = (Window.partitionBy(key, PART).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = ranged.withColumn("_local", F.sum(value_col).over(local))
    part_totals = ranged.groupBy(key, PART).agg(F.sum(value_col).alias("_part_total"))
    before = (Window.partitionBy(key).orderBy(PART)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = part_totals.select(key, PART, F.coalesce(F.sum("_part_total").over(before), F.lit(0))
                                 .alias("_offset"))
    return (scanned.join(offsets, [key, PART], "left")
            .withColumn(out_col, F.col("_local") + F.col("_offset"))
            .drop("_local", "_offset", PART))
