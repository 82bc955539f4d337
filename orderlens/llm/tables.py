"""Intermediate tables and balanced running totals shared by the corpus operators."""

from __future__ import annotations

import math
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.joins import bounded_broadcast
from orderlens.session import scratch_path

# Words are runs of anything but space and the ASCII controls \t \n \v \f \r.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Row ids broadcast to drop rows without moving texts, about 100 bytes each at most.
MAX_BROADCAST_IDS = 500_000

# Where the tables lie that this process has saved.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor repeats only its
    own tasks, and every reader sees the same row ids."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`saved` wrote, once nothing will read them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as ``(row_id, doc)``: an id that no other row has and the whole row as
    a struct, so columns of the input can never clash with an operator's own.

    ``docs`` must be read straight from files; their names and the rows' places in them are the
    ids, so nothing is copied. Rows that come from elsewhere are stored first."""
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    try:
        return docs.select(F.concat_ws(":", "_metadata.file_path", "_metadata.row_index").alias("row_id"), whole)
    except AnalysisException:
        return saved(docs.select(F.monotonically_increasing_id().cast("string").alias("row_id"), whole), "numbered")


def in_stored_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted by the number of their file and the place in it. Spark reads the largest
    files first, so a table that was written in order is not read in order. Rows that do not come
    straight from files stay as they are."""
    path = F.col("_metadata.file_path")
    try:
        return docs.orderBy(F.length(path), path, "_metadata.row_index")
    except AnalysisException:
        return docs


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` less those whose ``row_id`` is in ``dropped``. Few ids are broadcast behind a
    count; more go through a shuffle join."""
    return rows.join(bounded_broadcast(dropped.select("row_id"), MAX_BROADCAST_IDS), "row_id", "left_anti")


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)


def with_running_total(df: DataFrame, group: str, value: str, out: str, rows: int,
                       rows_per_bucket: int = 20_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its ``group``.

    Rows of a group are ordered by bucket, a hash of ``_id``, and by ``_id`` and ``_row`` in a
    bucket; ``_row`` is unique and decides where ``_id`` is null or repeated. The number of
    buckets follows ``rows``, the table's row count, so each window holds about
    ``rows_per_bucket`` rows however large a group is. ``df`` must be a stored table, as it is
    read twice. A null group is a group of its own."""
    buckets = max(1, math.ceil(rows / rows_per_bucket))
    dealt = df.withColumn("_bucket", F.pmod(F.when(F.col("_id").isNull(), F.xxhash64("_row"))
                                            .otherwise(F.xxhash64("_id")), F.lit(buckets)))
    totals = dealt.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_of")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy("_id", "_row").rowsBetween(Window.unboundedPreceding, -1)
    scanned = dealt.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (scanned.join(starts, same(F.col(group), F.col("_group")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(out, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_within", "_group", "_of", "_start"))
