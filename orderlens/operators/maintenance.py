"""Table maintenance: new line ids, inbox appends, defaults and deletions.

A database applies these per statement and per row. Here each is a set-based
Spark job whose outcome equals applying the rows one at a time, and whose
output is published atomically (a new snapshot, or a batch folder committed
by a rename), so a rerun after a stop changes nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.quality import normalized_email
from orderlens.plans.joins import bounded_broadcast
from orderlens.plans.storage import commit_folder, entry_numbers, write_snapshots
from orderlens.sources.tables import Tables, unique_lines, unique_orders

INBOX_COLUMNS = ["batch_no", "line_id", "order_id", "product_id", "quantity", "received_at"]
LINE_COLUMNS = ["id", "order_id", "product_id", "quantity"]
CLUSTER_KEYS = {"orders": "id", "order_items": "order_id"}
# Generated line ids start here: far above any id that a later batch may supply.
GENERATED_IDS = 1 << 62
ROWS_PER_BUCKET = 50_000
# Ids and pairs of an inbox that are broadcast to cut the order lines down to them.
MAX_BROADCAST_KEYS = 2_000_000


# ------------------------------------------------------------------- ids --

def _max_id(*cols: tuple[DataFrame, str]) -> int:
    """Largest value over several id columns (0 when all are empty)."""
    best = 0
    for df, col in cols:
        value = df.agg(F.max(col)).first()[0]
        if value is not None and value > best:
            best = int(value)
    return best


def with_new_ids(df: DataFrame, id_col: str, start_after: int, order_cols: list[str]) -> DataFrame:
    """Give rows with a NULL ``id_col`` distinct new ids ``start_after + 1, ...``.

    A global row number would run in one task. Instead rows are spread over
    hash buckets of their own values, each bucket's size is counted, the
    buckets' starting offsets are a running sum over one row per bucket, and
    rows are numbered within their bucket. The number of buckets follows the row count. The numbering depends only on
    the rows' values, so the same input gives the same ids on every run."""
    buckets = df.count() // ROWS_PER_BUCKET + 1
    key = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    missing = df.where(F.col(id_col).isNull()).withColumn("_bucket", key)
    sizes = missing.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_bucket").orderBy(*order_cols)
    numbered = (missing.join(offsets, "_bucket", "inner")
                .withColumn(id_col, (F.lit(start_after) + F.col("_offset")
                                     + F.row_number().over(within)).cast("bigint"))
                .drop("_bucket", "_offset"))
    return df.where(F.col(id_col).isNotNull()).unionByName(numbered)


def assign_line_ids(inbox: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct inbox rows, with supplied line ids kept and the others given
    new ids above every existing and supplied id."""
    rows = inbox.select(*INBOX_COLUMNS).distinct()
    start = _max_id((items, "id"), (rows, "line_id"))
    return with_new_ids(rows, "line_id", start, INBOX_COLUMNS).select(*INBOX_COLUMNS)


# ---------------------------------------------------------------- appends --

def _flag(cond: Column, reason: str) -> Column:
    return F.when(cond, F.lit(reason))


def judge_inbox(rows: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct inbox rows (with ``line_id`` possibly NULL) and the reasons
    each is rejected for, judged together against the existing tables. Repeats count among
    rows that are equal in the columns ``within``."""
    # Only lines that share an id or a pair with the inbox matter.
    asked_ids = bounded_broadcast(rows.select("line_id").where("line_id IS NOT NULL").distinct(), MAX_BROADCAST_KEYS)
    asked_pairs = bounded_broadcast(rows.select("order_id", "product_id").distinct(), MAX_BROADCAST_KEYS)
    line_ids = (items.select(F.col("id").alias("line_id")).join(asked_ids, "line_id", "left_semi").distinct()
                .withColumn("_id_taken", F.lit(True)))
    pairs = (items.select("order_id", "product_id").join(asked_pairs, ["order_id", "product_id"], "left_semi").distinct()
             .withColumn("_pair_taken", F.lit(True)))
    order_ids = unique_orders(orders).select(F.col("id").alias("order_id"), F.lit(True).alias("_order_ok"))
    product_ids = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_product_ok"))
    id_rows = (rows.where(F.col("line_id").isNotNull()).groupBy("line_id", *within)
               .agg(F.count(F.lit(1)).alias("_id_rows")))
    pair_rows = rows.groupBy("order_id", "product_id", *within).agg(F.count(F.lit(1)).alias("_pair_rows"))
    judged = (rows
              .join(id_rows, ["line_id", *within], "left")
              .join(pair_rows, ["order_id", "product_id", *within], "left")
              .join(line_ids, "line_id", "left")
              .join(pairs, ["order_id", "product_id"], "left")
              .join(order_ids, "order_id", "left")
              .join(product_ids, "product_id", "left"))
    reasons = F.array_compact(F.array(
        _flag(F.col("quantity").isNull(), "quantity_null"),
        _flag(F.col("quantity") < 1, "quantity_below_1"),
        _flag(F.col("_order_ok").isNull(), "order_missing"),
        _flag(F.col("_product_ok").isNull(), "product_missing"),
        _flag(F.col("_id_taken").isNotNull(), "line_id_exists"),
        _flag(F.col("_id_rows") > 1, "line_id_repeated"),
        _flag(F.col("_pair_taken").isNotNull(), "pair_exists"),
        _flag(F.col("_pair_rows") > 1, "pair_repeated")))
    return judged.withColumn("reasons", reasons).select(*INBOX_COLUMNS, "reasons")


def numbered_inbox(rows: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`judge_inbox` with ``id``: the supplied line id, or a new one."""
    start = max(GENERATED_IDS, _max_id((items, "id"), (rows, "line_id")))
    judged = judge_inbox(rows, items, orders, products).withColumn("id", F.col("line_id")).checkpoint(eager=True)
    return with_new_ids(judged, "id", start, INBOX_COLUMNS)


def append_inbox_lines(inbox: DataFrame, items: DataFrame, orders: DataFrame, products: DataFrame,
                       out_root: str) -> DataFrame:
    """Append accepted inbox lines to the order lines table ``<out_root>/order_items``.

    The first run starts the table with ``items``; each run adds the lines it accepts, so the
    table always holds old and new lines together. Rows are judged against the whole table. A
    row that an earlier run judged is skipped, whatever batch it comes in, so a rerun or a
    resent batch appends nothing twice and the late part of a split batch is not lost.

    A run's judgements are committed first, by one rename; the table's new part and the rejected
    rows (``<out_root>/rejected``, with reasons) follow from them. The next run completes
    what a stopped run left out. Returns all appended rows."""
    spark, root = inbox.sparkSession, out_root.rstrip("/")
    judged_root = f"{root}/judged"
    commit_folder(spark, items.select(*LINE_COLUMNS, F.lit(None).cast("int").alias("batch_no")), f"{root}/order_items/load=0")
    rows, loads = inbox.select(*INBOX_COLUMNS).distinct(), entry_numbers(spark, judged_root, "load=")
    if loads:
        _publish_load(spark, root, loads[-1])
        rows = rows.subtract(spark.read.parquet(judged_root).select(*INBOX_COLUMNS))
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        lines, load = order_lines(spark, root), max(loads, default=0) + 1
        commit_folder(spark, numbered_inbox(rows, lines, orders, products), f"{judged_root}/load={load}")
        _publish_load(spark, root, load)
    return appended_lines(spark, root)


def _publish_load(spark: SparkSession, root: str, load: int) -> None:
    judged = spark.read.parquet(f"{root}/judged/load={load}")
    commit_folder(spark, judged.where(F.size("reasons") > 0).drop("id"), f"{root}/rejected/load={load}")
    commit_folder(spark, judged.where(F.size("reasons") == 0).select(*LINE_COLUMNS, "batch_no"), f"{root}/order_items/load={load}")


def order_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """The order lines table: original lines (``load`` 0) and appended ones."""
    return (spark.read.schema("id bigint, order_id bigint, product_id bigint, quantity int, batch_no int, load int")
            .parquet(f"{out_root.rstrip('/')}/order_items"))


def appended_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return order_lines(spark, out_root).where("load > 0").select(*LINE_COLUMNS, "batch_no")


# ----------------------------------------------------------------- merges --

def merge_duplicate_customers(t: Tables, out_root: str) -> DataFrame:
    """Merge customers whose emails are equal but for case and outer white space into the lowest
    id, publish new snapshots of customers and orders, and list the merged accounts."""
    keyed = t.customers.select("id", normalized_email().alias("email")).where("email != ''")
    kept = keyed.groupBy("email").agg(F.min("id").alias("kept_id"))
    merged = (keyed.join(kept, "email").where("id != kept_id").select(F.col("id").alias("customer_id"), "kept_id")
              .checkpoint(eager=True))
    left = t.customers.join(merged, F.col("id") == F.col("customer_id"), "left_anti")
    moved = t.orders.join(merged, "customer_id", "left").select("id", F.coalesce("kept_id", "customer_id").alias("customer_id"), "created_at")
    write_snapshots({"customers": left, "orders": moved}, out_root, {"orders": "id"})
    counts = unique_orders(t.orders).groupBy("customer_id").agg(F.count("*").alias("n_orders"))
    return merged.join(counts, "customer_id", "left").select("customer_id", "kept_id", F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"))


# --------------------------------------------------------------- defaults --

def load_stamp(load_time: dt.datetime | None = None) -> Column:
    """``load_time`` as a column; by default the time at which the job starts, in UTC."""
    at = load_time or dt.datetime.now(dt.UTC)
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def apply_created_at_default(orders: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Incoming orders with ``created_at`` filled by ``as_of``, by default the time at which the
    job starts, when the column is omitted. A present column is kept as given, NULLs included."""
    if "created_at" in orders.columns:
        return orders.select("id", "customer_id", F.col("created_at").cast("timestamp_ntz"))
    return orders.select("id", "customer_id", load_stamp(as_of).alias("created_at"))


# -------------------------------------------------------------- deletions --

def _requested(requests: DataFrame, target: str, id_col: str) -> DataFrame:
    return (requests.where((F.col("target") == target) & F.col(id_col).isNotNull())
            .select("request_id", "requested_at", F.col(id_col).alias("target_id")))


def delete_orders_cascade(requests: DataFrame, t: Tables, out_root: str,
                          max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Remove requested orders that exist and all their lines, publish new
    snapshots of orders and lines, and list the removed rows."""
    wanted = _requested(requests, "order", "order_id").select(F.col("target_id").alias("id")).distinct()
    removed_orders = unique_orders(t.orders).select("id").join(wanted, "id", "left_semi")
    gone = bounded_broadcast(removed_orders.select(F.col("id").alias("order_id")), max_broadcast_rows)
    removed_lines = unique_lines(t.items).select("id", "order_id").join(gone, "order_id", "left_semi")
    write_snapshots({"orders": t.orders.join(removed_orders, "id", "left_anti"),
                     "order_items": t.items.join(gone, "order_id", "left_anti")}, out_root, CLUSTER_KEYS)
    return (removed_orders.select(F.lit("purchase_orders").alias("table_name"), "id")
            .unionByName(removed_lines.select(F.lit("order_items").alias("table_name"), "id")))


def delete_restrict_check(requests: DataFrame, t: Tables) -> DataFrame:
    """For each customer or product deletion request: does the id exist, how
    many rows still refer to it, and may it be deleted?"""
    def judge(target: str, id_col: str, parents: DataFrame, children: DataFrame, ref: str) -> DataFrame:
        asked = _requested(requests, target, id_col)
        ids = asked.select("target_id").distinct()
        found = parents.select(F.col("id").alias("target_id")).distinct().join(ids, "target_id", "left_semi")
        blocking = (children.select(F.col(ref).alias("target_id"), "id").join(ids, "target_id", "left_semi")
                    .distinct().groupBy("target_id").agg(F.count(F.lit(1)).alias("blocking_rows")))
        return (asked.join(found.withColumn("found", F.lit(True)), "target_id", "left")
                .join(blocking, "target_id", "left")
                .select("request_id", F.lit(target).alias("target"), "target_id",
                        F.coalesce("found", F.lit(False)).alias("found"),
                        F.coalesce("blocking_rows", F.lit(0)).cast("bigint").alias("blocking_rows")))
    out = judge("customer", "customer_id", t.customers, t.orders, "customer_id").unionByName(
        judge("product", "product_id", t.products, t.items, "product_id"))
    return out.withColumn("allowed", F.col("found") & (F.col("blocking_rows") == 0))


def deletion_outcomes(requests: DataFrame, t: Tables) -> DataFrame:
    """Outcomes of applying all deletion requests one at a time in
    ``(requested_at, request_id)`` order, computed set-wise.

    Orders are never refused, so an existing order is deleted by its first
    request (time ``d``). A product's remaining lines at time ``s`` are those
    whose order is not deleted before ``s``; so its requests are refused
    until the last of its orders is deleted (forever if one never is), the
    first request after that deletes it and later ones find nothing. The same
    holds for a customer and its orders.
    """
    at = F.struct("requested_at", "request_id")
    reqs = requests.select("request_id", "requested_at", "target", "order_id", "customer_id", "product_id",
                           at.alias("at"))
    orders = unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id")
    order_reqs = reqs.where(F.col("target") == "order").select("request_id", "order_id", "at")
    first = (order_reqs.join(orders.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.min("at").alias("deleted_at")))
    order_out = (order_reqs.join(first, "order_id", "left")
                 .select("request_id", F.when(F.col("at") == F.col("deleted_at"), "deleted")
                         .otherwise("not_found").alias("outcome")))

    def parent_outcomes(target: str, id_col: str, parents: DataFrame, children: DataFrame) -> DataFrame:
        asked = reqs.where(F.col("target") == target).select("request_id", F.col(id_col).alias("pid"), "at")
        ids = asked.select("pid").distinct()
        exists = parents.select(F.col("id").alias("pid")).distinct().join(ids, "pid", "left_semi")
        # Per parent: latest deletion time among its children's orders, and
        # whether some child is never deleted.
        refs = (children.join(ids, "pid", "left_semi").join(first, "order_id", "left")
                .groupBy("pid").agg(F.max(F.col("deleted_at").isNull().cast("int")).alias("_never"),
                                    F.max("deleted_at").alias("_last")))
        cand = (asked.join(exists.withColumn("_exists", F.lit(True)), "pid", "left")
                .join(refs, "pid", "left"))
        free = F.col("_never").isNull() | ((F.col("_never") == 0) & (F.col("at") > F.col("_last")))
        first_free = (cand.where(F.col("_exists").isNotNull() & free)
                      .groupBy("pid").agg(F.min("at").alias("_deleted_at")))
        outcome = (F.when(F.col("_exists").isNull(), "not_found")
                   .when(~free, "refused")
                   .when(F.col("at") == F.col("_deleted_at"), "deleted")
                   .otherwise("not_found"))
        return cand.join(first_free, "pid", "left").select("request_id", outcome.alias("outcome"))

    lines = unique_lines(t.items).select("order_id", F.col("product_id").alias("pid"))
    customer_out = parent_outcomes("customer", "customer_id", t.customers,
                                   orders.select("order_id", F.col("customer_id").alias("pid")))
    product_out = parent_outcomes("product", "product_id", t.products, lines)
    return reduce(lambda a, b: a.unionByName(b), [order_out, customer_out, product_out])


def without_deleted(t: Tables, requests: DataFrame, outcomes: DataFrame) -> Tables:
    """The tables after the deletions that ``outcomes`` grants, with all lines of deleted orders gone."""
    granted = requests.join(outcomes.where(F.col("outcome") == "deleted"), "request_id", "left_semi")

    def gone(target: str, id_col: str) -> DataFrame:
        return granted.where(F.col("target") == target).select(F.col(id_col).alias("id"))

    orders = gone("order", "order_id")
    return Tables(customers=t.customers.join(gone("customer", "customer_id"), "id", "left_anti"),
                  products=t.products.join(gone("product", "product_id"), "id", "left_anti"),
                  orders=t.orders.join(orders, "id", "left_anti"),
                  items=t.items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti"))


def apply_deletion_requests(requests: DataFrame, t: Tables, out_root: str) -> DataFrame:
    """Apply every deletion request, publish new snapshots of the four tables
    and return each request's outcome."""
    outcomes = deletion_outcomes(requests, t).checkpoint(eager=True)
    left = without_deleted(t, requests, outcomes)
    write_snapshots({"customers": left.customers, "products": left.products, "orders": left.orders,
                     "order_items": left.items}, out_root, CLUSTER_KEYS)
    return outcomes
