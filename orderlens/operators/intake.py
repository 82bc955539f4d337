"""Taking in new customers, products and whole orders, and a day's changes as one.

The jobs work on a store (see :mod:`orderlens.sources.stored`). What a job adds, and the record
of what it has handled, become visible at the same moment, so a rerun after a stop, or a queue
that is sent again, adds nothing twice. Adding writes only the new rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_is_valid
from orderlens.operators.maintenance import (CLUSTER_KEYS, GENERATED_IDS, INBOX_COLUMNS, LINE_COLUMNS, MAX_BROADCAST_KEYS,
                                             deletion_outcomes, load_stamp, numbered_inbox, with_new_ids, without_deleted)
from orderlens.operators.reports import CITY_TOTAL_TYPE, city_totals
from orderlens.plans.joins import bounded_broadcast
from orderlens.plans.storage import (append_parts, commit_folder, is_folder, publish, published_parts, published_version, read_snapshot,
                                     write_part)
from orderlens.sources.stored import stored_or_empty, stored_tables
from orderlens.sources.tables import SCHEMAS, Tables

ORDER_ROW = ["order_no", "received_at", "customer_id", "product_id", "quantity"]
HANDLED_ORDER = ("order_no bigint, reasons array<string>, n_lines bigint, order_id bigint, customer_id bigint, "
                 "created_at timestamp_ntz")
HANDLED_ENTRY = "table_name string, entry_id bigint, reasons array<string>, id bigint, price decimal(10,2)"
HANDLED_LINE = f"{SCHEMAS['order_item_inbox']}, reasons array<string>, id bigint"
HANDLED_REQUEST = "request_id bigint, outcome string"
LARGEST_PRICE = "99999999.99"


def last_id(named: Sequence[tuple[DataFrame, str]]) -> int:
    """The largest id that any of the columns names, 0 if none does. Ids from ``GENERATED_IDS`` on
    are passed over: they are so far up that ids numbered from here never reach them."""
    columns = [df.select(F.col(column).alias("id")).where(F.col("id") < GENERATED_IDS).agg(F.max("id").alias("id")) for df, column in named]
    return max(0, reduce(DataFrame.unionByName, columns).agg(F.max("id")).first()[0] or 0)


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks, in alphabetical order."""
    return F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in sorted(rules)]))


def _known(rows: DataFrame, column: str, parents: DataFrame, flag: str) -> DataFrame:
    """The values of ``column`` that ``parents`` has as ids, with a true ``flag``."""
    asked = bounded_broadcast(rows.select(column).where(F.col(column).isNotNull()).distinct(), MAX_BROADCAST_KEYS)
    return (parents.select(F.col("id").alias(column)).join(asked, column, "left_semi").distinct()
            .withColumn(flag, F.lit(True)))


def _not_in(rows: DataFrame, handled: DataFrame, key: str) -> DataFrame:
    return rows.join(handled.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_anti")


# ------------------------------------------------- customers and products --

def judge_customers(entries: DataFrame, customers: DataFrame) -> DataFrame:
    """New customers with ``reasons``, the rules that each breaks. An email counts as taken if a
    stored customer has it, or an earlier entry that is complete and valid."""
    complete = {"name_null": F.col("first_name").isNull() | F.col("last_name").isNull(), "email_null": F.col("email").isNull(),
                "details_null": F.col("details").isNull(), "details_invalid": ~details_is_valid("details")}
    entries = entries.withColumn("_broken", broken_rules(complete))
    emails = bounded_broadcast(entries.select("email").where("email IS NOT NULL").distinct(), MAX_BROADCAST_KEYS)
    stored = customers.select("email").join(emails, "email", "left_semi").distinct().withColumn("_stored", F.lit(True))
    earliest = entries.where((F.size("_broken") == 0)).groupBy("email").agg(F.min("entry_id").alias("_first"))
    taken = F.when(F.col("_stored").isNotNull() | (F.col("_first") < F.col("entry_id")), F.array(F.lit("email_taken"))).otherwise(F.array())
    return (entries.join(stored, "email", "left").join(earliest, "email", "left")
            .withColumn("reasons", F.array_sort(F.concat("_broken", taken)))
            .select("entry_id", "first_name", "last_name", "email", "details", "reasons"))


def judge_products(entries: DataFrame) -> DataFrame:
    """New products with their price rounded to cents, halves away from zero, and ``reasons``."""
    price = F.round("price", 2)
    rules = {"name_null": F.col("name").isNull(), "category_null": F.col("category").isNull(), "price_null": F.col("price").isNull(),
             "price_negative": price < 0, "price_too_large": F.abs(price) > F.lit(LARGEST_PRICE).cast("decimal(10,2)")}
    return entries.select("entry_id", "name", "category", price.try_cast("decimal(10,2)").alias("price"),
                          broken_rules(rules).alias("reasons"))


def append_customers_and_products(customer_inbox: DataFrame, product_inbox: DataFrame, root: str) -> DataFrame:
    """Add the new customers and products that break no rule to the store under ``root``.

    Copies of an entry count once. A new id is none that the table has or that orders or lines
    refer to. Rejected entries go to ``rejected_customers`` and ``rejected_products`` with all
    rules that they break. Returns the outcome of every entry handled so far."""
    spark = customer_inbox.sparkSession
    t, handled = stored_tables(spark, root), stored_or_empty(spark, root, "handled_entries", HANDLED_ENTRY)

    def fresh(inbox: DataFrame, table: str) -> DataFrame:
        return _not_in(inbox.dropDuplicates(["entry_id"]), handled.where(F.col("table_name") == table), "entry_id")

    def numbered(judged: DataFrame, named: Sequence[tuple[DataFrame, str]]) -> DataFrame:
        judged = judged.withColumn("id", F.lit(None).cast("bigint")).checkpoint(eager=True)
        accepted = with_new_ids(judged.where(F.size("reasons") == 0), "id", last_id(named), ["entry_id"])
        return accepted.unionByName(judged.where(F.size("reasons") > 0)).checkpoint(eager=True)

    people = numbered(judge_customers(fresh(customer_inbox, "customers"), t.customers),
                      [(t.customers, "id"), (t.orders, "customer_id")])
    goods = numbered(judge_products(fresh(product_inbox, "products")), [(t.products, "id"), (t.items, "product_id")])
    if not (people.isEmpty() and goods.isEmpty()):
        price = F.when(F.col("id").isNotNull(), F.col("price")).alias("price")
        outcome = (people.select(F.lit("customers").alias("table_name"), "entry_id", "reasons", "id", F.lit(None).cast("decimal(10,2)").alias("price"))
                   .unionByName(goods.select(F.lit("products").alias("table_name"), "entry_id", "reasons", "id", price)))
        append_parts({"customers": people.where("id IS NOT NULL").select("id", "first_name", "last_name", "email", "details"),
                      "products": goods.where("id IS NOT NULL").select("id", "name", "category", "price"),
                      "rejected_customers": people.where("id IS NULL").drop("id"),
                      "rejected_products": goods.where("id IS NULL").drop("id"), "handled_entries": outcome}, root)
    return stored_or_empty(spark, root, "handled_entries", HANDLED_ENTRY)


# ------------------------------------------------------------ whole orders --

def judge_orders(rows: DataFrame, t: Tables) -> DataFrame:
    """One row per ``order_no`` of distinct inbox rows: ``reasons``, ``n_lines`` and ``customer_id``.

    An order is judged as a whole: one bad line rejects it. Rows are first counted per product,
    so an order with very many rows is not gathered in one task."""
    checked = (rows.join(_known(rows, "customer_id", t.customers, "_customer"), "customer_id", "left")
               .join(_known(rows, "product_id", t.products, "_product"), "product_id", "left"))
    by_product = checked.groupBy("order_no", "product_id").agg(
        F.count("*").alias("n"), F.count("customer_id").alias("named"), F.min("customer_id").alias("low"), F.max("customer_id").alias("high"),
        F.bool_or(F.col("_customer").isNull()).alias("no_customer"), F.bool_or(F.col("_product").isNull()).alias("no_product"),
        F.bool_or(F.coalesce(F.col("quantity") < 1, F.lit(True))).alias("no_quantity"))
    by_order = by_product.groupBy("order_no").agg(
        F.sum("n").alias("n_lines"), F.sum("named").alias("named"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.bool_or("no_customer").alias("no_customer"), F.bool_or("no_product").alias("no_product"),
        F.bool_or("no_quantity").alias("no_quantity"), F.bool_or(F.col("product_id").isNotNull() & (F.col("n") > 1)).alias("repeated"))
    some_named = (F.col("named") > 0) & (F.col("named") < F.col("n_lines"))
    rules = {"customer_differs": some_named | (F.col("low") != F.col("high")), "customer_missing": F.col("no_customer"),
             "product_missing": F.col("no_product"), "product_repeated": F.col("repeated"), "quantity_invalid": F.col("no_quantity")}
    return by_order.select("order_no", broken_rules(rules).alias("reasons"), "n_lines", F.col("low").alias("customer_id"))


def numbered_orders(rows: DataFrame, t: Tables, load_time: dt.datetime | None, also_named: Sequence[tuple[DataFrame, str]] = ()) -> DataFrame:
    """:func:`judge_orders` with the new ``order_id`` and ``created_at`` of accepted orders. No new id is
    stored, referred to by a line, or in a column of ``also_named``."""
    judged = judge_orders(rows, t).withColumn("order_id", F.lit(None).cast("bigint")).checkpoint(eager=True)
    start = last_id([(t.orders, "id"), (t.items, "order_id"), *also_named])
    accepted = with_new_ids(judged.where(F.size("reasons") == 0), "order_id", start, ["order_no"])
    rejected = judged.where(F.size("reasons") > 0).withColumn("customer_id", F.lit(None).cast("bigint"))
    return (accepted.withColumn("created_at", load_stamp(load_time))
            .unionByName(rejected.withColumn("created_at", F.lit(None).cast("timestamp_ntz")))
            .select("order_no", "reasons", "n_lines", "order_id", "customer_id", "created_at"))


def lines_of(rows: DataFrame, handled: DataFrame, items: DataFrame, also_named: Sequence[tuple[DataFrame, str]] = ()) -> DataFrame:
    """The order lines of accepted orders, with new line ids."""
    accepted = handled.where("order_id IS NOT NULL").select("order_no", "order_id")
    lines = rows.join(accepted, "order_no").select(F.lit(None).cast("bigint").alias("id"), "order_id", "product_id", "quantity")
    taken = [df.agg(F.max(column).alias("id")) for df, column in [(items, "id"), *also_named]]
    start = max(GENERATED_IDS, reduce(DataFrame.unionByName, taken).agg(F.max("id")).first()[0] or 0)
    return with_new_ids(lines, "id", start, ["order_id", "product_id"])


def accepted_orders(handled: DataFrame) -> DataFrame:
    return handled.where("order_id IS NOT NULL").select(F.col("order_id").alias("id"), "customer_id", "created_at")


def append_new_orders(inbox: DataFrame, root: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Add new whole orders with their lines to the store under ``root``.

    Rows with the same ``order_no`` are one order, which is added whole or not at all; all are
    judged against the stored tables. Identical rows count once. Added orders get ``load_time``,
    by default the time at which the job starts. The rows of rejected orders go to
    ``rejected_order_rows``. An ``order_no`` that was handled before is skipped, also if more
    rows came for it since. Returns the outcome of every order handled so far."""
    spark = inbox.sparkSession
    t, handled = stored_tables(spark, root), stored_or_empty(spark, root, "handled_orders", HANDLED_ORDER)
    rows = _not_in(inbox.select(*ORDER_ROW).distinct(), handled, "order_no").checkpoint(eager=True)
    if not rows.isEmpty():
        new = numbered_orders(rows, t, load_time).checkpoint(eager=True)
        rejected = rows.join(new.where("order_id IS NULL").select("order_no", "reasons"), "order_no")
        append_parts({"orders": accepted_orders(new), "order_items": lines_of(rows, new, t.items), "rejected_order_rows": rejected,
                      "handled_orders": new}, root)
    return stored_or_empty(spark, root, "handled_orders", HANDLED_ORDER)


# ------------------------------------------------------------ daily change --

def city_changes(before: Tables, after: Tables) -> DataFrame:
    """Orders and revenue of every customer city before and after a change."""
    def side(t: Tables, name: str, other: str) -> DataFrame:
        none = [F.lit(0).cast("bigint").alias(f"orders_{other}"), F.lit(0).cast(CITY_TOTAL_TYPE).alias(f"amount_{other}")]
        return city_totals(t).select("customer_city", F.col("number_of_orders").alias(f"orders_{name}"),
                                     F.coalesce("total_amount_usd", F.lit(0)).alias(f"amount_{name}"), *none)

    figures = ["orders_before", "amount_before", "orders_after", "amount_after"]
    both = side(before, "before", "after").unionByName(side(after, "after", "before"))
    return both.groupBy("customer_city").agg(*[
        F.sum(c).cast("bigint" if c.startswith("orders") else CITY_TOTAL_TYPE).alias(c) for c in figures])


def apply_daily_updates(line_inbox: DataFrame, order_inbox: DataFrame, requests: DataFrame, root: str,
                        load_time: dt.datetime | None = None) -> DataFrame:
    """Apply all waiting order lines, new orders and deletion requests to the store under ``root`` as
    one change, and return how each city's report changes.

    The steps follow each other, each on the tables that the one before left: an added line can
    block the deletion of its product, and goes with its order. Every step's outcome is kept in
    a journal (``<root>/changes/after-<version>``), beginning with the waiting rows themselves. A run after
    a stop goes on from there; rows that came since wait for the next change. Readers see the
    old tables until all four are replaced together. When nothing is waiting, the last change's
    figures are returned."""
    spark, root = line_inbox.sparkSession, root.rstrip("/")
    journal = f"{root}/changes/after-{published_version(spark, root)}"
    t = stored_tables(spark, root)

    def step(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = f"{journal}/{name}"
        if not is_folder(spark, path):
            commit_folder(spark, make(), path)
        return spark.read.parquet(path)

    done = stored_or_empty(spark, root, "handled_lines", HANDLED_LINE)
    lines_in = step("waiting-lines", lambda: line_inbox.select(*INBOX_COLUMNS).distinct().subtract(done.select(*INBOX_COLUMNS)))
    orders_in = step("waiting-orders", lambda: _not_in(
        order_inbox.select(*ORDER_ROW).distinct(), stored_or_empty(spark, root, "handled_orders", HANDLED_ORDER), "order_no"))
    requests_in = step("waiting-requests", lambda: _not_in(
        requests.dropDuplicates(["request_id"]), stored_or_empty(spark, root, "handled_requests", HANDLED_REQUEST), "request_id"))
    nothing_new = lines_in.isEmpty() and orders_in.isEmpty() and requests_in.isEmpty()
    if nothing_new and "city_changes" in published_parts(spark, root):
        return read_snapshot(spark, root, "city_changes")

    new_lines = step("lines", lambda: numbered_inbox(lines_in, t.items, t.orders, t.products))
    with_lines = replace(t, items=t.items.select(*LINE_COLUMNS).unionByName(new_lines.where(F.size("reasons") == 0).select(*LINE_COLUMNS)))
    named = [(lines_in, "order_id"), (requests_in, "order_id")]
    new_orders = step("orders", lambda: numbered_orders(orders_in, with_lines, load_time, named))
    order_lines = step("order-lines", lambda: lines_of(orders_in, new_orders, with_lines.items, [(lines_in, "line_id")]))
    with_orders = replace(with_lines, orders=t.orders.unionByName(accepted_orders(new_orders)),
                          items=with_lines.items.unionByName(order_lines))
    outcomes = step("deletions", lambda: deletion_outcomes(requests_in, with_orders))
    left = without_deleted(with_orders, requests_in, outcomes)

    tables = {"customers": left.customers, "products": left.products, "orders": left.orders, "order_items": left.items}
    parts = {name: [write_part(df, root, name, CLUSTER_KEYS.get(name))] for name, df in tables.items()}
    after = Tables(*[spark.read.schema(df.schema).parquet(*parts[name]) for name, df in tables.items()])
    parts["city_changes"] = [write_part(city_changes(t, after), root, "city_changes")]
    old = published_parts(spark, root)
    for name, df in (("handled_lines", new_lines), ("handled_orders", new_orders), ("handled_requests", outcomes)):
        parts[name] = [*old.get(name, []), write_part(df, root, name)]
    publish(spark, root, parts)
    return read_snapshot(spark, root, "city_changes")
