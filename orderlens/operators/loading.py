"""Validating load: classify every raw row, write clean tables and a quarantine.

Each distinct row (identical redeliveries count once) gets the list of
reasons it would be rejected for. Rules cascade from parents to children: an
order whose customer is rejected is rejected too, and so is a line whose order
or product is rejected. Uniqueness rules keep the lowest id among rows that
pass every other rule and reject the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_is_valid
from orderlens.plans.storage import read_snapshot, write_snapshot, write_snapshots
from orderlens.sources.tables import SCHEMAS, Tables, unique_lines, unique_orders

QUARANTINE_COLUMNS = ["table_name", "id", "reason"]


def _reasons(*pairs: tuple[Column, str]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in pairs]))


def _flag_repeats(df: DataFrame, reason: str) -> DataFrame:
    """Add ``reason`` to rows above ``_keeper``, the lowest id with the same
    key that passes every other rule."""
    repeated = F.when(F.col("id") > F.col("_keeper"), F.array_append("reasons", F.lit(reason)))
    return df.withColumn("reasons", repeated.otherwise(F.col("reasons"))).drop("_keeper")


def classify_customers(customers: DataFrame) -> DataFrame:
    base = customers.dropDuplicates(["id"]).withColumn("reasons", _reasons(
        (F.col("email").isNull(), "email_null"),
        (F.col("details").isNull(), "details_null"),
        (F.col("details").isNotNull() & ~details_is_valid("details"), "details_invalid")))
    keepers = base.where(F.size("reasons") == 0).groupBy("email").agg(F.min("id").alias("_keeper"))
    return _flag_repeats(base.join(keepers, "email", "left"), "email_repeated")


def classify_products(products: DataFrame) -> DataFrame:
    return products.dropDuplicates(["id"]).withColumn("reasons", _reasons(
        (F.col("price").isNull(), "price_null"),
        (F.col("price") < 0, "price_negative")))


def _kept_ids(classified: DataFrame, as_name: str) -> DataFrame:
    return (classified.where(F.size("reasons") == 0)
            .select(F.col("id").alias(as_name), F.lit(True).alias(f"_{as_name}_kept")))


def classify_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    kept = _kept_ids(customers, "customer_id")
    return (unique_orders(orders).join(kept, "customer_id", "left")
            .withColumn("reasons", _reasons((F.col("_customer_id_kept").isNull(), "customer_missing")))
            .drop("_customer_id_kept"))


def classify_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their reasons; ``orders`` and ``products`` are the
    classified parents. After the product join the lines are shuffled once, by
    order; every later step finds them in place."""
    lines = (unique_lines(items.join(_kept_ids(products, "product_id"), "product_id", "left"))
             .join(_kept_ids(orders, "order_id"), "order_id", "left"))
    base = lines.withColumn("reasons", _reasons(
        (F.col("quantity").isNull(), "quantity_null"),
        (F.col("quantity") < 1, "quantity_below_1"),
        (F.col("product_id").isNull(), "product_null"),
        (F.col("product_id").isNotNull() & F.col("_product_id_kept").isNull(), "product_missing"),
        (F.col("_order_id_kept").isNull(), "order_missing"))).drop("_product_id_kept", "_order_id_kept")
    passing = F.when(F.size("reasons") == 0, F.col("id"))
    return _flag_repeats(base.withColumn("_keeper", F.min(passing).over(Window.partitionBy("order_id", "product_id"))),
                         "pair_repeated")


def classify(t: Tables) -> dict[str, DataFrame]:
    customers = classify_customers(t.customers)
    products = classify_products(t.products)
    orders = classify_orders(t.orders, customers)
    lines = classify_lines(t.items, orders, products)
    return {"customers": customers, "products": products, "purchase_orders": orders, "order_items": lines}


def quarantine_rows(classified: dict[str, DataFrame], with_row: bool = False) -> DataFrame:
    """One row per (table, id, reason); with ``with_row`` the rejected row
    itself is kept as JSON text in ``row_json``."""
    def rows(name: str, df: DataFrame) -> DataFrame:
        cols = [F.lit(name).alias("table_name"), "id", F.explode("reasons").alias("reason")]
        if with_row:
            cols.append(F.to_json(F.struct(*[c for c in df.columns if c != "reasons"])).alias("row_json"))
        return df.select(*cols)
    return reduce(lambda a, b: a.unionByName(b), [rows(n, df) for n, df in classified.items()])


def quarantine_bad_rows(t: Tables) -> DataFrame:
    """Every raw row the load would reject, one row per (table, id, reason)."""
    return quarantine_rows(classify(t))


def write_quarantine(t: Tables, out_root: str) -> DataFrame:
    """Publish the rows that the load would reject, with their reasons, as
    table ``quarantine`` under ``out_root``; returns ``(table_name, id, reason)``."""
    write_snapshot(quarantine_rows(classify(t), with_row=True), out_root, "quarantine")
    return read_snapshot(t.items.sparkSession, out_root, "quarantine").select(*QUARANTINE_COLUMNS)


# Clean table name, raw table name, clustering key of the written layout.
LOAD_TARGETS = [
    ("customers", "customers", None),
    ("products", "products", None),
    ("orders", "purchase_orders", "id"),
    ("order_items", "order_items", "order_id"),
]


def load_order_tables(t: Tables, out_root: str) -> DataFrame:
    """Validate the raw tables together and publish clean typed tables plus a
    quarantine as snapshots under ``out_root``.

    The classification is checkpointed to the shared checkpoint folder so the
    clean tables and the quarantine are written from one computation. All
    outputs are published together once they are fully written, so a stop
    leaves the old tables and a rerun replaces, never doubles, them. Returns
    per table the rows read, kept and rejected, computed from the written outputs.
    """
    spark = t.customers.sparkSession
    classified = {name: df.checkpoint(eager=True) for name, df in classify(t).items()}
    raw_by_name = {"customers": t.customers, "products": t.products,
                   "purchase_orders": t.orders, "order_items": t.items}
    outputs = {"quarantine": quarantine_rows(classified, with_row=True)}
    for clean_name, raw_name, _ in LOAD_TARGETS:
        columns = [c.split()[0] for c in SCHEMAS[raw_name].split(", ")]
        outputs[clean_name] = classified[raw_name].where(F.size("reasons") == 0).select(*columns)
    write_snapshots(outputs, out_root, {name: key for name, _, key in LOAD_TARGETS if key})
    quarantine = read_snapshot(spark, out_root, "quarantine")
    read_n = reduce(lambda a, b: a.unionByName(b), [
        raw_by_name[raw].agg(F.lit(raw).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
        for _, raw, _ in LOAD_TARGETS])
    kept_n = reduce(lambda a, b: a.unionByName(b), [
        read_snapshot(spark, out_root, clean).agg(F.lit(raw).alias("table_name"), F.count(F.lit(1)).alias("rows_kept"))
        for clean, raw, _ in LOAD_TARGETS])
    rejected_n = quarantine.groupBy("table_name").agg(F.countDistinct("id").alias("rows_rejected"))
    return (read_n.join(kept_n, "table_name", "left").join(rejected_n, "table_name", "left")
            .select("table_name", "rows_read",
                    F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")))
