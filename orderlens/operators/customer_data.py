"""Customers' data on request: erase what is personal, or copy a share of it for tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_object
from orderlens.operators.maintenance import CLUSTER_KEYS
from orderlens.plans.storage import publish, write_part, write_snapshot
from orderlens.sources.tables import Tables, unique_lines, unique_orders


def place_only(details: Column) -> Column:
    """The details as JSON with only ``city`` and ``country``, each as it was; ``{}`` if they are
    not one valid object."""
    old = details_object(details)
    typed = F.to_json(F.from_json(details, "city variant, country variant"))
    same = details_object(typed)
    # Text stands in for numbers that would be written another way, as the reports group by them.
    kept = F.when(same["city"].eqNullSafe(old["city"]) & same["country"].eqNullSafe(old["country"]), typed).otherwise(
        F.to_json(F.struct(old["city"].alias("city"), old["country"].alias("country"))))
    return F.when(old.isNotNull(), kept).otherwise("{}")


def erase_customer_data(requests: DataFrame, t: Tables, out_root: str) -> DataFrame:
    """Remove the personal data of customers who asked to be deleted and still have orders.

    Their names become the same for all, their emails are made from their ids, and of the details
    only city and country stay, so reports do not change. The whole customers table is published
    below ``out_root``. Returns the new values with each customer's number of orders. On its own
    result the job changes nothing."""
    asked = (requests.where("target = 'customer' AND customer_id IS NOT NULL")
             .select(F.col("customer_id").alias("id")).distinct())
    counts = (unique_orders(t.orders.join(asked.withColumnRenamed("id", "customer_id"), "customer_id", "left_semi"))
              .groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("n_orders")).checkpoint(eager=True))
    others = t.customers.join(counts, "id", "left_anti")
    # Longer than any such address of another customer, so none is equal.
    longest = others.where(F.lower("email").contains("erased-")).agg(F.max(F.length("email"))).first()[0] or 0
    email = F.concat(F.lit("erased-" + "0" * longest), F.col("id").cast("string"), F.lit("@customers.invalid"))
    erased = (t.customers.join(counts, "id").select(
        "id", F.lit("Erased").alias("first_name"), F.lit("Customer").alias("last_name"), email.alias("email"),
        place_only(F.col("details")).alias("details"), "n_orders").checkpoint(eager=True))
    write_snapshot(others.unionByName(erased.drop("n_orders")), out_root, "customers")
    return erased.select(F.col("id").alias("customer_id"), "n_orders", "first_name", "last_name", "email", "details")


def small_database_copy(t: Tables, out_root: str, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Copy a random ``fraction`` of the customers with their orders, those orders' lines and the
    products on them to tables below ``out_root``. Returns the table name and id of every copied row.

    A hash of ``seed`` and the customer's id decides, so the same seed keeps the same rows. Each
    table is cut down by the one written before."""
    spark, parts = t.customers.sparkSession, {}

    def kept(name: str, rows: DataFrame) -> DataFrame:
        parts[name] = [write_part(rows, out_root, name, CLUSTER_KEYS.get(name))]
        return spark.read.schema(rows.schema).parquet(*parts[name])

    chance = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40)) / (1 << 40)
    customers = kept("customers", t.customers.where(chance < fraction))
    orders = kept("orders", unique_orders(t.orders.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
                                          .select(*t.orders.columns)))
    lines = t.items.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").join(
        t.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    lines = kept("order_items", unique_lines(lines.select(*t.items.columns)))
    products = kept("products", t.products.join(lines.select(F.col("product_id").alias("id")).distinct(), "id", "left_semi"))
    publish(spark, out_root, parts)
    copied = [("customers", customers), ("purchase_orders", orders), ("order_items", lines), ("products", products)]
    rows = [table.select(F.lit(name).alias("table_name"), "id") for name, table in copied]
    return rows[0].union(rows[1]).union(rows[2]).union(rows[3])
