"""Priced order lines: the shared core of every revenue report.

A *priced line* is a distinct line id whose order, the order's customer and
the line's product all exist (inner joins). Its amount is ``quantity * price``
in exact decimals: ``int * decimal(10,2)`` is ``decimal(21,2)``, a sum of those
``decimal(31,2)``.

Plan shape (the same for every report built here):

* products are joined on ``product_id``. The product table grows with the
  data, so no broadcast is forced: Spark broadcasts it only while its
  (estimated or, with AQE, measured) size is under the broadcast threshold and
  otherwise sort-merge joins, splitting the hot product's partition with
  AQE's skew-join handling;
* the priced lines are then shuffled on ``order_id`` and de-duplicated there;
* the join with orders and any per-order aggregate reuse that partitioning:
  with the product side broadcast the largest table is shuffled once,
  otherwise twice;
* reports that group above the order level first reduce lines to one row per
  order (``order_amounts``) and only then join customers, which moves one row
  per order, not one per line, across the customer shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_object
from orderlens.sources.tables import Tables, unique_lines, unique_orders

LINE_TOTAL_TYPE = "decimal(21,2)"
ORDER_TOTAL_TYPE = "decimal(31,2)"


def line_amount(quantity: str = "quantity", price: str = "price") -> F.Column:
    """Exact ``quantity * price``; NULL when either is NULL."""
    return (F.col(quantity) * F.col(price)).cast(LINE_TOTAL_TYPE)


def customer_places(customers: DataFrame, *carry: str) -> DataFrame:
    """``customer_id, customer_city, customer_country`` from the details JSON,
    parsed once per customer before any fan-out, and the columns named in ``carry``."""
    obj = details_object("details")
    return customers.select(
        F.col("id").alias("customer_id"),
        obj.getField("city").alias("customer_city"),
        obj.getField("country").alias("customer_country"),
        *carry,
    )


def priced_items(t: Tables, *carry: str) -> DataFrame:
    """Distinct lines whose product exists, with the product's price:
    ``line_id, order_id, product_id, quantity, price, amount``, and the
    product columns named in ``carry``."""
    prices = t.products.select(F.col("id").alias("product_id"), "price", *carry)
    return (unique_lines(t.items.join(prices, "product_id", "inner"))
            .select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "price", *carry,
                    line_amount().alias("amount")))


def valid_orders(t: Tables) -> DataFrame:
    """Distinct orders whose customer exists: ``order_id, customer_id, created_at``."""
    orders = unique_orders(t.orders).select(
        F.col("id").alias("order_id"), "customer_id", "created_at")
    customer_ids = t.customers.select(F.col("id").alias("customer_id"))
    return orders.join(customer_ids, "customer_id", "left_semi")


def order_amounts(t: Tables) -> DataFrame:
    """One row per order holding at least one line whose product exists:
    ``order_id, n_lines, amount`` (amount NULL when every line amount is)."""
    return (priced_items(t).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("amount").cast(ORDER_TOTAL_TYPE).alias("amount")))


def sold_orders(t: Tables) -> DataFrame:
    """Orders with at least one priced line, with their customer's place:
    ``order_id, customer_id, created_at, customer_city, customer_country,
    n_lines, amount``. Every order id appears once."""
    orders = unique_orders(t.orders).select(
        F.col("id").alias("order_id"), "customer_id", "created_at")
    return (order_amounts(t)
            .join(orders, "order_id", "inner")
            .join(customer_places(t.customers), "customer_id", "inner"))


def sales_lines(t: Tables) -> DataFrame:
    """Every priced line with its order, customer and product (one row per line id)."""
    products = t.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"), F.col("price").alias("unit_price"))
    lines = unique_lines(t.items.join(products, "product_id", "inner")).withColumnRenamed("id", "line_id")
    # Customers meet orders before orders meet lines: the customer shuffle moves orders, not lines.
    orders = (unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id", "created_at")
              .join(customer_places(t.customers), "customer_id", "inner"))
    return (lines.join(orders, "order_id", "inner")
            .select("line_id", "order_id", "customer_id", "product_id", "created_at",
                    "customer_city", "customer_country", "product_name", "product_category",
                    "quantity", "unit_price",
                    line_amount("quantity", "unit_price").alias("line_total")))


def order_totals(t: Tables) -> DataFrame:
    """One row per distinct order id: its line count and exact total over
    lines whose product exists (0 lines and NULL total when there are none).
    The customer need not exist."""
    orders = unique_orders(t.orders).select(
        F.col("id").alias("order_id"), "customer_id", "created_at")
    return (orders.join(order_amounts(t), "order_id", "left")
            .select("order_id", "customer_id", "created_at",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.col("amount").alias("order_total")))
