"""Declared schemas and readers for the raw tables.

Every table is read with an explicit schema, so a file with a drifted schema
fails loudly instead of being silently re-typed, and the Parquet reader can
prune columns and push filters from the start.

Raw order and line tables may carry identical redelivered rows (rows equal in
``id`` are copies). ``unique_orders`` and ``unique_lines`` remove them in a
way that leaves the data hash-partitioned on the key the next join uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.storage import stored_bytes
from orderlens.session import fit_partitions

SCHEMAS = {
    "customers": "id bigint, first_name string, last_name string, email string, details string",
    "products": "id bigint, name string, category string, price decimal(10,2)",
    "purchase_orders": "id bigint, customer_id bigint, created_at timestamp_ntz",
    "order_items": "id bigint, order_id bigint, product_id bigint, quantity int",
    "api_requests": ("request_id bigint, requested_at timestamp_ntz, endpoint string, order_id bigint, "
                     "search_term string, city_filter string, sort_direction string"),
    "order_item_inbox": ("batch_no int, line_id bigint, order_id bigint, product_id bigint, quantity int, "
                         "received_at timestamp_ntz"),
    "deletion_requests": ("request_id bigint, requested_at timestamp_ntz, target string, order_id bigint, "
                          "customer_id bigint, product_id bigint"),
    "order_arrivals": "id bigint, customer_id bigint, created_at timestamp_ntz, arrived_at timestamp_ntz",
    "customer_inbox": ("entry_id bigint, received_at timestamp_ntz, first_name string, last_name string, "
                       "email string, details string"),
    "product_inbox": ("entry_id bigint, received_at timestamp_ntz, name string, category string, "
                      "price decimal(14,4)"),
    "order_inbox": ("order_no bigint, received_at timestamp_ntz, customer_id bigint, product_id bigint, "
                    "quantity int"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Tables:
    """The four core tables as raw DataFrames (redelivered copies included)."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame


def fit_to_tables(spark: SparkSession, base_dir: str) -> None:
    """Cut the session's shuffles to the size of the four core tables."""
    fit_partitions(spark, sum(stored_bytes(spark, table_path(base_dir, name))
                              for name in ("customers", "products", "purchase_orders", "order_items")))


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    tables = Tables(
        customers=read_table(spark, base_dir, "customers"),
        products=read_table(spark, base_dir, "products"),
        orders=read_table(spark, base_dir, "purchase_orders"),
        items=read_table(spark, base_dir, "order_items"),
    )
    fit_to_tables(spark, base_dir)
    return tables


def unique_orders(orders: DataFrame) -> DataFrame:
    """One row per order id. Rows sharing an id are identical copies, so any
    copy may stand for the id. The result is hash-partitioned on ``id``."""
    return orders.dropDuplicates(["id"])


def unique_lines(items: DataFrame) -> DataFrame:
    """One row per line id, hash-partitioned on ``order_id``.

    Copies of a line share its order id, so de-duplicating on
    ``(order_id, id)`` after one shuffle on ``order_id`` both removes them and
    leaves the lines placed for the join with their orders: the join and any
    per-order aggregate that follows add no further exchange of the largest
    table.
    """
    return items.repartition("order_id").dropDuplicates(["order_id", "id"])
