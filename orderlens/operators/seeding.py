"""One job that declares the four tables and fills them with synthetic data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import generate as gen
from orderlens.plans.storage import write_snapshot
from orderlens.sources.catalog import declare_table, table_sizes

# A task makes the lines of so many orders, about 50 each, and sorts them in memory.
ORDERS_PER_TASK = 25_000


def seed_dataset(spark: SparkSession, out_root: str, n_customers: int = gen.SEED_CUSTOMERS,
                 n_products: int = gen.SEED_PRODUCTS, n_orders: int = gen.SEED_ORDERS,
                 as_of: dt.datetime = gen.DEFAULT_AS_OF, seed: int = gen.DEFAULT_SEED,
                 database: str = "orderlens_seed") -> DataFrame:
    """Generate customers, products, orders and lines, write them parents
    first as published snapshots under ``out_root`` (orders clustered by id,
    lines by order id), declare them as catalog tables and return one row
    per table with its row count. Same parameters, same data, at any
    partitioning."""
    tasks = 1 + n_orders // ORDERS_PER_TASK
    plan = [
        ("customers", gen.gen_customers(spark, n_customers), None),
        ("products", gen.gen_products(spark, n_products), None),
        ("orders", gen.gen_orders(spark, n_orders, n_customers, as_of, tasks), "id"),
        ("order_items", gen.gen_order_items(spark, n_orders, n_products, seed, tasks), "order_id"),
    ]
    qualified = {}
    for name, df, key in plan:
        folder = write_snapshot(df, out_root, name, key)
        qualified[name] = declare_table(spark, database, name, folder)
    return table_sizes(spark, qualified)
