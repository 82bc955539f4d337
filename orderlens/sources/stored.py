"""The four core tables as a published store that jobs add to and replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.storage import publish, published_parts, published_version, read_snapshot
from orderlens.sources.tables import SCHEMAS, Tables, fit_to_tables, table_path

# Published name of each core table, and the raw table it starts from.
STORED = {"customers": "customers", "products": "products", "orders": "purchase_orders", "order_items": "order_items"}


def adopt_tables(spark: SparkSession, base_dir: str, root: str) -> str:
    """Start a store under ``root`` with the raw tables of ``base_dir``, unless it has tables already.
    The raw files are read where they lie, never changed or copied. Returns ``root``."""
    if not published_version(spark, root):
        publish(spark, root, {name: [table_path(base_dir, raw)] for name, raw in STORED.items()})
    fit_to_tables(spark, base_dir)
    return root


def stored_tables(spark: SparkSession, root: str) -> Tables:
    """The current tables of the store under ``root``."""
    return Tables(*[read_snapshot(spark, root, name, SCHEMAS[raw]) for name, raw in STORED.items()])


def stored_or_empty(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Another table of the store; no rows if nothing was published to it yet."""
    if name in published_parts(spark, root):
        return read_snapshot(spark, root, name, schema)
    return spark.createDataFrame([], schema)
