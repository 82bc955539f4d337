"""Catalog tables over Parquet data, with declared column types and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the four catalog tables.
TABLE_COLUMNS = {
    "customers": "id bigint, first_name string, last_name string, email string, details string",
    "products": "id bigint, name string, category string, price decimal(10,2)",
    "orders": "id bigint, customer_id bigint, created_at timestamp_ntz",
    "order_items": "id bigint, order_id bigint, product_id bigint, quantity int",
}

# Table descriptions stored with the catalog tables.
TABLE_COMMENTS = {
    "customers": "Customer information with JSON details for flexible metadata",
    "products": "Product catalog with name, category, and price",
    "orders": "Customer orders with creation timestamp",
    "order_items": "Order line items linking orders to products with quantities",
}

# Catalog table name -> raw table file name.
RAW_NAMES = {"customers": "customers", "products": "products", "orders": "purchase_orders",
             "order_items": "order_items"}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """(Re)declare ``database.name`` as an external Parquet table at ``path``.

    Dropping an external table never removes its data, so re-declaring is
    safe. Returns the qualified name."""
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({TABLE_COLUMNS[name]}) USING parquet "
              f"OPTIONS (path {_quote(path)}) COMMENT {_quote(TABLE_COMMENTS[name])}")
    return qualified


def describe_tables(spark: SparkSession, database: str, names=tuple(TABLE_COLUMNS)) -> DataFrame:
    """One row per column of the declared tables, with the table description."""
    rows = []
    for name in names:
        comment = spark.catalog.getTable(f"{database}.{name}").description
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, col.name, col.dataType, comment))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "table_comment string")


def create_order_tables(spark: SparkSession, base_dir: str, database: str = "orderlens") -> DataFrame:
    """Declare customers, products, orders and order_items over the raw files
    under ``base_dir`` and list their columns."""
    for name, raw in RAW_NAMES.items():
        declare_table(spark, database, name, f"{base_dir.rstrip('/')}/{raw}.parquet")
    return describe_tables(spark, database)


def table_sizes(spark: SparkSession, qualified: dict[str, str]) -> DataFrame:
    """Row counts of catalog tables, as one small DataFrame."""
    frames = [spark.table(q).groupBy(F.lit(name).alias("table_name")).agg(F.count(F.lit(1)).alias("n_rows"))
              for name, q in qualified.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
