"""Integrity rules of the four tables, checked over whole tables.

A relational database enforces these rules row by row on insert; here each
rule is a set-based job that lists every violation as
``(table_name, rule, key, n_rows)``. An empty result means the tables are
valid. All rules of a table are evaluated in one scan where they can be, and
the foreign-key rules are anti-joins on non-null references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_is_valid
from orderlens.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "rule", "key", "n_rows"]

# Required (NOT NULL) columns of each raw table.
REQUIRED_COLUMNS = {
    "customers": ["id", "first_name", "last_name", "email", "details"],
    "products": ["id", "name", "category", "price"],
    "purchase_orders": ["id", "customer_id"],
    "order_items": ["id", "order_id", "product_id", "quantity"],
}


def _frames(t: Tables) -> dict[str, DataFrame]:
    return {"customers": t.customers, "products": t.products,
            "purchase_orders": t.orders, "order_items": t.items}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rule_counts(table: str, df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Rows failing any of ``rules`` (name, failing-condition), counted per
    (rule, id) in one pass over ``df``."""
    failing = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (df.select("id", F.explode(failing).alias("rule"))
            .groupBy("rule", "id").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "rule",
                    F.col("id").cast("string").alias("key"), "n_rows"))


def check_not_null(t: Tables) -> DataFrame:
    frames = _frames(t)
    return _union([
        _rule_counts(table, frames[table], [(f"not_null:{c}", F.col(c).isNull()) for c in cols])
        for table, cols in REQUIRED_COLUMNS.items()])


def check_primary_key(t: Tables) -> DataFrame:
    out = []
    for table, df in _frames(t).items():
        out.append(df.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
                   .where(F.col("n_rows") > 1)
                   .select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
                           F.col("id").cast("string").alias("key"), "n_rows"))
    return _union(out)


def check_unique(t: Tables) -> DataFrame:
    emails = (t.customers.where(F.col("email").isNotNull()).select("email", "id").distinct()
              .groupBy("email").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
              .select(F.lit("customers").alias("table_name"), F.lit("unique:email").alias("rule"),
                      F.col("email").alias("key"), "n_rows"))
    pairs = (t.items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .select("order_id", "product_id", "id").distinct()
             .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n_rows"))
             .where(F.col("n_rows") > 1)
             .select(F.lit("order_items").alias("table_name"),
                     F.lit("unique:order_id,product_id").alias("rule"),
                     F.concat_ws(",", F.col("order_id").cast("string"),
                                 F.col("product_id").cast("string")).alias("key"), "n_rows"))
    return emails.unionByName(pairs)


def check_ranges(t: Tables) -> DataFrame:
    return _union([
        _rule_counts("products", t.products, [("check:price>=0", F.col("price") < 0)]),
        _rule_counts("order_items", t.items, [("check:quantity>0", F.col("quantity") < 1)]),
    ])


def _orphans(table: str, child: DataFrame, ref: str, parent: DataFrame, rule: str) -> DataFrame:
    parent_ids = parent.select(F.col("id").alias(ref))
    return (child.where(F.col(ref).isNotNull()).select(ref, "id")
            .join(parent_ids, ref, "left_anti")
            .distinct()
            .groupBy(ref).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    F.col(ref).cast("string").alias("key"), "n_rows"))


def check_foreign_keys(t: Tables) -> DataFrame:
    return _union([
        _orphans("purchase_orders", t.orders, "customer_id", t.customers, "foreign_key:customer_id"),
        _orphans("order_items", t.items, "order_id", t.orders, "foreign_key:order_id"),
        _orphans("order_items", t.items, "product_id", t.products, "foreign_key:product_id"),
    ])


def check_types(t: Tables) -> DataFrame:
    bad = F.col("details").isNotNull() & ~details_is_valid("details")
    return _rule_counts("customers", t.customers, [("type:details", bad)])


def integrity_report(t: Tables) -> DataFrame:
    """Every rule over the four tables in one job.

    Not-null, range and type rules share one scan per table; key rules need
    their own grouping."""
    frames = _frames(t)
    per_row = {
        "customers": [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS["customers"]]
        + [("type:details", F.col("details").isNotNull() & ~details_is_valid("details"))],
        "products": [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS["products"]]
        + [("check:price>=0", F.col("price") < 0)],
        "purchase_orders": [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS["purchase_orders"]],
        "order_items": [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS["order_items"]]
        + [("check:quantity>0", F.col("quantity") < 1)],
    }
    row_rules = [_rule_counts(table, frames[table], rules) for table, rules in per_row.items()]
    return _union(row_rules + [check_primary_key(t), check_unique(t), check_foreign_keys(t)])
