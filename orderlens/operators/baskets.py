"""Market-basket analytics: co-purchased pairs, frequent itemsets and rules.

A basket is an order's set of distinct non-null product ids.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import Tables


def basket_lines(t: Tables) -> DataFrame:
    """Distinct ``(order_id, product_id)`` with a non-null product."""
    return (t.items.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def product_pair_counts(t: Tables, min_orders: int = 10) -> DataFrame:
    """Pairs ``product_a < product_b`` bought together in at least
    ``min_orders`` orders.

    A pair can only be that frequent if both products are, so lines are first
    cut to products in at least ``min_orders`` orders (a partial aggregate
    per product). The remaining lines are joined to themselves on order id;
    pair counts are partially aggregated before their shuffle, and AQE splits
    any order whose lines skew the join."""
    lines = basket_lines(t)
    frequent = (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("product_id"))
    kept = lines.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
            .where(F.col("n_orders") >= min_orders))


def _baskets(t: Tables) -> DataFrame:
    return basket_lines(t).groupBy("order_id").agg(F.collect_list("product_id").alias("items"))


def _fp_model(t: Tables, min_support: float, min_confidence: float):
    baskets = _baskets(t).checkpoint(eager=True)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return model, baskets


def frequent_itemsets(t: Tables, min_support: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the
    baskets, found with Spark's parallel FP-growth."""
    model, baskets = _fp_model(t, min_support, 1.0)
    n = baskets.count()
    return model.freqItemsets.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                                     F.col("freq").cast("bigint").alias("n_orders"),
                                     (F.col("freq") / F.lit(float(n))).alias("support"))


def association_rules(t: Tables, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules ``X -> y`` among frequent itemsets with their support,
    confidence and lift."""
    model, _ = _fp_model(t, min_support, min_confidence)
    return model.associationRules.select(
        F.array_sort("antecedent").cast("array<bigint>").alias("antecedent"),
        F.col("consequent")[0].cast("bigint").alias("consequent"),
        F.col("support").cast("double").alias("support"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("lift").cast("double").alias("lift"))
