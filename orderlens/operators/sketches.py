"""Approximate aggregates and sampling.

Sketch-based counts (HyperLogLog++ via ``approx_count_distinct``, and the
Greenwald-Khanna summary behind ``percentile_approx``) are merged from
per-task partial states, so a huge group costs a fixed-size sketch instead of
a distinct set; samples are drawn by hashing ids, so they do not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.sales import customer_places, order_totals, priced_items
from orderlens.sources.tables import Tables, unique_lines, unique_orders

# Relative standard deviation of the distinct-count sketches; 5 standard
# deviations stay under 5%.
SKETCH_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders_by_city(t: Tables) -> DataFrame:
    """Estimated distinct orders per customer city, straight from priced
    lines: no per-order pre-aggregation and no exact distinct set."""
    orders = unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id")
    places = customer_places(t.customers).select("customer_id", "customer_city")
    return (priced_items(t).select("order_id").join(orders, "order_id", "inner")
            .join(places, "customer_id", "inner")
            .groupBy("customer_city")
            .agg(F.approx_count_distinct("order_id", SKETCH_RSD).cast("double").alias("approx_orders")))


def approx_order_total_quantiles(t: Tables, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the non-null order totals (rank error at
    most ``n / QUANTILE_ACCURACY``)."""
    probs = [float(p) for p in probabilities]
    q = (order_totals(t).where(F.col("order_total").isNotNull())
         .agg(F.percentile_approx("order_total", probs, QUANTILE_ACCURACY).alias("q")))
    return (q.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"),
                                            F.col("q").alias("order_total"))).alias("z"))
            .select(F.col("z.probability").alias("probability"),
                    F.col("z.order_total").cast("decimal(31,2)").alias("order_total")))


def heavy_hitter_products(t: Tables, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the distinct order lines.

    Counting lines per product is a partial aggregate (one row per product
    per task crosses the shuffle), so the shares are exact; the total is one
    scalar."""
    lines = unique_lines(t.items).where(F.col("product_id").isNotNull()).select("product_id")
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = per_product.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return per_product.select("product_id", F.lit(0.0).alias("approx_share")).limit(0)
    return (per_product.select("product_id", (F.col("n") / F.lit(float(total))).alias("approx_share"))
            .where(F.col("approx_share") >= min_share))


def approx_distinct_customers_by_month(t: Tables) -> DataFrame:
    """Estimated distinct ordering customers per calendar month."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return (t.orders.groupBy(month)
            .agg(F.approx_count_distinct("customer_id", SKETCH_RSD).cast("double").alias("approx_customers")))


def sample_key(seed: int, col: str) -> F.Column:
    """A uniform number in [0, 1) from a hash of ``(seed, col)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def order_sample(t: Tables, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Each distinct order id kept independently with probability ``fraction``,
    the same ids for the same seed at any partitioning."""
    ids = t.orders.select(F.col("id").alias("order_id")).distinct()
    return ids.where(sample_key(seed, "order_id") < F.lit(float(fraction)))
