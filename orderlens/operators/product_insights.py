"""What customers buy again, order in unusual amounts, or search for in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.patterns import contains_pattern_col, is_blank_col, matches_any
from orderlens.operators.sales import line_amount, valid_orders
from orderlens.plans.joins import bounded_broadcast
from orderlens.sources.tables import Tables, unique_lines

DAY = 86_400_000_000  # microseconds


def exact_medians(rows: DataFrame, group: str, value: str, width: float) -> DataFrame:
    """Per ``group`` the number of ``rows`` (``n``) and the exact median of ``value``.

    Values are first counted in ranges of ``width``; only the range that holds the middle is then
    put in order, so a group with very many rows is never sorted as a whole. ``rows`` must be
    cheap to read twice."""
    ranged = rows.withColumn("_range", F.floor(F.col(value) / width))
    whole = Window.partitionBy(group)
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_size")).select(
        "*", F.sum("_size").over(whole).alias("n"), (F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")).alias("_before"))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = counts.where((F.col("_before") + F.col("_size") > low) & (F.col("_before") <= high))
    place = F.col("_before") + F.row_number().over(Window.partitionBy(group, "_range").orderBy(value)) - 1
    return (ranged.join(middle, [group, "_range"]).withColumn("_place", place)
            .where((F.col("_place") == low) | (F.col("_place") == high))
            .groupBy(group).agg(F.first("n").alias("n"), F.avg(F.col(value).cast("double")).alias("median")))


def repeat_purchase_interval(t: Tables) -> DataFrame:
    """Per product, how often customers bought it again and the median time between."""
    # Microseconds, taken without the session's time zone.
    since_epoch = F.expr("CAST(CAST(CAST(created_at - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND) AS DECIMAL(18,6)) * 1000000 AS BIGINT)")
    orders = valid_orders(t).where("created_at IS NOT NULL").select("order_id", "customer_id", since_epoch.alias("at"))
    products = t.products.select(F.col("id").alias("product_id"))
    purchases = (unique_lines(t.items).select("order_id", "product_id").distinct()
                 .join(products, "product_id", "left_semi").join(orders, "order_id"))
    before = F.lag("at").over(Window.partitionBy("customer_id", "product_id").orderBy("at"))
    waits = purchases.select("product_id", (F.col("at") - before).alias("wait")).where("wait IS NOT NULL")
    found = exact_medians(waits.checkpoint(eager=True), "product_id", "wait", DAY)
    return found.select("product_id", F.col("n").alias("n_intervals"), (F.col("median") / 1_000_000).alias("median_seconds"))


def unusual_order_lines(t: Tables, factor: float = 20) -> DataFrame:
    """Order lines with over ``factor`` times the median quantity of their product.

    Lines are counted per product and quantity before the median is taken."""
    prices = t.products.select(F.col("id").alias("product_id"), "price")
    lines = (unique_lines(t.items).where("quantity >= 1").join(prices, "product_id")
             .select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "price"))
    usual = (lines.groupBy("product_id", "quantity").agg(F.count("*").alias("n"))
             .groupBy("product_id").agg(F.percentile("quantity", 0.5, F.col("n")).alias("usual_quantity")))
    return (lines.join(usual, "product_id").where(F.col("quantity") > factor * F.col("usual_quantity"))
            .select("line_id", "order_id", "product_id", "quantity", "usual_quantity", line_amount().alias("line_total")))


def search_term_coverage(t: Tables, requests: DataFrame, max_broadcast_terms: int = 1_000_000) -> DataFrame:
    """How often each product search term was asked for and how many products it finds.

    Each distinct term is held against each distinct pair of name and category once."""
    term = F.col("search_term")
    terms = (requests.where((F.col("endpoint") == "invoice") & ~is_blank_col(term))
             .groupBy(F.lower(term).alias("search_term")).agg(F.count("*").alias("n_requests")))
    terms = terms.checkpoint(eager=True)
    kinds = t.products.groupBy("name", "category").agg(F.count("*").alias("n"))
    asked = bounded_broadcast(terms.select("search_term"), max_broadcast_terms)
    found = (kinds.join(asked, matches_any(contains_pattern_col(term), F.col("name"), F.col("category")))
             .groupBy("search_term").agg(F.sum("n").alias("n_products")))
    return terms.join(found, "search_term", "left").select("search_term", "n_requests", F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"))
