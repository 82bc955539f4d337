"""Revenue and activity reports built on priced lines.

All revenue figures are exact decimal sums of ``quantity * price`` over priced
lines (see :mod:`orderlens.operators.sales`). Distinct counts are computed by
grouping twice (first per order, then per report key), never with a distinct
aggregate, which would add an expand step and a second shuffle of every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_object
from orderlens.functions.patterns import contains_pattern, is_blank, matches_any
from orderlens.operators.sales import (ORDER_TOTAL_TYPE, customer_places, order_totals, priced_items,
                                       sales_lines, sold_orders, valid_orders)
from orderlens.operators.sequence import with_previous
from orderlens.operators.topn import top_n_per_group
from orderlens.sources.tables import Tables, unique_lines, unique_orders

REVENUE_TYPE = ORDER_TOTAL_TYPE


def country_distribution(t: Tables) -> DataFrame:
    """Distinct orders and revenue per customer country (exact text, NULL one group)."""
    return (sold_orders(t).groupBy("customer_country")
            .agg(F.count(F.lit(1)).alias("number_of_orders"),
                 F.sum("amount").cast("decimal(32,2)").alias("total_amount_usd")))


def _priced_lines_of_valid_orders(t: Tables, *carry: str) -> DataFrame:
    """Priced lines whose order and the order's customer exist."""
    return priced_items(t, *carry).join(valid_orders(t).select("order_id"), "order_id", "left_semi")


def category_revenue(t: Tables) -> DataFrame:
    """Orders, lines, units and revenue per product category (exact text)."""
    per_order = (_priced_lines_of_valid_orders(t, "category")
                 .groupBy("category", "order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"),
                      F.sum("amount").alias("revenue")))
    return (per_order.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))


def product_revenue(t: Tables) -> DataFrame:
    """Per product with priced lines: ``product_id, revenue, n_orders``."""
    per_order = (_priced_lines_of_valid_orders(t)
                 .groupBy("product_id", "order_id").agg(F.sum("amount").alias("revenue")))
    return (per_order.groupBy("product_id")
            .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
                 F.count(F.lit(1)).alias("n_orders")))


def top_products_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """The k products with the highest revenue; ties by product id.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps its
    best k), so only k rows per task reach the final step. The k ranked rows are
    then sent to the products for their names, so lines are read once."""
    best = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = product_revenue(t).where(F.col("revenue").isNotNull()).orderBy(*best).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*best)).cast("int"))
    names = t.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (names.join(F.broadcast(ranked), "product_id")
            .select("rank", "product_id", "product_name", "revenue", "n_orders")
            .orderBy("rank"))


def customer_lifetime_value(t: Tables) -> DataFrame:
    """Per customer with a priced line: orders, revenue, first and last order time."""
    return (sold_orders(t).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                 F.min("created_at").alias("first_order_at"),
                 F.max("created_at").alias("last_order_at")))


def monthly_revenue(t: Tables) -> DataFrame:
    """Orders and revenue per calendar month (NULL times form one NULL month)."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return (sold_orders(t).groupBy(month)
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))


def daily_city_revenue(t: Tables) -> DataFrame:
    """Orders and revenue per (day, customer city)."""
    return (sold_orders(t).groupBy(F.to_date("created_at").alias("day"), "customer_city")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))


def running_daily_revenue(t: Tables) -> DataFrame:
    """Daily revenue and its running total since the first day.

    The running sum is a window over the daily series, one row per calendar
    day, so its single partition holds at most a few thousand rows however
    many orders there are."""
    daily = (sold_orders(t).where(F.col("created_at").isNotNull())
             .groupBy(F.to_date("created_at").alias("day"))
             .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue",
                            F.sum("revenue").over(running).cast("decimal(38,2)"))


def top_customers_per_city(t: Tables, n: int = 3) -> DataFrame:
    """The n customers with the highest revenue in each city; ties by id.

    Cities are very skewed, so ranking uses a salted two-step top-n rather
    than one window per city."""
    per_customer = (sold_orders(t).groupBy("customer_city", "customer_id")
                    .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue")))
    ranked = top_n_per_group(per_customer, ["customer_city"],
                             [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()],
                             n, salt_col="customer_id")
    return ranked.select("customer_city", F.col("rank").cast("int"), "customer_id", "revenue")


def customer_order_gaps(t: Tables) -> DataFrame:
    """Each order with its customer's previous order and the whole seconds since it.

    The previous order comes from an ordered scan that splits a very active
    customer over several tasks (see :mod:`orderlens.operators.sequence`)."""
    orders = unique_orders(t.orders).where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id", "created_at")
    scanned = with_previous(orders, "customer_id", ["created_at", "order_id"], ["created_at", "order_id"])
    gap = F.expr("CAST(floor(CAST(CAST(created_at - previous_created_at AS INTERVAL SECOND) AS DECIMAL(18, 6))) AS BIGINT)")
    return scanned.select("order_id", "customer_id", "created_at", "previous_order_id",
                          gap.alias("gap_seconds"))


def order_size_histogram(t: Tables) -> DataFrame:
    """How many orders have each number of distinct lines, 0 included."""
    # De-duplicated after one shuffle on order_id, which the count per order reuses.
    lines_per_order = (unique_lines(t.items).groupBy("order_id")
                       .agg(F.count(F.lit(1)).alias("n_lines")))
    orders = unique_orders(t.orders).select(F.col("id").alias("order_id"))
    return (orders.join(lines_per_order, "order_id", "left")
            .groupBy(F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def revenue_rollup_country_city(t: Tables) -> DataFrame:
    """Orders and revenue per (country, city), per country and in total."""
    rolled = (sold_orders(t).rollup("customer_country", "customer_city")
              .agg(F.count(F.lit(1)).alias("n_orders"),
                   F.sum("amount").cast(REVENUE_TYPE).alias("revenue"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "country").otherwise("total"))
    return rolled.select(level.alias("level"), "customer_country", "customer_city", "n_orders", "revenue")


def sales_lines_enriched(t: Tables) -> DataFrame:
    """One wide row per priced line."""
    return sales_lines(t)


def customer_locations(t: Tables) -> DataFrame:
    """City, country, zip code and phone from each customer's details, as text."""
    obj = details_object("details")
    return t.customers.select("id", obj.getField("city").alias("city"),
                              obj.getField("country").alias("country"),
                              obj.getField("zip_code").alias("zip_code"),
                              obj.getField("phone").alias("phone"))


def product_search(t: Tables, term: str | None) -> DataFrame:
    """Catalogue products whose name or category contains the term, by name."""
    products = t.products.select("id", "name", "category", "price")
    if not is_blank(term):
        products = products.where(matches_any(contains_pattern(term), F.col("name"), F.col("category")))
    return products.orderBy("name")


def orders_without_lines(t: Tables) -> DataFrame:
    """Orders no order line refers to; both reports omit them."""
    return (unique_orders(t.orders).select("id", "customer_id", "created_at")
            .join(t.items.select(F.col("order_id").alias("id")), "id", "left_anti"))


__all__ = [
    "country_distribution", "category_revenue", "product_revenue", "top_products_by_revenue",
    "customer_lifetime_value", "monthly_revenue", "daily_city_revenue", "running_daily_revenue",
    "top_customers_per_city", "customer_order_gaps", "order_size_histogram",
    "revenue_rollup_country_city", "sales_lines_enriched", "customer_locations", "order_totals",
    "product_search", "orders_without_lines", "customer_places",
]


def customer_cohort_retention(t: Tables) -> DataFrame:
    """Per cohort (calendar month of a customer's first priced order) and per
    later month: how many of the cohort's customers ordered in that month,
    and that count as a share of the cohort.

    Customers are reduced to distinct (customer, month) pairs first, so the
    join back to each customer's first month moves one row per active
    customer-month, not one per order."""
    active = (sold_orders(t).where(F.col("created_at").isNotNull())
              .select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (active.join(first, "customer_id", "inner")
            .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
            .join(sizes, "cohort_month", "inner")
            .select("cohort_month", "month",
                    F.months_between("month", "cohort_month").cast("int").alias("months_since_first"),
                    "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def basket_size_by_city(t: Tables) -> DataFrame:
    """Per customer city: orders with priced lines, their mean and largest
    number of priced lines, and their mean and largest amount."""
    return (sold_orders(t).groupBy("customer_city")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.avg("n_lines").cast("double").alias("avg_lines"),
                 F.max("n_lines").cast("bigint").alias("max_lines"),
                 F.avg("amount").cast("double").alias("avg_amount"),
                 F.max("amount").alias("max_amount")))
