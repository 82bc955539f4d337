"""The reports' building blocks as whole-table jobs.

Each function takes ``(spark, base_dir)``, applies one building block of the
reports (a join, a filter, an aggregate, a scalar function) to the tables
under ``base_dir`` through the same helper the reports use, and returns the
resulting DataFrame. They make each block runnable and testable on its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.json_fields import detail_field, details_is_valid
from orderlens.functions.patterns import contains_pattern, is_blank_col
from orderlens.operators import generate
from orderlens.operators.reports import city_totals, invoice_lines
from orderlens.operators.sales import customer_places, line_amount, order_totals, priced_items, valid_orders
from orderlens.sources.tables import load_tables, read_table, unique_lines, unique_orders

PATTERN_TERM = "mere"


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored rows of the four tables with their declared types; columns that a table lacks are null."""
    names = ("customers", "products", "purchase_orders", "order_items")
    scans = [read_table(spark, base_dir, name).select(F.lit(name).alias("table_name"), "*") for name in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)


def gen_unique_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the randomly drawn lines (slots after the twentieth) of the synthetic orders."""
    n_orders = generate.distinct_ids(read_table(spark, base_dir, "purchase_orders"))
    n_products = generate.distinct_ids(read_table(spark, base_dir, "products"))
    lines = generate.gen_order_items(spark, n_orders, n_products)
    slot = F.col("id") - F.col("order_id") * F.lit(generate.MAX_SLOTS)
    return lines.where(slot > generate.FIXED_SLOTS)


def filter_json_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose details city contains 'mere', ignoring case."""
    t = load_tables(spark, base_dir)
    return (customer_places(t.customers)
            .where(F.ilike(F.col("customer_city"), F.lit(contains_pattern(PATTERN_TERM)))))


def filter_optional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged request: whether its search term or city filter turns the filter off."""
    requests = read_table(spark, base_dir, "api_requests")
    term = F.coalesce(F.col("search_term"), F.col("city_filter"))
    return requests.select("request_id", "endpoint", is_blank_col(term).alias("no_filter"))


def cte_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-order summary the reports build on: lines and total per order."""
    return order_totals(load_tables(spark, base_dir))


def join_order_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose customer exists, with the customer's city and country."""
    t = load_tables(spark, base_dir)
    return valid_orders(t).join(customer_places(t.customers), "customer_id", "inner")


def join_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct order expanded to its distinct lines; orders without lines drop out."""
    t = load_tables(spark, base_dir)
    orders = unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id", "created_at")
    lines = unique_lines(t.items).select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity")
    return orders.join(lines, "order_id", "inner")


def join_item_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines whose product exists, with its current price and the line amount."""
    return priced_items(load_tables(spark, base_dir))


def group_by_json_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue grouped by the details city (unsorted city report)."""
    return city_totals(load_tables(spark, base_dir))


def count_distinct_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders with a priced line per city."""
    return city_totals(load_tables(spark, base_dir)).select("customer_city", "number_of_orders")


def sum_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact revenue per city."""
    return city_totals(load_tables(spark, base_dir)).select("customer_city", "total_amount_usd")


def window_order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invoice line with its order's total repeated on it."""
    return invoice_lines(load_tables(spark, base_dir)).select("order_id", "product_name", "line_total",
                                                              "order_total")


def str_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer display names: first name, a space, last name (NULL if either is NULL)."""
    customers = read_table(spark, base_dir, "customers")
    return customers.select("id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"))


def str_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request terms with spaces removed at both ends (tabs stay)."""
    requests = read_table(spark, base_dir, "api_requests")
    return requests.select("request_id", "search_term", F.trim("search_term").alias("trimmed"))


def str_lower(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested sort directions in lower case."""
    requests = read_table(spark, base_dir, "api_requests").where(F.col("endpoint") == "orders_distribution")
    return requests.select("request_id", "sort_direction", F.lower("sort_direction").alias("lowered"))


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """The direction each report request sorts in."""
    requests = read_table(spark, base_dir, "api_requests").where(F.col("endpoint") == "orders_distribution")
    asc = F.lower(F.col("sort_direction")) == "asc"
    return requests.select("request_id", F.when(asc, "asc").otherwise("desc").alias("direction"))


def line_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantity times price of every priced line."""
    return priced_items(load_tables(spark, base_dir)).select("line_id", "quantity", "price",
                                                             line_amount().alias("line_total"))


def round_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mean order amount per city, rounded to cents with halves away from zero."""
    mean = F.col("total_amount_usd") / F.col("number_of_orders")
    return city_totals(load_tables(spark, base_dir)).select("customer_city", F.round(mean, 2).alias("mean_order_usd"))


def numeric_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip codes, stored as text, as numbers; null where they are not."""
    customers = read_table(spark, base_dir, "customers")
    return customers.select("id", detail_field("details", "zip_code").try_cast("bigint").alias("zip_number"))


def random_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable uniform draw in 1..P for every order and slot of the synthetic lines."""
    n_products = generate.distinct_ids(read_table(spark, base_dir, "products"))
    orders = unique_orders(read_table(spark, base_dir, "purchase_orders")).select(F.col("id").alias("i"))
    slots = orders.select("i", F.explode(F.sequence(F.lit(1), F.lit(generate.MAX_SLOTS))).alias("j"))
    draw = F.lit(1) + F.pmod(F.xxhash64(F.lit(generate.DEFAULT_SEED), "i", F.col("j").cast("bigint"), F.lit(0)),
                             F.lit(n_products))
    return slots.select(F.col("i").alias("order_id"), F.col("j").alias("slot"), draw.alias("product_id"))


def json_get_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """The details city as a JSON value (variant), NULL for text that is not one JSON object. A repeated key keeps its last value."""
    customers = read_table(spark, base_dir, "customers")
    return customers.select("id", F.when(details_is_valid("details"), F.from_json("details", "city variant")["city"]).alias("city"))


def json_get_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The details city and country as text."""
    customers = read_table(spark, base_dir, "customers")
    return customers.select("id", detail_field("details", "city").alias("city"),
                            detail_field("details", "country").alias("country"))
