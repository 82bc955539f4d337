"""Runnable jobs: each reads the tables under a folder and returns a DataFrame.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds one
Parquet file per table (``customers.parquet``, ``products.parquet``,
``purchase_orders.parquet``, ``order_items.parquet``, ...). Parameterised
reports use the defaults documented on each function; call the operators in
:mod:`orderlens.operators` directly for other arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import (analytics, baskets, customer_data, exports, generate, graph, intake, integrity, learning,
                                 loading, maintenance, movements, product_insights, quality, reports, seeding, sketches)
from orderlens.plans import sql_functions
from orderlens.streaming import activity as streaming_activity
from orderlens.streaming import ingest as streaming_ingest
from orderlens.streaming import reports as streaming_reports
from orderlens.streaming.common import read_stream
from orderlens.sources import catalog
from orderlens.session import scratch_path
from orderlens.sources.stored import adopt_tables
from orderlens.sources.tables import load_tables, read_table

# Defaults used by the runnable jobs.
DEFAULT_ORDER_ID = 45
DEFAULT_SEARCH_TERM = "kitchen"
DEFAULT_CITY_FILTER = "mere"


def _t(spark: SparkSession, base_dir: str):
    return load_tables(spark, base_dir)


# ----------------------------------------------------------------- reports --

def invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice of order 45, sorted by product name."""
    return reports.invoice(_t(spark, base_dir), DEFAULT_ORDER_ID)


def invoice_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice of order 45 cut to lines matching 'kitchen'."""
    return reports.invoice(_t(spark, base_dir), DEFAULT_ORDER_ID, DEFAULT_SEARCH_TERM)


def invoice_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoices of every order, no search."""
    return reports.invoice_batch(_t(spark, base_dir))


def answer_invoice_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice rows for every logged invoice request."""
    return reports.answer_invoice_requests(_t(spark, base_dir), read_table(spark, base_dir, "api_requests"))


def city_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """City report, descending by order count."""
    return reports.city_distribution(_t(spark, base_dir))


def city_distribution_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """City report for cities containing 'mere', descending."""
    return reports.city_distribution(_t(spark, base_dir), DEFAULT_CITY_FILTER)


def answer_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """City report rows, with positions, for every logged report request."""
    return reports.answer_report_requests(_t(spark, base_dir), read_table(spark, base_dir, "api_requests"))


# --------------------------------------------------------------- analytics --

def country_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.country_distribution(_t(spark, base_dir))


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.category_revenue(_t(spark, base_dir))


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 products by revenue."""
    return analytics.top_products_by_revenue(_t(spark, base_dir), 10)


def customer_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_lifetime_value(_t(spark, base_dir))


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.monthly_revenue(_t(spark, base_dir))


def daily_city_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.daily_city_revenue(_t(spark, base_dir))


def running_daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.running_daily_revenue(_t(spark, base_dir))


def top_customers_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 customers by revenue in each city."""
    return analytics.top_customers_per_city(_t(spark, base_dir), 3)


def customer_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_order_gaps(_t(spark, base_dir))


def order_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.order_size_histogram(_t(spark, base_dir))


def revenue_rollup_country_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.revenue_rollup_country_city(_t(spark, base_dir))


def sales_lines_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sales_lines_enriched(_t(spark, base_dir))


def customer_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_locations(_t(spark, base_dir))


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.order_totals(_t(spark, base_dir))


def product_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose name or category contains 'kitchen'."""
    return analytics.product_search(_t(spark, base_dir), DEFAULT_SEARCH_TERM)


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.orders_without_lines(_t(spark, base_dir))


# --------------------------------------------------------------- integrity --

def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_not_null(_t(spark, base_dir))


def check_primary_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_primary_key(_t(spark, base_dir))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_unique(_t(spark, base_dir))


def check_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_ranges(_t(spark, base_dir))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(_t(spark, base_dir))


def check_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_types(_t(spark, base_dir))


def integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.integrity_report(_t(spark, base_dir))


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rows that the load would reject to a new table in the shared location and list them."""
    return loading.write_quarantine(_t(spark, base_dir), scratch_path(spark, "quarantine"))


def load_order_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and publish clean tables under a new folder in the shared
    checkpoint location; returns the per-table counts."""
    return loading.load_order_tables(_t(spark, base_dir), scratch_path(spark, "clean-tables"))


def customer_email_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.customer_email_conflicts(_t(spark, base_dir))


def city_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.city_name_variants(_t(spark, base_dir))


def dedupe_redelivered_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_redelivered_rows(_t(spark, base_dir))


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.report_reconciliation(_t(spark, base_dir))


# -------------------------------------------------------------- generators --
# Sizes follow the given tables: the number of distinct ids in each.

def gen_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return generate.gen_customers(spark, generate.distinct_ids(read_table(spark, base_dir, "customers")))


def gen_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return generate.gen_products(spark, generate.distinct_ids(read_table(spark, base_dir, "products")))


def gen_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders cycling over customers, spread over 730 days before 2025-12-31."""
    return generate.gen_orders(spark, generate.distinct_ids(read_table(spark, base_dir, "purchase_orders")),
                               generate.distinct_ids(read_table(spark, base_dir, "customers")))


def gen_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines for as many orders as the order table has, seed 42."""
    return generate.gen_order_items(spark, generate.distinct_ids(read_table(spark, base_dir, "purchase_orders")),
                                    generate.distinct_ids(read_table(spark, base_dir, "products")))


def seed_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed tables sized like the given ones, written below the shared checkpoint folder."""
    return seeding.seed_dataset(
        spark, scratch_path(spark, "seed"),
        generate.distinct_ids(read_table(spark, base_dir, "customers")),
        generate.distinct_ids(read_table(spark, base_dir, "products")),
        generate.distinct_ids(read_table(spark, base_dir, "purchase_orders")))


def create_order_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare the four catalog tables over the raw files and list their columns."""
    return catalog.create_order_tables(spark, base_dir)


# ------------------------------------------------ SQL functions and exports --

def invoice_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """``SELECT * FROM invoice(45, search_term => 'kitchen')`` after registering the function."""
    sql_functions.register_sql_functions(spark, _t(spark, base_dir))
    return spark.sql("SELECT * FROM invoice(:order_id, search_term => :term)",
                     args={"order_id": DEFAULT_ORDER_ID, "term": DEFAULT_SEARCH_TERM})


def city_report_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """``SELECT * FROM city_report()``: all cities, descending."""
    sql_functions.register_sql_functions(spark, _t(spark, base_dir))
    return spark.sql("SELECT * FROM city_report()")


def city_report_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unfiltered city report as JSON lines in a new folder of the shared location."""
    return exports.city_report_json_export(_t(spark, base_dir), scratch_path(spark, "city-report-json"))


def invoice_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All invoices as JSON lines in a new folder of the shared location."""
    return exports.invoice_json_export(_t(spark, base_dir), scratch_path(spark, "invoice-json"))


def clustered_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines rewritten clustered by order id; one row per written file."""
    return exports.clustered_table_write(_t(spark, base_dir), scratch_path(spark, "order-items-clustered"))


def lookup_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines laid out for lookups by order, customer, product or time; one row per written file."""
    return exports.lookup_table_write(_t(spark, base_dir), scratch_path(spark, "lines-for-lookups"))


# ------------------------------------------------------------- maintenance --

def assign_line_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.assign_line_ids(read_table(spark, base_dir, "order_item_inbox"),
                                       read_table(spark, base_dir, "order_items"))


def append_inbox_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the inbox to a new lines table in the shared location; returns the appended rows."""
    t = _t(spark, base_dir)
    return maintenance.append_inbox_lines(read_table(spark, base_dir, "order_item_inbox"), t.items, t.orders,
                                          t.products, scratch_path(spark, "inbox-append"))


def append_customers_and_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the waiting customers and products to a store that starts with the given tables."""
    return intake.append_customers_and_products(read_table(spark, base_dir, "customer_inbox"), read_table(spark, base_dir, "product_inbox"),
                                                adopt_tables(spark, base_dir, scratch_path(spark, "store")))


def append_new_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the waiting whole orders, with the current time, to a store that starts with the given tables."""
    return intake.append_new_orders(read_table(spark, base_dir, "order_inbox"),
                                    adopt_tables(spark, base_dir, scratch_path(spark, "store")))


def apply_daily_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all waiting lines, orders and deletions as one change to a store that starts with the given tables."""
    return intake.apply_daily_updates(read_table(spark, base_dir, "order_item_inbox"), read_table(spark, base_dir, "order_inbox"),
                                      read_table(spark, base_dir, "deletion_requests"),
                                      adopt_tables(spark, base_dir, scratch_path(spark, "store")))


def merge_duplicate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge customers with the same email; the new tables go below the shared location."""
    return maintenance.merge_duplicate_customers(_t(spark, base_dir), scratch_path(spark, "merged-customers"))


def delete_orders_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.delete_orders_cascade(read_table(spark, base_dir, "deletion_requests"), _t(spark, base_dir),
                                             scratch_path(spark, "delete-orders"))


def delete_restrict_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.delete_restrict_check(read_table(spark, base_dir, "deletion_requests"), _t(spark, base_dir))


def apply_deletion_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return maintenance.apply_deletion_requests(read_table(spark, base_dir, "deletion_requests"),
                                               _t(spark, base_dir), scratch_path(spark, "deletions"))


# ------------------------------------------------------ sketches and samples --

def approx_distinct_orders_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_orders_by_city(_t(spark, base_dir))


def approx_order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_order_total_quantiles(_t(spark, base_dir))


def heavy_hitter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(_t(spark, base_dir))


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(_t(spark, base_dir))


def order_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 10% sample of order ids, seed 42."""
    return sketches.order_sample(_t(spark, base_dir), 0.1, 42)


# ------------------------------------------------------ baskets and graphs --

def product_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.product_pair_counts(_t(spark, base_dir), 10)


def frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(_t(spark, base_dir), 0.01)


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.association_rules(_t(spark, base_dir), 0.01, 0.2)


def product_co_purchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.product_co_purchase_components(_t(spark, base_dir), 10)


def product_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.product_rank(_t(spark, base_dir), 10)


# ---------------------------------------------------------------- learning --

def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.customer_segments(_t(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.product_recommendations(_t(spark, base_dir))


def category_from_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted categories of new products, for those without one and a held-out fifth."""
    return learning.category_from_name(read_table(spark, base_dir, "product_inbox"))


def daily_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return learning.daily_revenue_forecast(_t(spark, base_dir))


# --------------------------------------------------------------- streaming --
# Each stream runs until it has caught up with the available input, with its
# checkpoint and outputs in a new folder of the shared location.

def stream_city_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming_reports.city_distribution_stream(
        spark, _t(spark, base_dir), read_stream(spark, base_dir, "order_items"), scratch_path(spark, "stream-city"))


def stream_invoice_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming_reports.invoice_requests_stream(
        spark, _t(spark, base_dir), read_stream(spark, base_dir, "api_requests"),
        scratch_path(spark, "stream-invoices"))


def stream_inbox_append(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming_ingest.inbox_append_stream(
        spark, _t(spark, base_dir), read_stream(spark, base_dir, "order_item_inbox"),
        scratch_path(spark, "stream-inbox"))


def stream_order_line_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming_ingest.order_line_quarantine_stream(
        spark, _t(spark, base_dir), read_stream(spark, base_dir, "order_items"),
        scratch_path(spark, "stream-quarantine"))


def stream_customer_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with a 30-minute idle gap."""
    return streaming_activity.customer_sessions_stream(
        spark, read_stream(spark, base_dir, "purchase_orders"), scratch_path(spark, "stream-sessions"))


def stream_hourly_request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return streaming_activity.hourly_request_counts_stream(
        spark, read_stream(spark, base_dir, "api_requests"), scratch_path(spark, "stream-hourly"))


def stream_daily_revenue_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue with a two-day lateness limit."""
    return streaming_activity.daily_revenue_late_stream(
        spark, _t(spark, base_dir), read_stream(spark, base_dir, "purchase_orders"),
        scratch_path(spark, "stream-daily"))


def request_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.request_hit_rates(_t(spark, base_dir), read_table(spark, base_dir, "api_requests"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(_t(spark, base_dir))


def basket_size_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.basket_size_by_city(_t(spark, base_dir))


def repeat_purchase_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_insights.repeat_purchase_interval(_t(spark, base_dir))


def unusual_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines with over 20 times their product's median quantity."""
    return product_insights.unusual_order_lines(_t(spark, base_dir))


def search_term_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_insights.search_term_coverage(_t(spark, base_dir), read_table(spark, base_dir, "api_requests"))


# --------------------------------------------------- movements, customer data --

def city_report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily changes of the city report by waiting lines and deletions; the last report goes below the shared location."""
    return movements.city_report_history(_t(spark, base_dir), read_table(spark, base_dir, "order_item_inbox"),
                                         read_table(spark, base_dir, "deletion_requests"), scratch_path(spark, "report-history"))


def city_revenue_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    return movements.city_revenue_movement(_t(spark, base_dir))


def erase_customer_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase what is personal of customers who must stay; the new table goes below the shared location."""
    return customer_data.erase_customer_data(read_table(spark, base_dir, "deletion_requests"), _t(spark, base_dir),
                                             scratch_path(spark, "erased-customers"))


def small_database_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the customers and all that belongs to them, copied below the shared location."""
    return customer_data.small_database_copy(_t(spark, base_dir), scratch_path(spark, "small-copy"))


def stream_early_invoice_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests for invoices of orders that arrived only later, from both tables as streams."""
    return streaming_reports.early_invoice_requests_stream(spark, read_stream(spark, base_dir, "api_requests"),
                                                           read_stream(spark, base_dir, "order_arrivals"),
                                                           scratch_path(spark, "early-requests"))
