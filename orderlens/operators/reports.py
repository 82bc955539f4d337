"""The two product reports: invoices and the city report.

*Invoice*: the lines of an order with the customer header, each line's total
and the order's total. An optional search term keeps only lines whose product
name or category contains it (a case-insensitive LIKE pattern); the order total
then covers only the kept lines.

*City report*: per customer city (the details JSON ``city`` exactly as stored,
so case, spaces and Unicode form distinguish groups, and a missing city is one
NULL group), the number of distinct orders with a priced line and their exact
revenue, sorted by order count in the requested direction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.json_fields import details_object
from orderlens.functions.patterns import (contains_pattern, contains_pattern_col, is_blank,
                                          is_blank_col, matches_any)
from orderlens.operators.sales import ORDER_TOTAL_TYPE, customer_places, line_amount, order_amounts
from orderlens.plans.joins import bounded_broadcast
from orderlens.sources.tables import Tables, unique_lines, unique_orders

INVOICE_COLUMNS = ["order_id", "created_at", "customer_name", "customer_email", "customer_city",
                   "customer_country", "product_name", "product_category", "quantity", "unit_price",
                   "line_total", "order_total"]
CITY_REPORT_COLUMNS = ["customer_city", "number_of_orders", "total_amount_usd"]
CITY_TOTAL_TYPE = "decimal(32,2)"


# ---------------------------------------------------------------- invoices --

def _restrict_orders(df: DataFrame, column: str, order_ids) -> DataFrame:
    if order_ids is None:
        return df
    if isinstance(order_ids, DataFrame):
        ids = order_ids.select(F.col(order_ids.columns[0]).alias(column))
        return df.join(ids, column, "left_semi")
    if isinstance(order_ids, int):
        return df.where(F.col(column) == F.lit(order_ids))
    return df.where(F.col(column).isin(list(order_ids)))


def _customer_header(t: Tables) -> DataFrame:
    """Per customer, in one projection: the invoice header fields."""
    obj = details_object("details")
    return t.customers.select(
        F.col("id").alias("customer_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("email").alias("customer_email"),
        obj.getField("city").alias("customer_city"),
        obj.getField("country").alias("customer_country"))


def _products(t: Tables) -> DataFrame:
    return t.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("category").alias("product_category"), F.col("price").alias("unit_price"))


def _priced_order_lines(t: Tables, order_ids, products: DataFrame) -> DataFrame:
    """Distinct lines of the chosen orders joined to ``products`` and to their
    order with its customer header, plus the line total.

    Customers are joined to orders before orders meet lines, so the customer
    shuffle moves orders, not lines; the lines stay partitioned by order_id
    from their de-duplication through the order join and the per-order total."""
    items = _restrict_orders(t.items, "order_id", order_ids)
    orders = _restrict_orders(t.orders, "id", order_ids)
    lines = unique_lines(items.join(products, "product_id", "inner")).drop("id")
    orders = (unique_orders(orders).select(F.col("id").alias("order_id"), "customer_id", "created_at")
              .join(_customer_header(t), "customer_id", "inner"))
    return (lines.join(orders, "order_id", "inner")
            .withColumn("line_total", line_amount("quantity", "unit_price")))


def invoice_base(t: Tables, order_ids=None) -> DataFrame:
    """Invoice lines before any search or total: one row per line id whose
    product, order and customer exist. ``order_ids`` may be None (all), an
    int, an iterable of ints or a one-column DataFrame of ids."""
    return _priced_order_lines(t, order_ids, _products(t))


def invoice_lines(t: Tables, order_ids=None, search_term: str | None = None,
                  blank: Callable[[str | None], bool] = is_blank) -> DataFrame:
    """Invoice rows of the chosen orders (all when ``order_ids`` is None),
    unordered. ``blank`` decides which terms mean "no filter"."""
    products = _products(t)
    if not blank(search_term):
        # Filter the catalogue before the join: the search never touches lines.
        products = products.where(matches_any(contains_pattern(search_term),
                                              F.col("product_name"), F.col("product_category")))
    per_order = Window.partitionBy("order_id")
    return (_priced_order_lines(t, order_ids, products)
            .withColumn("order_total", F.sum("line_total").over(per_order).cast(ORDER_TOTAL_TYPE))
            .select(*INVOICE_COLUMNS))


def invoice(t: Tables, order_id: int, search_term: str | None = None,
            blank: Callable[[str | None], bool] = is_blank) -> DataFrame:
    """One order's invoice, sorted by product name in code point order."""
    return invoice_lines(t, int(order_id), search_term, blank).orderBy("product_name")


def invoice_batch(t: Tables, order_ids=None, search_term: str | None = None) -> DataFrame:
    """Invoices of many orders (or all) in one job; row order is free."""
    return invoice_lines(t, order_ids, search_term)


def answer_invoice_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """One row per logged invoice request and per invoice line it returns.

    Only orders that were asked for are enriched (semi-join on the distinct
    requested ids), then each request is joined to its order's lines and the
    request's own term is applied as a per-row pattern.
    """
    asked = (requests.where((F.col("endpoint") == "invoice") & F.col("order_id").isNotNull())
             .select("request_id", "order_id", "search_term"))
    wanted = asked.select("order_id").distinct()
    base = invoice_base(t, wanted)
    term = F.col("search_term")
    keep = is_blank_col(term) | matches_any(contains_pattern_col(term), F.col("product_name"),
                                            F.col("product_category"))
    # request_id determines order_id, so this partitioning equals one by
    # request_id and reuses the order_id placement of the joined lines.
    per_request = Window.partitionBy("order_id", "request_id")
    answered = (asked.join(base, "order_id", "inner").where(keep)
                .withColumn("order_total",
                            F.sum("line_total").over(per_request).cast(ORDER_TOTAL_TYPE)))
    return answered.select("request_id", *INVOICE_COLUMNS)


# ------------------------------------------------------------- city report --

def is_ascending(sort_direction: str | None) -> bool:
    """'asc' in any letter case ascends; anything else, NULL or blank descends."""
    return sort_direction is not None and sort_direction.lower() == "asc"


def city_totals(t: Tables, city_filter: str | None = None,
                blank: Callable[[str | None], bool] = is_blank) -> DataFrame:
    """Unsorted city report rows. Lines are first reduced to one row per order
    (exact distinct count without a distinct aggregate, since order ids are
    unique), then customers are joined and cities aggregated with a partial
    aggregate before the small final shuffle."""
    places = customer_places(t.customers).select("customer_id", "customer_city")
    orders = unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id")
    if not blank(city_filter):
        # Lines of other cities' orders go before any line is priced.
        places = places.where(F.ilike(F.col("customer_city"), F.lit(contains_pattern(city_filter))))
        chosen = orders.join(places, "customer_id", "left_semi").select("order_id")
        t = replace(t, items=t.items.join(chosen, "order_id", "left_semi"))
    return (order_amounts(t)
            .join(orders, "order_id", "inner")
            .join(places, "customer_id", "inner")
            .groupBy("customer_city")
            .agg(F.count(F.lit(1)).alias("number_of_orders"),
                 F.sum("amount").cast(CITY_TOTAL_TYPE).alias("total_amount_usd")))


def city_sort_keys(ascending: bool | Column) -> list[Column]:
    """Order count in the requested direction, ties by city (NULL last)."""
    n = F.col("number_of_orders")
    city = F.col("customer_city").asc_nulls_last()
    if isinstance(ascending, bool):
        return [n.asc() if ascending else n.desc(), city]
    return [F.when(ascending, n).asc_nulls_last(), F.when(~ascending, n).desc_nulls_last(), city]


def city_distribution(t: Tables, city_filter: str | None = None, sort_direction: str | None = None,
                      blank: Callable[[str | None], bool] = is_blank) -> DataFrame:
    """The city report, optionally filtered by a city term, sorted."""
    return city_totals(t, city_filter, blank).orderBy(*city_sort_keys(is_ascending(sort_direction)))


def answer_report_requests(t: Tables, requests: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """One row per logged city-report request and per report row it returns,
    with the row's 1-based position in that request's order.

    The unfiltered city report has one row per distinct city spelling, which
    does not grow with the number of orders; it is computed once and, after a
    size check, broadcast to match each request's filter.
    """
    asked = (requests.where(F.col("endpoint") == "orders_distribution")
             .select("request_id", "city_filter",
                     (F.lower(F.col("sort_direction")) == F.lit("asc")).alias("ascending")))
    # Cached so the size check and the join read the report once.
    report = bounded_broadcast(city_totals(t).cache(), max_broadcast_rows)
    term = F.col("city_filter")
    match = is_blank_col(term) | F.coalesce(
        F.ilike(F.col("customer_city"), contains_pattern_col(term)), F.lit(False))
    ascending = F.coalesce(F.col("ascending"), F.lit(False))
    position = Window.partitionBy("request_id").orderBy(*city_sort_keys(ascending))
    return (asked.join(report, match, "inner")
            .withColumn("row_no", F.row_number().over(position))
            .select("request_id", "row_no", *CITY_REPORT_COLUMNS))


# ------------------------------------------------------------ request log --

def request_hit_rates(t: Tables, requests: DataFrame) -> DataFrame:
    """Per day and endpoint: logged requests and how many got an empty answer."""
    answered = (answer_invoice_requests(t, requests).select("request_id")
                .unionByName(answer_report_requests(t, requests).select("request_id"))
                .distinct().withColumn("_answered", F.lit(True)))
    return (requests.select("request_id", "endpoint", F.to_date("requested_at").alias("day"))
            .join(answered, "request_id", "left")
            .groupBy("day", "endpoint")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("_answered").isNull(), 1)).alias("n_empty")))
