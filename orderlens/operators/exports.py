"""Report exports (JSON lines with camel-case keys) and the clustered line layout."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.reports import city_distribution, invoice_batch
from orderlens.plans.storage import cluster_by, cluster_by_all, read_json_lines, write_json_lines, write_json_shares, written_files
from orderlens.sources.tables import Tables, unique_lines, unique_orders

# Each share of an export reads the tables again, so their number is bounded.
LINES_PER_SHARE = 5_000_000
MOST_SHARES = 8


def camel_case(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def _camel(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(camel_case(c)) for c in df.columns])


def city_report_json_export(t: Tables, folder: str, city_filter: str | None = None,
                            sort_direction: str | None = None) -> DataFrame:
    """Write the city report as one JSON object per city
    (``customerCity``, ``numberOfOrders``, ``totalAmountUsd``) and return the
    written lines."""
    write_json_lines(_camel(city_distribution(t, city_filter, sort_direction)), folder)
    return read_json_lines(t.customers.sparkSession, folder)


def order_shares(t: Tables) -> list[Tables]:
    """The tables cut by order id into shares of about equal size, each order with all its lines."""
    n = min(MOST_SHARES, 1 + t.items.count() // LINES_PER_SHARE)
    if n == 1:
        return [t]

    def share(column: str, number: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(n)) == number

    return [replace(t, orders=t.orders.where(share("id", i)), items=t.items.where(share("order_id", i))) for i in range(n)]


def invoice_json_export(t: Tables, folder: str, order_ids=None, search_term: str | None = None) -> DataFrame:
    """Write invoices as one JSON object per line (``orderId``, ``createdAt``,
    ... ``orderTotal``); NULLs are written as JSON null and times keep their
    microseconds. Many orders are written share by share, as the shuffled lines of all would take more disk than
    the invoices."""
    shares = order_shares(t) if order_ids is None or isinstance(order_ids, DataFrame) else [t]
    write_json_shares([_camel(invoice_batch(share, order_ids, search_term)) for share in shares], folder)
    return read_json_lines(t.customers.sparkSession, folder)


def clustered_table_write(t: Tables, folder: str) -> DataFrame:
    """Rewrite order lines (all stored rows) range-partitioned and sorted by
    order id, so each file covers a disjoint order-id range, and list the
    written files with their row count and order-id range."""
    cluster_by(t.items, "order_id").write.mode("errorifexists").parquet(folder)
    written = t.items.sparkSession.read.schema(t.items.schema).parquet(folder)
    return written_files(written, "order_id")


def lookup_table_write(t: Tables, folder: str) -> DataFrame:
    """Write the order lines with their order's customer and time, laid out so that looking up one
    order, customer, product or order time reads few files; returns each file's ranges. Order
    times mostly follow order ids, so three keys lay out all four."""
    orders = unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id", "created_at")
    lines = unique_lines(t.items).join(orders, "order_id", "left").select("id", "order_id", "product_id", "quantity", "customer_id", "created_at")
    lines = lines.checkpoint(eager=True)  # joined once, read for the cuts, the bounds and the write
    cluster_by_all(lines, ["order_id", "customer_id", "product_id"]).write.mode("errorifexists").parquet(folder)
    return written_files(t.items.sparkSession.read.parquet(folder), "order_id", "customer_id", "product_id", "created_at")
