"""What changed in the city report: by day as rows were added and deleted, and by month and cause."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.maintenance import INBOX_COLUMNS, MAX_BROADCAST_KEYS, judge_inbox
from orderlens.operators.reports import CITY_TOTAL_TYPE
from orderlens.operators.sales import customer_places, line_amount, priced_items, sold_orders
from orderlens.plans.joins import bounded_broadcast
from orderlens.plans.storage import write_snapshot
from orderlens.sources.tables import Tables, unique_orders

# Figures that can be added and taken away again. A total is null only while no line has an
# amount, so lines with one are counted too.
FIGURES = ["orders", "valued_lines", "amount"]


def _order_figures(t: Tables) -> DataFrame:
    """Per order with a priced line: its lines with an amount, and their sum."""
    return priced_items(t).groupBy("order_id").agg(*_line_sums())


def _line_sums() -> list:
    return [F.count("amount").alias("valued_lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast(CITY_TOTAL_TYPE).alias("amount")]


def _order_cities(t: Tables) -> DataFrame:
    return (unique_orders(t.orders).select(F.col("id").alias("order_id"), "customer_id")
            .join(customer_places(t.customers), "customer_id").select("order_id", "customer_city"))


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("valued_lines").alias("valued_lines"),
                                   F.sum("amount").cast(CITY_TOTAL_TYPE).alias("amount"))


def city_figures(t: Tables) -> DataFrame:
    """``FIGURES`` of every ``customer_city``, from all order lines."""
    return _summed(_order_figures(t).join(_order_cities(t), "order_id").withColumn("orders", F.lit(1).cast("bigint")), "customer_city")


def city_figure_changes(t: Tables, inbox: DataFrame, requests: DataFrame) -> DataFrame:
    """By ``day`` and ``customer_city``, what waiting lines add to ``FIGURES`` and deleted orders take away.

    Of the stored lines only those of orders that gain a line or are deleted are priced."""
    judged = judge_inbox(inbox.select(*INBOX_COLUMNS).distinct(), t.items, t.orders, t.products)
    deleted = (requests.where("target = 'order' AND order_id IS NOT NULL").groupBy("order_id")
               .agg(F.to_date(F.min("requested_at")).alias("gone")))
    prices = t.products.select(F.col("id").alias("product_id"), "price")
    # Lines for an order that is gone by the end of their day show in no report.
    added = (judged.where(F.size("reasons") == 0).select("order_id", "product_id", "quantity", F.to_date("received_at").alias("day"))
             .join(deleted, "order_id", "left").where("gone IS NULL OR day < gone").join(prices, "product_id")
             .withColumn("amount", line_amount()).groupBy("order_id", "day").agg(*_line_sums()).checkpoint(eager=True))
    touched = bounded_broadcast(added.select("order_id").union(deleted.select("order_id")).distinct(), MAX_BROADCAST_KEYS)
    stored = _order_figures(replace(t, items=t.items.join(touched, "order_id", "left_semi")))
    # The state of each touched order in steps: as stored (no day), then day by day.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy(F.col("day").asc_nulls_first())) == 1
    steps = (stored.withColumn("day", F.lit(None).cast("date")).unionByName(added)
             .withColumn("orders", first.cast("bigint")).checkpoint(eager=True))
    lost = _summed(steps, "order_id").join(deleted, "order_id").select(
        "order_id", F.col("gone").alias("day"), *[(-F.col(c)).cast(steps.schema[c].dataType).alias(c) for c in FIGURES])
    changes = steps.where("day IS NOT NULL").unionByName(lost)
    return _summed(changes.join(_order_cities(t), "order_id"), "day", "customer_city")


def city_report_history(t: Tables, inbox: DataFrame, requests: DataFrame, out_root: str,
                        stored: DataFrame | None = None) -> DataFrame:
    """How the city report changed from day to day while waiting lines were added and orders deleted.

    One row per day and city whose figures differ from the day before. The report after the last
    day is written as ``city_report`` below ``out_root``. ``stored`` takes a report written so
    earlier, over the tables as they are now; without it all order lines are read once."""
    changes = city_figure_changes(t, inbox, requests).checkpoint(eager=True)
    if stored is None:
        start = city_figures(t)
    else:
        start = stored.select("customer_city", F.col("number_of_orders").alias("orders"), "valued_lines",
                              F.coalesce("total_amount_usd", F.lit(0)).cast(CITY_TOTAL_TYPE).alias("amount"))
    states = start.withColumn("day", F.lit(None).cast("date")).unionByName(changes).checkpoint(eager=True)
    total = F.when(F.col("valued_lines") > 0, F.col("amount"))
    write_snapshot(_summed(states, "customer_city").where("orders > 0").select(
        "customer_city", F.col("orders").alias("number_of_orders"), total.alias("total_amount_usd"), "valued_lines"), out_root, "city_report")
    until = Window.partitionBy("customer_city").orderBy(F.col("day").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (states.select("day", "customer_city", F.sum("orders").over(until).alias("number_of_orders"),
                          F.sum("amount").over(until).cast(CITY_TOTAL_TYPE).alias("total_amount_usd"),
                          F.col("orders").alias("orders_change"), F.col("amount").alias("amount_change"))
            .where("day IS NOT NULL AND (orders_change != 0 OR amount_change != 0)"))


def city_revenue_movement(t: Tables) -> DataFrame:
    """Each city's revenue by month, and its change since the month before split by customer: new
    ones, those who came back, those who kept ordering, and those who stopped.

    Orders are first reduced to one row per customer and month. Each such row then counts in its
    own month and, as last month's revenue, in the next."""
    revenue = F.coalesce("amount", F.lit(0)).cast(CITY_TOTAL_TYPE)
    monthly = (sold_orders(t).where("created_at IS NOT NULL")
               .groupBy("customer_id", "customer_city", F.trunc(F.to_date("created_at"), "month").alias("month"))
               .agg(F.sum(revenue).cast(CITY_TOTAL_TYPE).alias("revenue")).checkpoint(eager=True))
    last_month = monthly.agg(F.max("month")).first()[0]
    in_order = Window.partitionBy("customer_id").orderBy("month")
    neighbours = monthly.select("*", F.lag("month").over(in_order).alias("before"), F.lead("month").over(in_order).alias("after"))
    next_month, none = F.add_months("month", 1), F.lit(0).cast(CITY_TOTAL_TYPE)
    own = F.when(F.col("before").isNull(), "new").when(F.add_months("before", 1) == F.col("month"), "kept").otherwise("returned")
    later = F.when(F.col("after") == next_month, "kept").otherwise("lost")
    placed = neighbours.select("customer_city", F.explode(F.array(
        F.struct("month", F.col("revenue").alias("now"), none.alias("previous"), own.alias("cause")),
        F.struct(next_month.alias("month"), none.alias("now"), F.col("revenue").alias("previous"), later.alias("cause")))).alias("m"))

    def total(value, name: str):
        return F.coalesce(F.sum(value), F.lit(0)).cast(CITY_TOTAL_TYPE).alias(name)

    return (placed.select("customer_city", "m.*").where(F.col("month") <= F.lit(last_month)).groupBy("customer_city", "month")
            .agg(total(F.col("now"), "revenue"), total(F.col("previous"), "previous_revenue"),
                 *[total(F.when(F.col("cause") == cause, F.col("now") - F.col("previous")), f"from_{cause}")
                   for cause in ("new", "returned", "kept", "lost")]))
