"""Data-quality views: spelling variants, email conflicts, redeliveries and
the cross-check between the two reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from orderlens.functions.json_fields import detail_field
from orderlens.operators.reports import city_totals, invoice_lines
from orderlens.sources.tables import Tables


@pandas_udf(StringType())
def city_key(city: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, lower case (Spark has no built-in
    Unicode normalisation)."""
    return city.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def city_name_variants(t: Tables) -> DataFrame:
    """City keys spelled two or more ways across customers.

    Customers are first counted per exact spelling, so the Python key
    function only sees one row per distinct spelling."""
    per_spelling = (t.customers.select(detail_field("details", "city").alias("city"))
                    .where(F.col("city").isNotNull())
                    .groupBy("city").agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.withColumn("city_key", city_key("city"))
            .groupBy("city_key")
            .agg(F.array_sort(F.collect_list("city")).alias("variants"),
                 F.sum("n").cast("bigint").alias("n_customers"))
            .where(F.size("variants") >= 2))


def normalized_email(col: str = "email"):
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def customer_email_conflicts(t: Tables) -> DataFrame:
    """Emails shared by several customers once case and outer white space are ignored."""
    return (t.customers.where(F.col("email").isNotNull())
            .select(normalized_email().alias("normalized_email"), "id").distinct()
            .groupBy("normalized_email")
            .agg(F.count(F.lit(1)).alias("n_customers"),
                 F.array_sort(F.collect_list("id")).alias("customer_ids"))
            .where(F.col("n_customers") >= 2))


def dedupe_redelivered_rows(t: Tables) -> DataFrame:
    """One row per distinct line id; nothing else is dropped or changed."""
    return t.items.dropDuplicates(["id"]).select("id", "order_id", "product_id", "quantity")


def report_reconciliation(t: Tables) -> DataFrame:
    """Do the invoices of all orders and the city report cover the same
    orders and revenue? One row, computed by one aggregation over both
    sources (no join)."""
    invoices = (invoice_lines(t).groupBy("order_id").agg(F.sum("line_total").alias("amount"))
                .select(F.lit("invoice").alias("src"), F.lit(1).cast("bigint").alias("n"), "amount"))
    report = city_totals(t).select(F.lit("report").alias("src"), F.col("number_of_orders").alias("n"),
                                   F.col("total_amount_usd").alias("amount"))
    both = invoices.unionByName(report)

    def total(src: str, col: str):
        return F.sum(F.when(F.col("src") == src, F.col(col)))

    agg = both.agg(
        F.coalesce(total("invoice", "n"), F.lit(0)).cast("bigint").alias("invoice_orders"),
        total("invoice", "amount").cast("decimal(38,2)").alias("invoice_total"),
        F.coalesce(total("report", "n"), F.lit(0)).cast("bigint").alias("report_orders"),
        total("report", "amount").cast("decimal(38,2)").alias("report_total"))
    return agg.withColumn("match", (F.col("invoice_orders") == F.col("report_orders"))
                          & F.col("invoice_total").eqNullSafe(F.col("report_total")))
