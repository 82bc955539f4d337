"""The reports kept current from streams.

``stream_city_distribution``: order lines arrive as a stream. Each micro-batch reports on the orders
it touches twice, with the earlier lines only and with its own too, by the batch report; the
difference per city is committed once. So a line id delivered again and an order whose
lines come apart count once, and no id is held in memory. The sum of all differences is the current
report, which has one row per city and is published after every micro-batch.

``stream_invoice_requests``: invoice requests are answered per micro-batch
with the batch invoice job and committed to a folder per batch id.

``early_invoice_requests_stream``: a join of two streams finds invoice
requests that came before their order did.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.reports import CITY_REPORT_COLUMNS, CITY_TOTAL_TYPE, answer_invoice_requests, city_totals
from orderlens.plans.storage import commit_folder, path_exists, read_snapshot, write_snapshot
from orderlens.sources.tables import SCHEMAS, Tables
from orderlens.streaming.common import run_until_caught_up

INVOICE_ANSWER_SCHEMA = ("request_id bigint, order_id bigint, created_at timestamp_ntz, customer_name string, "
                         "customer_email string, customer_city string, customer_country string, "
                         "product_name string, product_category string, quantity int, "
                         "unit_price decimal(10,2), line_total decimal(21,2), order_total decimal(31,2)")


def city_distribution_stream(spark: SparkSession, t: Tables, lines: DataFrame, out_root: str) -> DataFrame:
    """Run the streaming city report over everything available in ``lines``
    and return the current report (also published under ``out_root``)."""
    root = out_root.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        commit_folder(spark, batch, f"{root}/received/batch={batch_id}")
        received = spark.read.schema(SCHEMAS["order_items"] + ", batch int").parquet(f"{root}/received")
        new = received.where(F.col("batch") == batch_id).drop("batch")
        if batch_id:
            earlier = (received.where(F.col("batch") < batch_id).drop("batch")
                       .join(new.select("order_id").distinct(), "order_id", "left_semi").select(*new.columns))
            before = city_totals(replace(t, items=earlier)).select("customer_city", -F.col("number_of_orders"), -F.col("total_amount_usd"))
            changes = city_totals(replace(t, items=new.unionByName(earlier))).union(before)
        else:
            changes = city_totals(replace(t, items=new))
        commit_folder(spark, changes, f"{root}/changes/batch={batch_id}")
        report = (spark.read.parquet(f"{root}/changes").where(F.col("batch") <= batch_id).groupBy("customer_city")
                  .agg(F.sum("number_of_orders").alias("number_of_orders"),
                       F.sum("total_amount_usd").cast(CITY_TOTAL_TYPE).alias("total_amount_usd")))
        write_snapshot(report.select(*CITY_REPORT_COLUMNS), root, "city_report")

    run_until_caught_up(lines.writeStream.foreachBatch(update), f"{root}/_checkpoint")
    return read_snapshot(spark, root, "city_report")


def invoice_requests_stream(spark: SparkSession, t: Tables, requests: DataFrame, out_root: str) -> DataFrame:
    """Answer invoice requests as they arrive; each micro-batch's answers are
    committed once to ``<out_root>/answers/batch=<id>``."""
    root = out_root.rstrip("/")
    # A redelivered request is answered once, and a late one is answered too: without a
    # watermark the state keeps every request id.
    invoice_requests = requests.where(F.col("endpoint") == "invoice").dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        commit_folder(spark, answer_invoice_requests(t, batch), f"{root}/answers/batch={batch_id}")

    run_until_caught_up(invoice_requests.writeStream.foreachBatch(answer), f"{root}/_checkpoint")
    if not path_exists(spark, f"{root}/answers"):
        return spark.createDataFrame([], INVOICE_ANSWER_SCHEMA)
    return spark.read.schema(INVOICE_ANSWER_SCHEMA + ", batch int").parquet(f"{root}/answers").drop("batch")


NOTICE_SCHEMA = "request_id bigint, order_id bigint, requested_at timestamp_ntz, arrived_at timestamp_ntz"


def early_invoice_requests_stream(spark: SparkSession, requests: DataFrame, arrivals: DataFrame, out_root: str) -> DataFrame:
    """Match streamed invoice requests with orders that arrive only later; returns all notices.

    Either side waits in the join's state for the other, for as long as it takes, so the state
    holds every request and order id. Each micro-batch's notices are committed once to
    ``<out_root>/notices/batch=<id>``."""
    root = out_root.rstrip("/")
    asked = requests.where("endpoint = 'invoice' AND order_id IS NOT NULL").select("request_id", "order_id", "requested_at")
    arrived = arrivals.dropDuplicates(["id"]).select(F.col("id").alias("arrived_id"), "arrived_at")
    early = (asked.join(arrived, F.expr("order_id = arrived_id AND arrived_at > requested_at"))
             .select("request_id", "order_id", "requested_at", "arrived_at"))

    def notify(batch: DataFrame, batch_id: int) -> None:
        commit_folder(spark, batch, f"{root}/notices/batch={batch_id}")

    run_until_caught_up(early.writeStream.foreachBatch(notify), f"{root}/_checkpoint")
    if not path_exists(spark, f"{root}/notices"):
        return spark.createDataFrame([], NOTICE_SCHEMA)
    return spark.read.schema(NOTICE_SCHEMA + ", batch int").parquet(f"{root}/notices").drop("batch")
