"""Streaming activity metrics over the order stream and the request log.

``hourly_request_counts_stream``: requests per hour and endpoint. Redelivered
request ids are dropped within a one-day watermark; the aggregate has one row
per hour and endpoint (a bounded time span), so the complete result is
republished after each micro-batch.

``daily_revenue_late_stream``: daily revenue of streamed orders with a
lateness limit: the watermark trails the latest order time by
``lateness``. A day's row is written (once, by the exactly-once file sink)
when the watermark passes the day's end; an order of that day arriving
afterwards is dropped. (Spark judges lateness against the previous
micro-batch's watermark, so rows arriving in the batch that closes the day
still count.)

``customer_sessions_stream``: buying sessions (orders of one customer at
most ``gap`` apart). A late order can merge two sessions, so each micro-batch
rebuilds the sessions of the customers it has orders of, and of no others; a
customer's last rebuild counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.sales import order_amounts, valid_orders
from orderlens.operators.sequence import with_previous, with_running_sum
from orderlens.plans.storage import commit_folder, path_exists, read_snapshot, write_snapshot
from orderlens.sources.tables import SCHEMAS, Tables
from orderlens.streaming.common import run_until_caught_up


def _clock_time(col: str) -> F.Column:
    """A time without zone as the instant at which a clock in UTC shows it, whatever the session's
    zone: windows of whole days then are the days of the stored times."""
    at = F.col(col)
    seconds = (F.unix_date(F.to_date(at)).cast("long") * 24 + F.hour(at)) * 3600 + F.minute(at) * 60
    return F.timestamp_micros((seconds * 1_000_000 + F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long"))


def hourly_request_counts_stream(spark: SparkSession, requests: DataFrame, out_root: str) -> DataFrame:
    """Requests per hour and endpoint. Late requests count in their own hour, however late."""
    root = out_root.rstrip("/")
    counts = (requests.dropDuplicates(["request_id"])
              .groupBy(F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("window_start"), "endpoint")
              .agg(F.count(F.lit(1)).alias("n_requests")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select("window_start", "endpoint", "n_requests"), root, "hourly_counts")

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/_checkpoint")
    return read_snapshot(spark, root, "hourly_counts")


def daily_revenue_late_stream(spark: SparkSession, t: Tables, orders: DataFrame, out_root: str,
                              lateness: str = "2 days") -> DataFrame:
    """Per closed day: orders and revenue of the orders that arrived in time."""
    root = out_root.rstrip("/")
    # Computed once for all micro-batches.
    amounts = order_amounts(t).join(valid_orders(t).select("order_id"), "order_id", "left_semi").checkpoint(eager=True)
    timed = (orders.where(F.col("created_at").isNotNull())
             .withColumn("_event_time", _clock_time("created_at"))
             .withWatermark("_event_time", lateness)
             .dropDuplicatesWithinWatermark(["id"])
             .join(amounts.withColumnRenamed("order_id", "id"), "id", "inner"))
    daily = (timed.groupBy(F.window("_event_time", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("amount").cast("decimal(31,2)").alias("revenue"))
             .select(F.date_from_unix_date(F.floor(F.unix_seconds("w.start") / 86_400).cast("int")).alias("day"), "n_orders", "revenue"))
    run_until_caught_up(daily.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{root}/daily"), f"{root}/_checkpoint")
    return spark.read.schema("day date, n_orders bigint, revenue decimal(31,2)").parquet(f"{root}/daily")


def sessionize(orders: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of distinct orders ``(id, customer_id, created_at)``: per
    customer, a new session starts when an order comes more than
    ``gap_seconds`` after the previous one. Both ordered steps (previous
    order, running session number) split a very active customer over
    several tasks."""
    order_cols = ["created_at", "id"]
    with_prev = with_previous(orders, "customer_id", order_cols, ["created_at"])
    micros = F.unix_micros(F.col("created_at").cast("timestamp"))
    prev_micros = F.unix_micros(F.col("previous_created_at").cast("timestamp"))
    flagged = with_prev.withColumn(
        "_new", F.when(F.col("previous_created_at").isNull() | (micros - prev_micros > gap_seconds * 1_000_000), 1)
        .otherwise(0))
    numbered = with_running_sum(flagged, "customer_id", order_cols, "_new", "_session")
    return (numbered.groupBy("customer_id", "_session")
            .agg(F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"),
                 F.count(F.lit(1)).alias("n_orders"))
            .drop("_session"))


def customer_sessions_stream(spark: SparkSession, orders: DataFrame, out_root: str,
                             gap_seconds: int = 30 * 60) -> DataFrame:
    root = out_root.rstrip("/")

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        commit_folder(spark, batch.select("id", "customer_id", "created_at"), f"{root}/received/batch={batch_id}")
        received = spark.read.schema(SCHEMAS["purchase_orders"] + ", batch int").parquet(f"{root}/received")
        touched = received.where(F.col("batch") == batch_id).select(F.col("customer_id").alias("_customer")).distinct()
        orders_of = received.join(touched, F.col("customer_id").eqNullSafe(F.col("_customer")), "left_semi")
        sessions = sessionize(orders_of.select("id", "customer_id", "created_at").dropDuplicates(["id"]), gap_seconds)
        commit_folder(spark, sessions, f"{root}/sessions/batch={batch_id}")

    stream = orders.where(F.col("created_at").isNotNull()).dropDuplicates(["id"])
    run_until_caught_up(stream.writeStream.foreachBatch(rebuild), f"{root}/_checkpoint")
    if not path_exists(spark, f"{root}/sessions"):
        return spark.createDataFrame([], "customer_id bigint, session_start timestamp_ntz, "
                                         "session_end timestamp_ntz, n_orders bigint")
    built = spark.read.parquet(f"{root}/sessions")
    last = built.groupBy(F.col("customer_id").alias("_customer")).agg(F.max("batch").alias("_last"))
    return (built.join(last, F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("batch") == F.col("_last")))
            .select("customer_id", "session_start", "session_end", "n_orders"))
