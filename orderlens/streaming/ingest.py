"""Streaming ingestion: inbox appends and order-line validation.

``inbox_append_stream``: inbox rows stream in, and each micro-batch is applied as if its inbox
batches came one after the other in ``batch_no`` order. All of them are judged together against the
order lines as they stand; then only rows that claim a line id or pair of another batch are settled
in order. Accepted rows get ids above every id used so far, and accepted and rejected rows are
committed under ``part=<n>`` folders. A part whose folder exists was applied before and is
skipped, so restarts and resent batches append nothing twice.

``order_line_quarantine_stream``: order lines stream in. The repeated-pair rule depends on the
lowest passing id of an order and product, which a late line can change, so
each micro-batch judges its own lines and earlier ones of the same pairs; a
line's last judgement counts. A redelivered line has its first copy's pair, so it is
judged together with it, and the stream needs no memory of the ids it saw. Clean lines and the quarantine are published
together when the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.loading import classify_customers, classify_lines, classify_orders, classify_products
from orderlens.operators.maintenance import GENERATED_IDS, INBOX_COLUMNS, LINE_COLUMNS, ROWS_PER_BUCKET, judge_inbox
from orderlens.plans.storage import commit_folder, entry_numbers, path_exists, read_snapshot, write_snapshots
from orderlens.sources.tables import SCHEMAS, Tables
from orderlens.streaming.common import run_until_caught_up

APPENDED_SCHEMA = "id bigint, order_id bigint, product_id bigint, quantity int, batch_no int"


def appended_lines(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, f"{root}/appended"):
        return spark.createDataFrame([], APPENDED_SCHEMA)
    return spark.read.schema(APPENDED_SCHEMA).parquet(f"{root}/appended").select(*LINE_COLUMNS, "batch_no")


def settle_in_order(judged: DataFrame) -> DataFrame:
    """Add the reasons that come from other batches to rows judged batch by batch.

    Of the rows that claim one line id or one pair of order and product, the first acceptable one in
    ``batch_no`` order gets it. A row that is first in all its claims is accepted, which rules
    out the others with such a claim; this repeats until every row is settled, mostly after
    one or two rounds."""
    rows = judged.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    claim = F.explode(F.array(F.struct(F.lit("line_id_exists").alias("reason"), F.col("line_id").alias("a"), F.lit(0).cast("bigint").alias("b")),
                              F.struct(F.lit("pair_exists").alias("reason"), F.col("order_id").alias("a"), F.col("product_id").alias("b"))))
    claims = (rows.select("_row", "batch_no", (F.size("reasons") == 0).alias("_open"), claim.alias("_claim"))
              .select("_row", "batch_no", "_open", "_claim.*").where("a IS NOT NULL AND b IS NOT NULL"))
    # Only claims that several batches make need an order.
    same = Window.partitionBy("reason", "a", "b")
    shared = claims.withColumn("_batches", F.count("*").over(same)).where("_batches > 1").drop("_batches")
    shared = shared.withColumn("_won", F.lit(False)).checkpoint(eager=True)
    while not shared.where("_open").isEmpty():
        first = F.col("batch_no") == F.min(F.when(F.col("_open"), F.col("batch_no"))).over(same)
        row = Window.partitionBy("_row")
        shared = (shared.withColumn("_wins", F.col("_open") & F.min(F.coalesce(first, F.lit(False))).over(row))
                  .withColumn("_taken", F.max("_wins").over(same))
                  .withColumn("_open", F.col("_open") & ~F.max("_taken").over(row))
                  .withColumn("_won", F.col("_won") | F.col("_wins")).drop("_wins", "_taken").checkpoint(eager=True))
    winner = F.min(F.when(F.col("_won"), F.col("batch_no"))).over(same)
    late = (shared.withColumn("_winner", winner).where("_winner < batch_no")
            .groupBy("_row").agg(F.array_sort(F.collect_set("reason")).alias("_late")))
    return (rows.join(late, "_row", "left")
            .withColumn("reasons", F.array_union("reasons", F.coalesce("_late", F.array().cast("array<string>")))).drop("_row", "_late"))


def numbered_by_batch(settled: DataFrame, start_after: int) -> DataFrame:
    """Give settled inbox rows without a line id new ones, rising with ``batch_no``.

    Rows are numbered in their batch, large batches in parts as in :func:`with_new_ids`, and each batch
    starts after the last id that an earlier one accepted."""
    missing = F.col("line_id").isNull()
    batches = settled.groupBy("batch_no").agg((F.floor(F.count("*") / ROWS_PER_BUCKET) + 1).alias("_buckets"))
    rows = (settled.where(missing).join(batches, "batch_no")
            .withColumn("_bucket", F.pmod(F.xxhash64(*INBOX_COLUMNS), F.col("_buckets"))))
    before = Window.partitionBy("batch_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("batch_no", "_bucket").agg(F.count("*").alias("_size"))
               .select("batch_no", "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("batch_no", "_bucket").orderBy(*INBOX_COLUMNS)
    rows = (rows.join(offsets, ["batch_no", "_bucket"])
            .withColumn("_number", F.col("_offset") + F.row_number().over(within)).checkpoint(eager=True))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)  # one row per batch
    starts = (rows.groupBy("batch_no").agg(F.coalesce(F.max(F.when(F.size("reasons") == 0, F.col("_number"))), F.lit(0)).alias("_used"))
              .select("batch_no", F.coalesce(F.sum("_used").over(earlier), F.lit(0)).alias("_start")))
    new = rows.join(starts, "batch_no").withColumn("line_id", F.lit(start_after) + F.col("_start") + F.col("_number"))
    return settled.where(~missing).unionByName(new.select(*settled.columns))


def apply_inbox_part(spark: SparkSession, t: Tables, rows: DataFrame, root: str, part: int = 0) -> bool:
    """Judge the inbox rows that came as delivery ``part`` and commit them.

    A batch may come in several parts and be sent again: only rows that an earlier part brought
    already are skipped. Returns False when this part was already applied."""
    place = f"part={part}"
    if path_exists(spark, f"{root}/appended/{place}"):
        return False
    current = t.items.select(*LINE_COLUMNS).unionByName(appended_lines(spark, root).select(*LINE_COLUMNS))
    distinct_rows = rows.select(*INBOX_COLUMNS).distinct()
    if path_exists(spark, f"{root}/handled"):
        handled = spark.read.schema(distinct_rows.schema).parquet(f"{root}/handled")
        distinct_rows = distinct_rows.subtract(handled.where(F.col("part") != part).select(*INBOX_COLUMNS))
    distinct_rows = distinct_rows.checkpoint(eager=True)
    start = max(GENERATED_IDS, current.agg(F.max("id")).first()[0] or 0, distinct_rows.agg(F.max("line_id")).first()[0] or 0)
    settled = settle_in_order(judge_inbox(distinct_rows, current, t.orders, t.products, ["batch_no"])).checkpoint(eager=True)
    numbered = numbered_by_batch(settled, start).checkpoint(eager=True)
    accepted = numbered.where(F.size("reasons") == 0).select(
        F.col("line_id").alias("id"), "order_id", "product_id", "quantity", "batch_no")
    commit_folder(spark, numbered.where(F.size("reasons") > 0), f"{root}/rejected/{place}")
    commit_folder(spark, distinct_rows, f"{root}/handled/{place}")
    return commit_folder(spark, accepted, f"{root}/appended/{place}")


def inbox_append_stream(spark: SparkSession, t: Tables, inbox: DataFrame, out_root: str) -> DataFrame:
    """Apply streamed inbox batches in ``batch_no`` order; returns all appended lines."""
    root = out_root.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that the rest runs as ordinary jobs of the caller's session.
        commit_folder(spark, batch.select(*INBOX_COLUMNS), f"{root}/received/part={batch_id}")
        apply_inbox_part(spark, t, spark.read.schema(SCHEMAS["order_item_inbox"]).parquet(f"{root}/received/part={batch_id}"), root, batch_id)

    run_until_caught_up(inbox.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    return appended_lines(spark, root)


def last_judgements(spark: SparkSession, root: str) -> DataFrame:
    """The judged lines under ``root``, each with its reasons in the last batch that judged it."""
    judged = spark.read.parquet(f"{root}/judged").where("id IS NOT NULL")
    if len(entry_numbers(spark, f"{root}/judged", "batch=")) == 1:
        return judged
    return judged.withColumn("_last", F.max("batch").over(Window.partitionBy("id"))).where("batch = _last").drop("_last")


def order_line_quarantine_stream(spark: SparkSession, t: Tables, lines: DataFrame, out_root: str) -> DataFrame:
    """Validate streamed order lines; returns the quarantine ``(table_name, id, reason)``.

    Lines are judged against customers, orders and products as they stand when the lines arrive."""
    root = out_root.rstrip("/")
    # The static parents are classified once per run, not once per micro-batch.
    customers = classify_customers(t.customers)
    products = classify_products(t.products).checkpoint(eager=True)
    orders = classify_orders(t.orders, customers).checkpoint(eager=True)

    def validate(batch: DataFrame, batch_id: int) -> None:
        commit_folder(spark, batch.select(*LINE_COLUMNS), f"{root}/received/batch={batch_id}")
        received = spark.read.schema(SCHEMAS["order_items"] + ", batch int").parquet(f"{root}/received")
        affected = received.where(F.col("batch") == batch_id).select(*LINE_COLUMNS)
        if batch_id > 0:  # the first batch has no earlier lines to judge again
            pairs = affected.select("order_id", "product_id").distinct()
            earlier = received.where(F.col("batch") < batch_id).join(pairs, ["order_id", "product_id"], "left_semi")
            affected = affected.unionByName(earlier.select(*LINE_COLUMNS))
        commit_folder(spark, classify_lines(affected, orders, products), f"{root}/judged/batch={batch_id}")

    run_until_caught_up(lines.writeStream.foreachBatch(validate), f"{root}/_checkpoint")
    if not path_exists(spark, f"{root}/judged"):
        return spark.createDataFrame([], "table_name string, id bigint, reason string")
    last = last_judgements(spark, root)
    write_snapshots({"clean_lines": last.where(F.size("reasons") == 0).select(*LINE_COLUMNS),
                     "quarantine": last.select(F.lit("order_items").alias("table_name"), "id", F.explode("reasons").alias("reason"))},
                    root, {"clean_lines": "order_id"})
    return read_snapshot(spark, root, "quarantine")
