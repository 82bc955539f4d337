"""Streams fed in several files, stopped and resumed, end where the batch jobs do."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import loading, reports
from orderlens.plans.storage import read_snapshot
from orderlens.streaming.ingest import appended_lines
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming import activity, ingest
from orderlens.streaming import reports as stream_reports
from tests.fixtures import ITEMS, tables


def drop_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream_of(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_city_report_stream_resumes_without_double_counting(spark, tmp_path):
    t = tables(spark)
    src, out = str(tmp_path / "lines"), str(tmp_path / "out")
    drop_file(spark, ITEMS[:4], SCHEMAS["order_items"], src, "part1")
    stream_reports.city_distribution_stream(spark, t, stream_of(spark, "order_items", src), out)
    # The second delivery repeats a line already counted.
    drop_file(spark, ITEMS[3:], SCHEMAS["order_items"], src, "part2")
    result = stream_reports.city_distribution_stream(spark, t, stream_of(spark, "order_items", src), out)
    assert sorted(map(tuple, result.collect()), key=str) == \
        sorted(map(tuple, reports.city_totals(t).collect()), key=str)


def test_quarantine_stream_handles_late_lower_ids(spark, tmp_path):
    items = ITEMS + [(12, 1, 1, 4), (13, 3, 1, None)]
    t = tables(spark, items=items)
    src, out = str(tmp_path / "lines"), str(tmp_path / "out")
    # The higher id of a repeated pair arrives first.
    drop_file(spark, [items[-2], items[-1]], SCHEMAS["order_items"], src, "a")
    ingest.order_line_quarantine_stream(spark, t, stream_of(spark, "order_items", src), out)
    drop_file(spark, items[:-2] + [items[-1]], SCHEMAS["order_items"], src, "b")
    quarantine = ingest.order_line_quarantine_stream(spark, t, stream_of(spark, "order_items", src), out)
    batch = loading.quarantine_bad_rows(t).where(F.col("table_name") == "order_items")
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, batch.collect()))


def test_quarantine_stream_reads_judged_lines_once(spark, tmp_path, monkeypatch):
    given, classify_lines = [], ingest.classify_lines

    def noted(items, orders, products):
        given.append(items._jdf.queryExecution().optimizedPlan().toString())
        return classify_lines(items, orders, products)

    def last() -> tuple[int, int]:
        plan = ingest.last_judgements(spark, out)._jdf.queryExecution().executedPlan().toString()
        return plan.count("FileScan"), plan.count("Exchange")

    monkeypatch.setattr(ingest, "classify_lines", noted)
    src, out = str(tmp_path / "lines"), str(tmp_path / "out")
    # Made-up lines without an id, an order or a product, and one that comes twice in a delivery.
    odd = [(None, 1, 1, 1), (20, None, 1, 1), (21, 2, None, 1), (22, 3, 2, 0), (22, 3, 2, 0)]
    t = tables(spark, items=ITEMS + odd)
    drop_file(spark, ITEMS[:4] + odd, SCHEMAS["order_items"], src, "a")
    ingest.order_line_quarantine_stream(spark, t, stream_of(spark, "order_items", src), out)
    assert "Join" not in given[0]
    assert last() == (1, 0)
    drop_file(spark, ITEMS[4:] + odd, SCHEMAS["order_items"], src, "b")
    quarantine = ingest.order_line_quarantine_stream(spark, t, stream_of(spark, "order_items", src), out)
    assert "Join" in given[1]
    assert last() == (1, 1)
    batch = loading.quarantine_bad_rows(t).where("table_name = 'order_items' AND id IS NOT NULL")
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, batch.collect()))
    clean = read_snapshot(spark, out, "clean_lines")
    assert sorted(map(tuple, clean.collect())) == sorted(ITEMS)


def test_inbox_stream_applies_batches_in_order_once(spark, tmp_path):
    t = tables(spark)
    T = dt.datetime(2025, 1, 1)
    schema = SCHEMAS["order_item_inbox"]
    src, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    drop_file(spark, [(1, None, 3, 2, 2, T), (1, None, 3, 2, 2, T)], schema, src, "b1")
    ingest.inbox_append_stream(spark, t, stream_of(spark, "order_item_inbox", src), out)
    # Batch 2 repeats batch 1's pair (now taken), adds a new line, and batch 1 is resent.
    drop_file(spark, [(2, None, 3, 2, 5, T), (2, None, 4, 1, 1, T)], schema, src, "b2")
    drop_file(spark, [(1, None, 3, 2, 2, T)], schema, src, "b1-again")
    ingest.inbox_append_stream(spark, t, stream_of(spark, "order_item_inbox", src), out)
    rows = sorted((r.batch_no, r.order_id, r.product_id, r.quantity) for r in appended_lines(spark, out).collect())
    assert rows == [(1, 3, 2, 2), (2, 4, 1, 1)]


def test_invoice_request_stream_answers_each_request_once(spark, tmp_path):
    t = tables(spark)
    T = dt.datetime(2025, 1, 1)
    schema = SCHEMAS["api_requests"]
    src, out = str(tmp_path / "req"), str(tmp_path / "out")
    first = [(1, T, "invoice", 1, "disk", None, None), (2, T, "orders_distribution", None, None, None, None)]
    drop_file(spark, first, schema, src, "r1")
    stream_reports.invoice_requests_stream(spark, t, stream_of(spark, "api_requests", src), out)
    drop_file(spark, [(3, T, "invoice", 3, None, None, None), first[0]], schema, src, "r2")
    answers = stream_reports.invoice_requests_stream(spark, t, stream_of(spark, "api_requests", src), out)
    got = sorted((r.request_id, r.product_name, r.order_total) for r in answers.collect())
    assert got == [(1, "Disk 10", Decimal("20.35")), (1, "Disk 2", Decimal("20.35")), (3, "Disk 2", Decimal("10.10"))]


def test_sessions_include_late_orders(spark, tmp_path):
    schema = SCHEMAS["purchase_orders"]
    base = dt.datetime(2025, 3, 1, 10, 0)
    src, out = str(tmp_path / "orders"), str(tmp_path / "out")
    drop_file(spark, [(1, 7, base), (2, 7, base + dt.timedelta(minutes=50)), (5, 8, None)], schema, src, "o1")
    activity.customer_sessions_stream(spark, stream_of(spark, "purchase_orders", src), out)
    # A late order 25 minutes after the first joins both into one session.
    drop_file(spark, [(3, 7, base + dt.timedelta(minutes=25)), (1, 7, base)], schema, src, "o2")
    sessions = activity.customer_sessions_stream(spark, stream_of(spark, "purchase_orders", src), out)
    assert [tuple(r) for r in sessions.collect()] == [(7, base, base + dt.timedelta(minutes=50), 3)]


def test_hourly_counts_equal_batch_counts(spark, tmp_path):
    schema = SCHEMAS["api_requests"]
    base = dt.datetime(2025, 5, 1, 9, 15)
    rows = [(i, base + dt.timedelta(minutes=20 * i), "invoice" if i % 2 else "orders_distribution", None, None,
             None, None) for i in range(1, 12)]
    src, out = str(tmp_path / "req"), str(tmp_path / "out")
    drop_file(spark, rows[:6], schema, src, "a")
    drop_file(spark, rows[4:], schema, src, "b")
    got = activity.hourly_request_counts_stream(spark, stream_of(spark, "api_requests", src), out)
    expected = (spark.createDataFrame(rows, schema)
                .groupBy(F.date_trunc("hour", F.col("requested_at").cast("timestamp")).cast("timestamp_ntz")
                         .alias("window_start"), "endpoint").count())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_late_requests_are_counted_in_their_own_hour(spark, tmp_path):
    # Made-up log: each file is nine days older than the one before.
    log = [(i, dt.datetime(2025, 3, 28, 12) - dt.timedelta(days=9 * i), "invoice", None, None, None, None) for i in range(3)]
    source = str(tmp_path / "log")
    for row in log:
        spark.createDataFrame([row], SCHEMAS["api_requests"]).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(SCHEMAS["api_requests"]).option("maxFilesPerTrigger", 1).parquet(source)
    counts = activity.hourly_request_counts_stream(spark, stream, str(tmp_path / "counts")).collect()
    assert sorted(r.window_start for r in counts) == sorted(r[1] for r in log)


def test_inbox_batch_in_several_files_is_applied_whole(spark, tmp_path):
    # Made-up inbox: one batch in three files, the last of which repeats the first.
    t, at = tables(spark), dt.datetime(2025, 1, 1)
    rows = [(1, None, 1, 5, 1, at), (1, 900, 2, 1, 2, at), (1, None, 1, 5, 1, at)]
    source, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    for row in rows:
        spark.createDataFrame([row], SCHEMAS["order_item_inbox"]).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(SCHEMAS["order_item_inbox"]).option("maxFilesPerTrigger", 1).parquet(source)
    appended = ingest.inbox_append_stream(spark, t, stream, out).collect()
    assert spark.read.parquet(f"{out}/handled").count() == 2
    assert len(appended) + spark.read.parquet(f"{out}/rejected").count() == 2
    assert all(r.id == 900 or r.id > ingest.GENERATED_IDS for r in appended)


def test_inbox_batches_of_one_delivery_are_settled_in_order(spark, tmp_path):
    # Made-up inbox: batch 2 loses its pair to batch 1, so batch 3 may take its line id.
    t, at = tables(spark), dt.datetime(2025, 1, 1)
    rows = [(1, 901, 3, 2, 1, at), (2, 902, 3, 2, 2, at), (3, 902, 4, 1, 3, at), (4, 902, 4, 1, 4, at), (5, None, 4, 2, 0, at)]
    source, out = str(tmp_path / "inbox"), str(tmp_path / "out")
    drop_file(spark, rows, SCHEMAS["order_item_inbox"], source, "all")
    appended = ingest.inbox_append_stream(spark, t, stream_of(spark, "order_item_inbox", source), out)
    assert sorted((r.batch_no, r.id) for r in appended.collect()) == [(1, 901), (3, 902)]
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert {r.batch_no: sorted(r.reasons) for r in rejected} == {2: ["pair_exists"], 4: ["line_id_exists", "pair_exists"], 5: ["quantity_below_1"]}
    # All batches of a delivery are committed as one.
    assert [p.name for p in (tmp_path / "out" / "appended").iterdir() if p.is_dir()] == ["part=0"]


def test_line_streams_keep_no_state_of_ids(spark, tmp_path):
    t = tables(spark)
    source = str(tmp_path / "lines")
    drop_file(spark, ITEMS, SCHEMAS["order_items"], source, "all")
    for run in (stream_reports.city_distribution_stream, ingest.order_line_quarantine_stream):
        out = tmp_path / run.__name__
        run(spark, t, stream_of(spark, "order_items", source), str(out))
        assert not (out / "_checkpoint" / "state").exists()
