"""Clustered layouts, seeding and catalog declarations."""

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import exports, generate, seeding
from orderlens.plans import storage
from orderlens.plans.storage import read_snapshot, write_snapshots
from orderlens.sources import catalog
from orderlens.sources.tables import SCHEMAS
from orderlens.streaming import activity
from tests.fixtures import tables


def test_clustered_write_gives_disjoint_sorted_files(spark, sf001, tmp_path):
    from orderlens import load_tables

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        t = load_tables(spark, sf001)
        files = sorted(exports.clustered_table_write(t, str(tmp_path / "lines")).collect(),
                       key=lambda r: r.min_order_id)
    finally:
        spark.conf.set(key, "true")
    assert len(files) > 1
    assert sum(r.n_rows for r in files) == t.items.count()
    for a, b in zip(files, files[1:]):
        assert a.max_order_id < b.min_order_id
    written = spark.read.parquet(str(tmp_path / "lines")).select(
        F.col("_metadata.file_path").alias("f"), "order_id", F.monotonically_increasing_id().alias("pos"))
    for f in [r.f for r in written.select("f").distinct().limit(3).collect()]:
        ids = [r.order_id for r in written.where(F.col("f") == f).orderBy("pos").collect()]
        assert ids == sorted(ids)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_a_lookup_by_any_key_reads_few_files(spark, tmp_path, folder):
    from orderlens import load_tables

    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    files = exports.lookup_table_write(t, str(tmp_path / "lines")).collect()
    written = spark.read.parquet(str(tmp_path / "lines"))
    assert sum(r.n_rows for r in files) == t.items.select("id").distinct().count() == written.select("id").distinct().count()
    for key in ("order_id", "customer_id", "product_id", "created_at"):
        ranges = [(r[f"min_{key}"], r[f"max_{key}"]) for r in files if r[f"min_{key}"] is not None]
        values = [r[0] for r in written.select(key).where(f"{key} IS NOT NULL").distinct().collect()]
        read = sum(low <= value <= high for value in values for low, high in ranges)
        assert read <= 0.4 * len(values) * len(files), key


@pytest.mark.parametrize("step", ["_write_text_file", "_rename"])
def test_tables_change_together_or_not_at_all(spark, tmp_path, monkeypatch, step):
    def stop(*_):
        raise OSError("stopped")

    root, read = str(tmp_path), lambda name: read_snapshot(spark, str(tmp_path), name).count()
    write_snapshots({"a": spark.range(1), "b": spark.range(2)}, root)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, step, stop)
        write_snapshots({"a": spark.range(3), "b": spark.range(4)}, root)
    assert (read("a"), read("b")) == (1, 2)
    write_snapshots({"b": spark.range(5)}, root)
    assert (read("a"), read("b")) == (1, 5)


def test_seed_dataset_writes_and_declares_the_tables(spark, tmp_path):
    root = str(tmp_path / "seed")
    counts = {r.table_name: r.n_rows for r in
              seeding.seed_dataset(spark, root, 50, 1000, 300, database="seed_test").collect()}
    assert counts == {"customers": 50, "products": 1000, "orders": 300,
                      "order_items": spark.table("seed_test.order_items").count()}
    assert counts["order_items"] == 300 + sum(i % 100 for i in range(1, 301))
    again = str(tmp_path / "seed2")
    seeding.seed_dataset(spark, again, 50, 1000, 300, database="seed_test2")
    a = read_snapshot(spark, root, "order_items")
    b = read_snapshot(spark, again, "order_items")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_seeded_orders_and_lines_are_laid_out_without_a_shuffle(spark, tmp_path, monkeypatch):
    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" not in plan(storage.cluster_by(generate.gen_orders(spark, 300, partitions=4), "id"))
    assert "Exchange" not in plan(storage.cluster_by(generate.gen_order_items(spark, 300, 1000, partitions=4), "order_id"))
    assert "rangepartitioning(product_id" in plan(storage.cluster_by(generate.gen_order_items(spark, 300, 1000), "product_id"))
    monkeypatch.setattr(seeding, "ORDERS_PER_TASK", 100)
    root = str(tmp_path / "seed")
    seeding.seed_dataset(spark, root, 50, 1000, 350, database="seed_test3")
    for name, key in (("orders", "id"), ("order_items", "order_id")):
        files = sorted(storage.written_files(read_snapshot(spark, root, name), key).collect(), key=lambda r: r[f"min_{key}"])
        assert len(files) == 4
        assert all(a[f"max_{key}"] < b[f"min_{key}"] for a, b in zip(files, files[1:]))


def test_clustering_keeps_null_keys_and_repeated_rows(spark, tmp_path):
    lines = spark.createDataFrame([(4, 2), (1, None), (4, 2), (2, 1), (3, None)], "id bigint, order_id bigint")
    storage.cluster_by(lines, "order_id").write.parquet(str(tmp_path / "lines"))
    written = spark.read.parquet(str(tmp_path / "lines")).collect()
    assert sorted(map(str, written)) == sorted(map(str, lines.collect()))


def test_create_order_tables_declares_types_and_comments(spark, sf0001):
    rows = catalog.create_order_tables(spark, sf0001, database="catalog_test").collect()
    assert len(rows) == 16
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("products", "price")] == "decimal(10,2)"
    assert types[("orders", "created_at")] == "timestamp_ntz"
    comments = {r.table_name: r.table_comment for r in rows}
    assert comments["order_items"] == "Order line items linking orders to products with quantities"
    assert spark.table("catalog_test.orders").count() > 0


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_orders_are_dropped_after_their_day_closed(spark, tmp_path, zone):
    t = tables(spark)
    schema = SCHEMAS["purchase_orders"]
    src, out = str(tmp_path / "orders"), str(tmp_path / "out")
    day = dt.datetime(2024, 7, 1, 23, 30, 0, 5)
    # Orders 1 and 3 arrive on time for 2024-07-01; the stream then moves five days on.
    spark.createDataFrame([(1, 1, day), (3, 2, day)], schema).coalesce(1).write.parquet(f"{src}/a")
    spark.createDataFrame([(7, 6, day + dt.timedelta(days=5))], schema).coalesce(1).write.parquet(f"{src}/b")
    # The next delivery closes and writes 2024-07-01; order 4 of that day arrives after it: dropped.
    spark.createDataFrame([(2, 1, day + dt.timedelta(days=5, hours=1))], schema).coalesce(1).write.parquet(f"{src}/c")
    spark.createDataFrame([(4, 3, day)], schema).coalesce(1).write.parquet(f"{src}/d")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    rows = {r.day: (r.n_orders, r.revenue) for r in activity.daily_revenue_late_stream(spark, t, stream, out).collect()}
    assert rows[dt.date(2024, 7, 1)] == (2, Decimal("33.78"))   # orders 1 (23.68) and 3 (10.10)


def test_json_lines_are_written_compressed(spark, tmp_path):
    rows = exports.invoice_json_export(tables(spark), str(tmp_path / "json"))
    assert rows.count() > 0
    parts = [p.name for p in (tmp_path / "json").iterdir() if p.name.startswith("part-")]
    assert parts and all(name.endswith(".json.gz") for name in parts)


def test_invoices_exported_in_shares_are_whole_and_leave_no_shuffle_files(spark, tmp_path, monkeypatch):
    def shuffled() -> int:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return sum(name.endswith(".data") for folder in disk.localDirsString() for _, _, names in os.walk(folder) for name in names)

    whole = exports.invoice_json_export(tables(spark), str(tmp_path / "whole")).collect()
    monkeypatch.setattr(exports, "LINES_PER_SHARE", 3)
    before = shuffled()
    rows = exports.invoice_json_export(tables(spark), str(tmp_path / "shares")).collect()
    end = time.monotonic() + 20  # executors delete them a little later
    while shuffled() > before and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= before
    assert len(exports.order_shares(tables(spark))) == 4
    assert sorted(r.json for r in rows) == sorted(r.json for r in whole)
    assert (tmp_path / "shares" / "_SUCCESS").exists()
