"""Synthetic data follows its formulas and answers the example requests the reports are built for."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import generate as gen
from orderlens.operators import integrity, reports
from orderlens.sources.tables import Tables


@pytest.fixture(scope="module")
def seeded(spark):
    return Tables(customers=gen.gen_customers(spark), products=gen.gen_products(spark),
                  orders=gen.gen_orders(spark), items=gen.gen_order_items(spark).cache())


def test_first_rows_take_the_second_list_entries(spark):
    c = gen.gen_customers(spark, 3).orderBy("id").collect()
    assert (c[0].first_name, c[0].last_name, c[0].email) == ("Jane", "Johnson", "customer1@example.com")
    assert json.loads(c[0].details) == {"country": "Latvia", "city": "Kaunas", "zip_code": 10001,
                                        "phone": "+37060000001"}
    p = gen.gen_products(spark, 2).orderBy("id").collect()
    assert (p[0].name, p[0].category, p[0].price) == ("Smartphone 1", "Computers", Decimal("11.00"))
    o = gen.gen_orders(spark, 2, 10000, dt.datetime(2025, 6, 1)).orderBy("id").collect()
    assert (o[0].customer_id, o[0].created_at) == (2, dt.datetime(2025, 5, 31))


def test_line_counts_and_fixed_slots(seeded):
    items = seeded.items
    assert items.count() == 5_050_000
    first = items.where("order_id = 1").orderBy("id").collect()
    assert [(r.product_id, r.quantity) for r in first] == [(3, 2), (4, 3)]
    per_order = items.groupBy("order_id").count()
    assert per_order.where(F.col("count") != (F.col("order_id") % 100) + 1).count() == 0
    assert items.groupBy("order_id", "product_id").count().where("count > 1").count() == 0
    assert items.select("id").distinct().count() == 5_050_000


def test_same_seed_same_rows_at_any_partitioning(spark):
    a = gen.gen_order_items(spark, 2000, 300, seed=5, partitions=3)
    b = gen.gen_order_items(spark, 2000, 300, seed=5, partitions=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = gen.gen_order_items(spark, 2000, 300, seed=6)
    assert a.exceptAll(c).count() > 0


def test_generated_data_passes_integrity(spark):
    t = Tables(customers=gen.gen_customers(spark, 500), products=gen.gen_products(spark, 300),
               orders=gen.gen_orders(spark, 3000, 500), items=gen.gen_order_items(spark, 3000, 300))
    assert integrity.integrity_report(t).count() == 0


def test_invoice_1(seeded):
    rows = reports.invoice(seeded, 1).collect()
    assert [(r.product_name, r.product_category, r.quantity, r.unit_price) for r in rows] == [
        ("Headphones 3", "Accessories", 2, Decimal("13.00")), ("Mouse 4", "Audio", 3, Decimal("14.00"))]
    assert (rows[0].customer_name, rows[0].customer_city, rows[0].customer_country) == \
        ("Michael Williams", "Klaipeda", "Estonia")
    assert rows[0].order_total == Decimal("68.00")
    assert reports.invoice(seeded, 1, "storage").count() == 0


def test_invoice_3_storage(seeded):
    rows = reports.invoice(seeded, 3).collect()
    assert [r.line_total for r in rows] == [Decimal("30.00"), Decimal("48.00"), Decimal("68.00"), Decimal("90.00")]
    assert rows[0].order_total == Decimal("236.00")
    assert reports.invoice(seeded, 3, "laptop").count() == 0
    kept = reports.invoice(seeded, 3, "storage").collect()
    assert [(r.product_name, r.order_total) for r in kept] == [("Monitor 6", Decimal("48.00"))]


def test_example_requests_on_seed_data(seeded):
    inv = reports.invoice(seeded, 45).collect()
    assert len(inv) == 46 and inv[0].customer_name == "Robert Miller"
    assert reports.invoice(seeded, 999999).count() == 0
    storage = {(r.product_name, r.quantity, r.unit_price) for r in reports.invoice(seeded, 45, "Storage").collect()}
    assert {("Charger 56", 11, Decimal("66.00")), ("Monitor 66", 21, Decimal("76.00"))} <= storage
    report = reports.city_distribution(seeded).collect()
    assert len(report) == 20 and {r.number_of_orders for r in report} == {5000}
    assert len(reports.city_distribution(seeded, None, "asc").collect()) == 20
    vilnius = reports.city_distribution(seeded, "Vilnius").collect()
    assert [(r.customer_city, r.number_of_orders) for r in vilnius] == [("Vilnius", 5000)]
