"""Each integrity rule finds a planted violation, and only that one."""

from decimal import Decimal

import pytest

from orderlens.operators import integrity, loading
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, tables


def violations(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_tables_have_no_violations(spark):
    assert violations(integrity.integrity_report(tables(spark))) == []


def test_not_null(spark):
    customers = [c if c[0] != 2 else (2, "Bo", "Birch", None, c[4]) for c in CUSTOMERS]
    t = tables(spark, customers=customers)
    assert violations(integrity.check_not_null(t)) == [("customers", "not_null:email", "2", 1)]


def test_primary_key_counts_every_stored_row(spark):
    t = tables(spark, products=PRODUCTS + [PRODUCTS[3], PRODUCTS[3]])
    assert violations(integrity.check_primary_key(t)) == [("products", "primary_key", "4", 3)]


def test_unique_email_is_exact_text(spark):
    customers = CUSTOMERS + [(7, "Gil", "Gum", "a@example.com", "{}"), (8, "Hal", "Hay", "A@example.com", "{}")]
    t = tables(spark, customers=customers)
    assert violations(integrity.check_unique(t)) == [("customers", "unique:email", "a@example.com", 2)]


def test_unique_pairs_ignore_redeliveries(spark):
    items = ITEMS + [(10, 1, 2, 7), ITEMS[0]]
    t = tables(spark, items=items)
    assert violations(integrity.check_unique(t)) == [("order_items", "unique:order_id,product_id", "1,2", 2)]


def test_ranges(spark):
    products = [p if p[0] != 3 else (3, "Storage Box", "Home", Decimal("-0.01")) for p in PRODUCTS]
    items = [i if i[0] != 7 else (7, 4, 3, 0) for i in ITEMS]
    t = tables(spark, products=products, items=items)
    assert violations(integrity.check_ranges(t)) == [("order_items", "check:quantity>0", "7", 1),
                                                    ("products", "check:price>=0", "3", 1)]


def test_foreign_keys(spark):
    orders = ORDERS + [(8, 42, None)]
    items = ITEMS + [(10, 77, 1, 1), (11, 1, 55, 1), (12, 1, None, 1)]
    t = tables(spark, orders=orders, items=items)
    assert violations(integrity.check_foreign_keys(t)) == [
        ("order_items", "foreign_key:order_id", "77", 1),
        ("order_items", "foreign_key:product_id", "55", 1),
        ("purchase_orders", "foreign_key:customer_id", "42", 1)]


@pytest.mark.parametrize("details", ["{bad", '{"city": "A"} tail', "[1, 2]", "{'city': 'A'}", '"text"',
                                     '{"city": "A"}{"city": "B"}'])
def test_types_flags_text_that_is_not_one_object(spark, details):
    customers = [c if c[0] != 4 else (4, "Di", "Dale", "d@example.com", details) for c in CUSTOMERS]
    assert violations(integrity.check_types(tables(spark, customers=customers))) == \
        [("customers", "type:details", "4", 1)]


@pytest.mark.parametrize("details", ["{}", ' {"city": "A", "city": "B"} ', '{"x": {"y": [1]}}'])
def test_types_accepts_objects(spark, details):
    customers = [c if c[0] != 4 else (4, "Di", "Dale", "d@example.com", details) for c in CUSTOMERS]
    assert violations(integrity.check_types(tables(spark, customers=customers))) == []


def test_report_is_the_union_of_the_rules(spark):
    customers = CUSTOMERS + [(7, "Gil", "Gum", "a@example.com", "{bad")]
    items = ITEMS + [(10, 1, 2, -1)]
    t = tables(spark, customers=customers, items=items)
    parts = []
    for check in (integrity.check_not_null, integrity.check_primary_key, integrity.check_unique,
                  integrity.check_ranges, integrity.check_foreign_keys, integrity.check_types):
        parts += violations(check(t))
    assert violations(integrity.integrity_report(t)) == sorted(parts)
    assert len(parts) == 4


def test_quarantine_cascades_and_keeps_lowest_id(spark):
    customers = CUSTOMERS + [(7, "Gil", "Gum", "a@example.com", "{}")]
    products = [p if p[0] != 5 else (5, "adapter", "Cables", None) for p in PRODUCTS]
    orders = ORDERS + [(8, 7, None), (9, 99, None)]
    items = ITEMS + [(10, 8, 1, 1), (11, 9, 1, 1), (12, 1, 1, 4), (13, 3, 1, None), (14, 3, 1, 2)]
    t = tables(spark, customers=customers, products=products, orders=orders, items=items)
    rows = violations(loading.quarantine_bad_rows(t))
    assert rows == sorted([
        ("customers", 7, "email_repeated"),
        ("products", 5, "price_null"),
        ("purchase_orders", 8, "customer_missing"),
        ("purchase_orders", 9, "customer_missing"),
        ("order_items", 5, "product_missing"),
        ("order_items", 10, "order_missing"),
        ("order_items", 11, "order_missing"),
        ("order_items", 12, "pair_repeated"),
        ("order_items", 13, "quantity_null"),
        ("order_items", 13, "pair_repeated"),
        ("order_items", 14, "pair_repeated"),
    ])


def test_quarantine_is_written_with_the_rejected_rows(spark, tmp_path):
    from orderlens.plans.storage import read_snapshot

    t = tables(spark, items=[*ITEMS, (10, 1, 2, 0)])
    listed = loading.write_quarantine(t, str(tmp_path))
    assert violations(listed) == violations(loading.quarantine_bad_rows(t))
    stored = read_snapshot(spark, str(tmp_path), "quarantine").where("id = 10 AND reason = 'quantity_below_1'").first()
    assert '"quantity":0' in stored.row_json


def test_load_publishes_clean_tables_and_counts(spark, tmp_path):
    from orderlens.plans.storage import read_snapshot

    items = ITEMS + [ITEMS[0], (10, 1, 2, 0)]
    t = tables(spark, items=items)
    root = str(tmp_path / "clean")
    counts = {r.table_name: (r.rows_read, r.rows_kept, r.rows_rejected)
              for r in loading.load_order_tables(t, root).collect()}
    assert counts["order_items"] == (11, 9, 1)
    assert counts["customers"] == (6, 6, 0)
    again = {r.table_name: (r.rows_read, r.rows_kept, r.rows_rejected)
             for r in loading.load_order_tables(t, root).collect()}
    assert again == counts
    assert read_snapshot(spark, root, "order_items").count() == 9
    ranges = (read_snapshot(spark, root, "order_items").selectExpr("_metadata.file_path AS f", "order_id")
              .groupBy("f").agg({"order_id": "min"}).count())
    assert ranges >= 1
