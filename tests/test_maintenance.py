"""Line ids, inbox appends, defaults and deletions against one-row-at-a-time simulations."""

import datetime as dt
import random

import pytest

from orderlens.operators import maintenance
from orderlens.plans.storage import read_snapshot
from orderlens.sources.tables import SCHEMAS, Tables
from tests.fixtures import tables

INBOX_SCHEMA = SCHEMAS["order_item_inbox"]
T = dt.datetime(2025, 1, 1)


def test_assign_line_ids_keeps_supplied_and_numbers_the_rest(spark):
    t = tables(spark)
    inbox = spark.createDataFrame(
        [(1, None, 1, 5, 1, T), (1, None, 1, 5, 1, T), (1, 40, 2, 1, 2, T), (2, None, 3, 2, 1, T),
         (2, None, 4, 4, 0, T)], INBOX_SCHEMA)
    rows = maintenance.assign_line_ids(inbox, t.items).collect()
    assert len(rows) == 4
    ids = [r.line_id for r in rows]
    assert len(set(ids)) == 4 and 40 in ids
    assert all(i > 40 for i in ids if i != 40)
    again = maintenance.assign_line_ids(inbox, t.items).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_new_ids_do_not_depend_on_partitioning(spark):
    rows = [(b, None, o, p, 1, T) for b in (1, 2) for o in range(1, 40) for p in range(1, 6)]
    a = maintenance.assign_line_ids(spark.createDataFrame(rows, INBOX_SCHEMA).repartition(7),
                                    tables(spark).items)
    b = maintenance.assign_line_ids(spark.createDataFrame(rows, INBOX_SCHEMA).coalesce(1),
                                    tables(spark).items)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_append_rejects_by_rule_and_is_idempotent(spark, tmp_path):
    t = tables(spark)
    inbox = spark.createDataFrame([
        (1, None, 3, 2, 2, T),      # accepted
        (1, None, 3, 2, 2, T),      # identical resend: counts once
        (1, 9, 4, 1, 1, T),         # supplied id already used by a line
        (1, None, 1, 1, 1, T),      # pair already exists
        (1, None, 99, 1, 1, T),     # unknown order
        (2, None, 6, 3, 0, T),      # quantity below one
        (2, 50, 7, 1, 1, T),        # accepted with its supplied id
        (2, None, 7, 2, 1, T),      # pair repeated on two distinct rows: both rejected
        (2, None, 7, 2, 3, T),
    ], INBOX_SCHEMA)
    root = str(tmp_path / "inbox")
    out = sorted((r.order_id, r.product_id, r.quantity, r.batch_no) for r in
                 maintenance.append_inbox_lines(inbox, t.items, t.orders, t.products, root).collect())
    assert out == [(3, 2, 2, 1), (7, 1, 1, 2)]
    ids = {(r.order_id, r.product_id): r.id for r in maintenance.appended_lines(spark, root).collect()}
    assert ids[(7, 1)] == 50 and ids[(3, 2)] > 50
    again = maintenance.append_inbox_lines(inbox, t.items, t.orders, t.products, root).collect()
    assert len(again) == 2


def test_append_takes_the_late_part_of_a_batch(spark, tmp_path):
    t, root = tables(spark), str(tmp_path / "inbox")
    first = spark.createDataFrame([(1, None, 3, 2, 2, T), (1, None, 99, 1, 1, T)], INBOX_SCHEMA)
    late = spark.createDataFrame([(1, None, 3, 2, 2, T), (1, None, 7, 1, 4, T), (1, 77, 7, 2, 1, T), (1, None, 3, 2, 5, T)], INBOX_SCHEMA)
    maintenance.append_inbox_lines(first, t.items, t.orders, t.products, root)
    appended = maintenance.append_inbox_lines(late, t.items, t.orders, t.products, root).collect()
    assert sorted((r.order_id, r.product_id, r.quantity) for r in appended) == [(3, 2, 2), (7, 1, 4), (7, 2, 1)]
    table = maintenance.order_lines(spark, root).collect()
    assert len({r.id for r in table}) == len(table) == t.items.count() + 3
    rejected = spark.read.parquet(f"{root}/rejected").collect()
    assert sorted(r.reasons for r in rejected) == [["order_missing"], ["pair_exists"]]


def test_merging_customers_moves_their_orders_once(spark, tmp_path):
    people = [(1, "A", "A", " A@x\n", "{}"), (2, "B", "B", "a@X", "{}"), (3, "C", "C", " ", "{}"), (4, "D", "D", " ", "{}"), (5, "E", "E", None, "{}")]
    t = tables(spark, customers=people, orders=[(1, 2, T), (1, 2, T), (2, 1, T), (3, 9, None)])
    assert [tuple(r) for r in maintenance.merge_duplicate_customers(t, str(tmp_path)).collect()] == [(2, 1, 1)]
    after = Tables(read_snapshot(spark, str(tmp_path), "customers"), t.products, read_snapshot(spark, str(tmp_path), "orders"), t.items)
    assert sorted(r.id for r in after.customers.collect()) == [1, 3, 4, 5]
    assert sorted((r.id, r.customer_id) for r in after.orders.collect()) == [(1, 1), (1, 1), (2, 1), (3, 9)]
    assert maintenance.merge_duplicate_customers(after, str(tmp_path / "again")).count() == 0


def simulate_deletions(requests, customers, products, orders, items):
    """Apply deletion requests one at a time, as a database would."""
    customers, products = set(customers), set(products)
    orders, items = dict(orders), dict(items)      # order -> customer, line -> (order, product)
    outcome = {}
    for rid, _, target, oid, cid, pid in sorted(requests, key=lambda r: (r[1], r[0])):
        if target == "order":
            if oid in orders:
                del orders[oid]
                items = {k: v for k, v in items.items() if v[0] != oid}
                outcome[rid] = "deleted"
            else:
                outcome[rid] = "not_found"
        elif target == "customer":
            if cid not in customers:
                outcome[rid] = "not_found"
            elif any(c == cid for c in orders.values()):
                outcome[rid] = "refused"
            else:
                customers.discard(cid)
                outcome[rid] = "deleted"
        else:
            if pid not in products:
                outcome[rid] = "not_found"
            elif any(p == pid for _, p in items.values()):
                outcome[rid] = "refused"
            else:
                products.discard(pid)
                outcome[rid] = "deleted"
    return outcome


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_deletions_match_sequential_application(spark, tmp_path, seed):
    rnd = random.Random(seed)
    customers = list(range(1, 9))
    products = list(range(1, 9))
    orders = {o: rnd.choice(customers) for o in range(1, 25)}
    items = {}
    line = 1
    for o in list(orders) + [99]:            # order 99 does not exist: its line blocks forever
        for p in rnd.sample(products, 3):
            items[line] = (o, p)
            line += 1
    requests = []
    for rid in range(1, 60):
        target = rnd.choice(["order", "order", "customer", "product"])
        when = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 30))
        requests.append((rid, when, target,
                         rnd.randint(1, 27) if target == "order" else None,
                         rnd.randint(1, 10) if target == "customer" else None,
                         rnd.randint(1, 10) if target == "product" else None))
    t = Tables(
        customers=spark.createDataFrame([(c, "F", "L", f"{c}@x", "{}") for c in customers], SCHEMAS["customers"]),
        products=spark.createDataFrame([(p, f"P{p}", "C", None) for p in products], SCHEMAS["products"]),
        orders=spark.createDataFrame([(o, c, None) for o, c in orders.items()], SCHEMAS["purchase_orders"]),
        items=spark.createDataFrame([(i, o, p, 1) for i, (o, p) in items.items()], SCHEMAS["order_items"]))
    reqs = spark.createDataFrame(requests, SCHEMAS["deletion_requests"])
    root = str(tmp_path / "del")
    got = {r.request_id: r.outcome for r in maintenance.apply_deletion_requests(reqs, t, root).collect()}
    assert got == simulate_deletions(requests, customers, products, orders.items(), items.items())
    deleted_orders = {r[3] for r in requests if got[r[0]] == "deleted" and r[2] == "order"}
    assert {r.id for r in read_snapshot(spark, root, "orders").collect()} == set(orders) - deleted_orders
    remaining_lines = {i for i, (o, _) in items.items() if o not in deleted_orders}
    assert {r.id for r in read_snapshot(spark, root, "order_items").collect()} == remaining_lines


def test_cascade_and_restrict_check(spark, tmp_path):
    t = tables(spark)
    reqs = spark.createDataFrame([
        (1, T, "order", 1, None, None), (2, T, "order", 1, None, None), (3, T, "order", 42, None, None),
        (4, T, "customer", None, 6, None), (5, T, "product", None, None, 4), (6, T, "customer", None, 77, None),
        (7, T, "product", None, None, 5),
    ], SCHEMAS["deletion_requests"])
    removed = sorted(tuple(r) for r in maintenance.delete_orders_cascade(reqs, t, str(tmp_path / "c")).collect())
    assert removed == [("order_items", 1), ("order_items", 2), ("order_items", 3), ("order_items", 4),
                       ("purchase_orders", 1)]
    assert read_snapshot(spark, str(tmp_path / "c"), "order_items").count() == 5
    checks = {r.request_id: (r.found, r.blocking_rows, r.allowed)
              for r in maintenance.delete_restrict_check(reqs, t).collect()}
    assert checks == {4: (True, 1, False), 5: (True, 1, False), 6: (False, 0, False), 7: (True, 1, False)}


def test_created_at_default_only_fills_an_omitted_column(spark):
    as_of = dt.datetime(2026, 1, 1, 8, 30)
    without = spark.createDataFrame([(1, 1), (2, 3)], "id bigint, customer_id bigint")
    filled = maintenance.apply_created_at_default(without, as_of).collect()
    assert {r.created_at for r in filled} == {as_of}
    given = spark.createDataFrame([(1, 1, None), (2, 3, T)], SCHEMAS["purchase_orders"])
    kept = sorted(tuple(r) for r in maintenance.apply_created_at_default(given, as_of).collect())
    assert kept == [(1, 1, None), (2, 3, T)]
