"""New customers, products, orders and a day's changes against versions that take one row at a time."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderlens.operators import intake, reports
from orderlens.plans.storage import read_snapshot, write_snapshots
from orderlens.sources.stored import adopt_tables, stored_tables
from orderlens.sources.tables import SCHEMAS, load_tables, read_table
from tests.fixtures import tables
from tests.test_maintenance import simulate_deletions

T = dt.datetime(2025, 1, 1)


def store(spark, root, t=None):
    t = t or tables(spark)
    write_snapshots({"customers": t.customers, "products": t.products, "orders": t.orders, "order_items": t.items}, root)
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customers_and_products_match_one_at_a_time(spark, sf001, tmp_path):
    root = adopt_tables(spark, sf001, str(tmp_path / "s"))
    people, goods = read_table(spark, sf001, "customer_inbox"), read_table(spark, sf001, "product_inbox")
    before = stored_tables(spark, root)
    emails, ids = {r.email for r in before.customers.collect()}, {r.id for r in before.customers.collect()}
    named = {"customers": ids | {r.customer_id for r in before.orders.collect()},
             "products": {r.id for r in before.products.collect()} | {r.product_id for r in before.items.collect()}}
    valid = {r.entry_id for r in people.where("details IS NOT NULL").where(intake.details_is_valid("details")).collect()}
    expected = {}
    for r in sorted(people.distinct().collect(), key=lambda r: r.entry_id):
        broken = [name for name, is_broken in [
            ("details_invalid", r.details is not None and r.entry_id not in valid), ("details_null", r.details is None),
            ("email_null", r.email is None), ("name_null", None in (r.first_name, r.last_name))] if is_broken]
        taken = r.email is not None and r.email in emails
        if not broken and r.email is not None:
            emails.add(r.email)
        expected["customers", r.entry_id] = sorted(broken + ["email_taken"] * taken), None
    for r in goods.distinct().collect():
        price = None if r.price is None else r.price.quantize(Decimal("0.01"), ROUND_HALF_UP)
        broken = [name for name, is_broken in [
            ("category_null", r.category is None), ("name_null", r.name is None), ("price_negative", price is not None and price < 0),
            ("price_null", price is None), ("price_too_large", price is not None and abs(price) >= 10 ** 8)] if is_broken]
        expected["products", r.entry_id] = broken, None if broken else price
    found = intake.append_customers_and_products(people, goods, root).collect()
    assert {(r.table_name, r.entry_id): (r.reasons, r.price) for r in found} == expected and len(found) == len(expected)
    for table in named:
        new = [r.id for r in found if r.table_name == table and not r.reasons]
        assert new and len(set(new)) == len(new) and not set(new) & named[table]
        assert all(r.id is None for r in found if r.reasons)
    after = stored_tables(spark, root)
    accepted = {r.entry_id for r in found if r.table_name == "customers" and not r.reasons}
    assert after.customers.count() == before.customers.count() + len(accepted)
    told = {r.entry_id: (r.first_name, r.email, r.details) for r in people.collect()}
    assert {(r.first_name, r.email, r.details) for r in after.customers.collect() if r.id not in ids} == {told[e] for e in accepted}
    assert sorted(map(str, intake.append_customers_and_products(people, goods.union(goods), root).collect())) == sorted(map(str, found))
    assert stored_tables(spark, root).products.count() == after.products.count()


def simulate_orders(lines, customers, products):
    """The reasons against each order and its number of rows."""
    by_order, out = defaultdict(set), {}
    for line in lines:
        by_order[line[0]].add(line)
    for order_no, held in by_order.items():
        bought = [p for _, _, _, p, _ in held if p is not None]
        rules = [("customer_differs", len({c for _, _, c, _, _ in held}) > 1),
                 ("customer_missing", any(c not in customers for _, _, c, _, _ in held)),
                 ("product_missing", any(p not in products for _, _, _, p, _ in held)),
                 ("product_repeated", len(set(bought)) < len(bought)),
                 ("quantity_invalid", any(q is None or q < 1 for *_, q in held))]
        out[order_no] = [name for name, is_broken in rules if is_broken], len(held)
    return out


def made_up_orders(seed):
    draw = random.Random(seed)
    out = []
    for order_no in range(1, 80):
        customer = draw.choice([1, 2, 3, 4, None, 99] if draw.random() < 0.3 else [1, 2, 3])
        for product in draw.choices([1, 2, 3, 4, 5, *[None, 77] * (draw.random() < 0.2)], k=draw.randint(1, 3)):
            other = draw.choice([customer, 4, None]) if draw.random() < 0.05 else customer
            out.append((order_no, T, other, product, draw.choice([1, 2, 3, *[0, None, -1] * (draw.random() < 0.1)])))
    return out + draw.sample(out, 20)


@pytest.mark.parametrize("seed", [1, 2])
def test_new_orders_match_one_at_a_time_and_are_added_once(spark, tmp_path, seed):
    lines, root = made_up_orders(seed), store(spark, str(tmp_path))
    inbox = spark.createDataFrame(lines, SCHEMAS["order_inbox"])
    before = stored_tables(spark, root)
    found = intake.append_new_orders(inbox.where("order_no < 40"), root, T).collect()
    assert {r.order_no for r in found} == set(range(1, 40))
    found = intake.append_new_orders(inbox, root, T).collect()
    expected = simulate_orders(lines, {1, 2, 3, 4, 5, 6}, {1, 2, 3, 4, 5})
    assert {r.order_no: (r.reasons, r.n_lines) for r in found} == expected and len(found) == len(expected)
    assert {bool(r.reasons) for r in found} == {True, False}
    added = {r.order_id: r for r in found if not r.reasons}
    assert len(added) == sum(not reasons for reasons, _ in expected.values()) and min(added) > 7
    assert all((r.order_id, r.customer_id, r.created_at) == (None, None, None) for r in found if r.reasons)
    after = stored_tables(spark, root)
    assert sorted(rows(after.orders.subtract(before.orders))) == sorted((i, r.customer_id, T) for i, r in added.items())
    new_lines = rows(after.items.subtract(before.items))
    numbers = {i: r.order_no for i, r in added.items()}
    assert sorted((numbers[o], p, q) for _, o, p, q in new_lines) == sorted(
        {(n, p, q) for n, _, _, p, q in lines if not expected[n][0]})
    assert len({r.id for r in after.items.collect()}) == after.items.count()


def test_an_order_id_that_only_a_line_names_is_not_given_away(spark, tmp_path):
    t = tables(spark, items=[(1, 500, 1, 1), (2, (1 << 62) + 5, 1, 1)])
    inbox = spark.createDataFrame([(1, T, 1, 1, 1)], SCHEMAS["order_inbox"])
    assert [r.order_id for r in intake.append_new_orders(inbox, store(spark, str(tmp_path), t)).collect()] == [501]


LINES = [(1, None, 7, 2, 1, T), (1, 40, 6, 2, 3, T), (1, None, 99, 1, 1, T), (2, None, 5, 4, 2, T), (2, None, 5, 4, 2, T)]
ORDERS = [(1, T, 6, 4, 2), (1, T, 6, 1, 1), (2, T, 2, 77, 1)]
# Order 7 goes with its new line; product 4 and customer 6 stay, as a new order holds them.
REQUESTS = [(1, T, "order", 7, None, None), (2, T, "customer", None, 6, None), (3, T, "order", 1, None, None),
            (4, T, "product", None, None, 4), (5, T, "order", 8, None, None)]


def waiting(spark):
    return (spark.createDataFrame(LINES, SCHEMAS["order_item_inbox"]), spark.createDataFrame(ORDERS, SCHEMAS["order_inbox"]),
            spark.createDataFrame(REQUESTS, SCHEMAS["deletion_requests"]))


def test_daily_change_applies_steps_in_turn(spark, tmp_path):
    root = store(spark, str(tmp_path))
    changes = intake.apply_daily_updates(*waiting(spark), root, T)
    t = stored_tables(spark, root)
    assert {r.id for r in t.orders.collect()} == {2, 3, 4, 5, 6, 100}      # a waiting line names 99
    assert {(o, p, q) for _, o, p, q in rows(t.items)} == {(2, 5, 1000), (3, 1, 1), (4, 3, 3), (5, 2, 1), (5, 4, 2), (6, 1, 1), (6, 2, 3),
                                                           (100, 4, 2), (100, 1, 1)}
    outcomes = dict(rows(read_snapshot(spark, root, "handled_requests")))
    assert outcomes == {1: "deleted", 2: "refused", 3: "deleted", 4: "refused", 5: "not_found"}
    before, after = (dict((c, (n, a)) for c, n, a in rows(reports.city_distribution(x))) for x in (tables(spark), t))
    none = (0, Decimal("0.00"))
    assert {r[0]: r[1:] for r in rows(changes)} == {c: before.get(c, none) + after.get(c, none) for c in before | after}
    again = intake.apply_daily_updates(*waiting(spark), root, T)
    assert sorted(map(str, rows(again))) == sorted(map(str, rows(changes)))
    assert stored_tables(spark, root).items.count() == t.items.count()


@pytest.mark.parametrize("writes", [1, 4, 6, 7, 9])
def test_daily_change_goes_on_after_a_stop(spark, tmp_path, monkeypatch, writes):
    root, left = store(spark, str(tmp_path)), [writes]

    def until_stopped(write):
        def run(*args, **kwargs):
            left[0] -= 1
            if left[0] < 0:
                raise OSError("stopped")
            return write(*args, **kwargs)
        return run

    with monkeypatch.context() as patch, pytest.raises(OSError):
        for name in ("commit_folder", "write_part", "publish"):
            patch.setattr(intake, name, until_stopped(getattr(intake, name)))
        intake.apply_daily_updates(*waiting(spark), root, T)
    assert sorted(rows(stored_tables(spark, root).items)) == sorted(rows(tables(spark).items))
    intake.apply_daily_updates(*waiting(spark), root, T)
    t = stored_tables(spark, root)
    assert {r.id for r in t.orders.collect()} == {2, 3, 4, 5, 6, 100} and t.items.count() == 9


def test_daily_change_over_whole_tables(spark, sf001, tmp_path):
    root, t = adopt_tables(spark, sf001, str(tmp_path)), load_tables(spark, sf001)
    requests = read_table(spark, sf001, "deletion_requests")
    intake.apply_daily_updates(read_table(spark, sf001, "order_item_inbox"), read_table(spark, sf001, "order_inbox"), requests, root)
    orders = {r.id: r.customer_id for r in t.orders.collect()}
    items = {r.id: (r.order_id, r.product_id) for r in t.items.collect()}
    lines = read_snapshot(spark, root, "handled_lines").collect()
    items |= {r.id: (r.order_id, r.product_id) for r in lines if not r.reasons}
    new = {r.order_no: r for r in read_snapshot(spark, root, "handled_orders").collect() if not r.reasons}
    orders |= {r.order_id: r.customer_id for r in new.values()}
    taken = {(r.order_no, r.product_id) for r in read_table(spark, sf001, "order_inbox").collect() if r.order_no in new}
    items |= {("new", i): (new[n].order_id, p) for i, (n, p) in enumerate(taken)}
    people, goods = ({r.id for r in df.collect()} for df in (t.customers, t.products))
    expected = simulate_deletions([tuple(r) for r in requests.collect()], people, goods, orders.items(), items.items())
    assert dict(rows(read_snapshot(spark, root, "handled_requests"))) == expected
