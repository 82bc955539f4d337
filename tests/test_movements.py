"""Report changes, erased customers and small copies against full reports and one-day-at-a-time versions."""

import datetime as dt
import json
import os
import random
from collections import defaultdict
from dataclasses import replace

from orderlens.operators import customer_data, maintenance, movements, reports
from orderlens.plans.storage import read_snapshot
from orderlens.sources.tables import SCHEMAS, Tables, load_tables, read_table
from orderlens.streaming.common import read_stream
from orderlens.streaming.reports import early_invoice_requests_stream
from tests.fixtures import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, tables


def at(day, hour=9):
    return dt.datetime(2025, 1, day, hour)


def report_of(customers, orders, items, products):
    """The city report in plain Python: orders and amount by city."""
    city = {c[0]: json.loads(c[4]).get("city") for c in customers}
    buyer, price, found = {o[0]: o[1] for o in orders}, {p[0]: p[3] for p in products}, defaultdict(dict)
    for _, order, product, quantity in items:
        if buyer.get(order) in city and product in price:
            held = found[city[buyer[order]]]
            held[order] = held.get(order, 0) + (quantity * price[product] if price[product] is not None else 0)
    return {c: (len(held), sum(held.values())) for c, held in found.items()}


def test_history_equals_full_reports_of_every_day(spark, tmp_path):
    # Made-up changes: order 9 has no line before, order 8's only price is missing.
    products = [*PRODUCTS, (6, "Gift", "Home", None)]
    orders, items = [*ORDERS, (8, 6, at(1)), (9, 3, at(1))], [*ITEMS, (10, 8, 6, 1), ITEMS[0]]
    inbox = [(1, None, 9, 1, 2, at(2)), (1, None, 9, 2, 1, at(4)), (1, None, 2, 1, 1, at(3)), (1, None, 2, 2, 1, at(5)),
             (2, None, 7, 1, 1, at(3, 23)), (2, None, 7, 1, 1, at(3, 23)), (2, None, 1, 1, 1, at(3)), (2, None, 6, 6, 1, at(4)),
             (2, None, 3, 3, 4, at(6, 8))]
    requests = [(1, at(4), "order", 2, None, None), (2, at(5), "order", 2, None, None), (3, at(6, 20), "order", 3, None, None),
                (4, at(3), "order", 99, None, None), (5, at(7), "order", 8, None, None), (6, at(7), "customer", None, 1, None),
                (7, at(8), "order", 9, None, None), (8, at(8), "order", None, None, None)]
    t = tables(spark, products=products, orders=orders, items=items)
    found = movements.city_report_history(t, spark.createDataFrame(inbox, SCHEMAS["order_item_inbox"]),
                                          spark.createDataFrame(requests, SCHEMAS["deletion_requests"]), str(tmp_path)).collect()
    accepted = [r for r in dict.fromkeys(inbox) if (r[2], r[3]) != (1, 1)]
    expected, before = {}, report_of(CUSTOMERS, orders, set(items), products)
    for day in range(1, 10):
        gone = {r[3] for r in requests if r[2] == "order" and r[1].day <= day}
        lines = [*set(items), *[(100 + i, *r[2:5]) for i, r in enumerate(accepted) if r[5].day <= day]]
        now = report_of(CUSTOMERS, [o for o in orders if o[0] not in gone], lines, products)
        for city in before.keys() | now.keys():
            (n, amount), (m, past) = now.get(city, (0, 0)), before.get(city, (0, 0))
            if (n, amount) != (m, past):
                expected[dt.date(2025, 1, day), city] = (n, amount, n - m, amount - past)
        before = now
    assert {(r.day, r.customer_city): tuple(r[2:]) for r in found} == expected and len(found) == len(expected) > 6
    last = read_snapshot(spark, str(tmp_path), "city_report")
    assert {r.customer_city: (r.number_of_orders, r.total_amount_usd or 0) for r in last.collect()} == before


def test_history_leads_to_the_full_report_and_goes_on_from_it(spark, sf001, tmp_path):
    t, inbox, requests = (load_tables(spark, sf001), read_table(spark, sf001, "order_item_inbox"), read_table(spark, sf001, "deletion_requests"))
    movements.city_report_history(t, inbox, requests, str(tmp_path / "a"))
    accepted = maintenance.append_inbox_lines(inbox, t.items, t.orders, t.products, str(tmp_path / "lines")).select(*t.items.columns)
    gone = requests.where("target = 'order'").selectExpr("order_id AS id")
    after = replace(t, orders=t.orders.join(gone, "id", "left_anti"), items=t.items.unionByName(accepted))
    columns = reports.CITY_REPORT_COLUMNS
    last, full = read_snapshot(spark, str(tmp_path / "a"), "city_report"), sorted(map(str, reports.city_totals(after).select(*columns).collect()))
    assert sorted(map(str, last.select(*columns).collect())) == full
    assert movements.city_report_history(after, inbox.limit(0), requests.limit(0), str(tmp_path / "b"), last).isEmpty()
    assert sorted(map(str, read_snapshot(spark, str(tmp_path / "b"), "city_report").select(*columns).collect())) == full


def test_movement_adds_up(spark, sf0001):
    rows = movements.city_revenue_movement(load_tables(spark, sf0001)).collect()
    assert rows and all(r.from_new + r.from_returned + r.from_kept + r.from_lost == r.revenue - r.previous_revenue for r in rows)


def test_erased_customers_keep_their_place_only(spark, tmp_path):
    # Made-up customers; the second one's address looks like an erased one.
    details = {1: '{"city":"Old","phone":"1","city":"Northport","country":null}', 2: '{"city":"X"}', 3: "no object", 4: None, 5: '{"city":1.50}',
               6: '{"zip_code":"77"}'}
    people = [(i, "Ada", "Ash", "erased-1@customers.invalid" if i == 2 else f"ada{i}@example.com", d) for i, d in details.items()]
    t = tables(spark, customers=people)
    requests = spark.createDataFrame([(n, at(1), "customer", None, i, None) for n, i in enumerate([1, 1, 3, 4, 5, 6, 77, None])],
                                     SCHEMAS["deletion_requests"])
    found = {r.customer_id: r for r in customer_data.erase_customer_data(requests, t, str(tmp_path)).collect()}
    assert {i: json.loads(r.details) for i, r in found.items()} == {
        1: {"city": "Northport", "country": None}, 3: {}, 4: {}, 5: {"city": "1.50"}, 6: {}}
    assert found[1].n_orders == 2 and all(r.first_name == "Erased" for r in found.values())
    new = read_snapshot(spark, str(tmp_path), "customers", SCHEMAS["customers"])
    stored = {r.id: tuple(r) for r in new.collect()}
    assert stored[2] == people[1] and len({r[3] for r in stored.values()}) == len(people)
    assert sorted(map(str, reports.city_totals(t).collect())) == sorted(map(str, reports.city_totals(replace(t, customers=new)).collect()))
    customer_data.erase_customer_data(requests, replace(t, customers=new), str(tmp_path / "again"))
    assert {r.id: tuple(r) for r in read_snapshot(spark, str(tmp_path / "again"), "customers", SCHEMAS["customers"]).collect()} == stored


def test_small_copy_is_whole(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    found = customer_data.small_database_copy(t, str(tmp_path), 0.2, 7).collect()
    again = customer_data.small_database_copy(replace(t, customers=t.customers.repartition(5)), str(tmp_path / "again"), 0.2, 7).collect()
    assert sorted(found) == sorted(again) and len(set(found)) == len(found)
    total = t.customers.count()
    assert abs(sum(r.table_name == "customers" for r in found) - total * 0.2) <= 4 * (total * 0.16) ** 0.5
    copy = Tables(*[read_snapshot(spark, str(tmp_path), name) for name in ("customers", "products", "orders", "order_items")])
    ids = copy.orders.select("id")
    kept = t.customers.join(copy.customers, "id", "left_semi").selectExpr("id AS customer_id")
    assert ids.count() == t.orders.join(kept, "customer_id", "left_semi").select("id").distinct().count()
    assert sorted(map(str, reports.invoice_batch(copy).collect())) == sorted(map(str, reports.invoice_batch(t, ids).collect()))


def test_early_requests_in_any_delivery_order(spark, tmp_path):
    # Made-up requests and arrivals, dealt to deliveries at random; order 3 is delivered twice.
    requests = [(i, at(1 + i % 4), "invoice" if i % 5 else "orders_distribution", i % 7 or None, None, None, None) for i in range(40)]
    arrivals = [(i, 1, None, at(i)) for i in (1, 2, 3, 4, 5)] + [(3, 1, None, at(3))]
    expected = sorted((r[0], r[3], r[1], a[3]) for r in requests for a in arrivals[:5] if r[2] == "invoice" and r[3] == a[0] and a[3] > r[1])
    draw = random.Random(2)
    for trial in ("one", "two"):
        base = str(tmp_path / trial)
        streams = {"api_requests": requests, "order_arrivals": arrivals}
        for part in range(3):
            for name, rows in streams.items():
                here = [r for r in rows if draw.randrange(2)] if part < 2 else rows
                streams[name] = [r for r in rows if r not in here]
                if here:
                    spark.createDataFrame(here, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(base, f"{name}.parquet"))
            if part != 1 and all(os.path.exists(os.path.join(base, f"{name}.parquet")) for name in streams):
                found = early_invoice_requests_stream(spark, read_stream(spark, base, "api_requests", 1),
                                                      read_stream(spark, base, "order_arrivals", 1), f"{base}/out")
        assert sorted(map(tuple, found.collect())) == expected
