"""Invoice and city report semantics on the edge-case tables."""

import json
from decimal import Decimal

import pytest
from orderlens.operators import exports, reports
from orderlens.session import scratch_path
from tests.fixtures import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def names(rows):
    return [r.product_name for r in rows]


@pytest.mark.parametrize("term", [None, "", "   ", "\t", "\n"])
def test_blank_terms_mean_no_filter(t, term):
    rows = reports.invoice(t, 1, term).collect()
    assert names(rows) == ["100% Wool", "Disk 10", "Disk 2", "Storage Box"]
    assert {r.order_total for r in rows} == {Decimal("23.68")}


def test_search_matches_name_or_category_in_any_case(t):
    rows = reports.invoice(t, 1, "STORAGE").collect()
    assert sorted(names(rows)) == ["Disk 10", "Disk 2", "Storage Box"]
    assert {r.order_total for r in rows} == {Decimal("23.68")}


@pytest.mark.parametrize("term", ["disk", "d_sk"])
def test_total_follows_the_filter(t, term):
    rows = reports.invoice(t, 1, term).collect()
    assert names(rows) == ["Disk 10", "Disk 2"]
    assert {r.order_total for r in rows} == {Decimal("20.35")}


def test_term_is_not_trimmed(t):
    assert reports.invoice(t, 1, " disk").count() == 0


def test_percent_is_a_wildcard_and_can_be_escaped(t):
    assert reports.invoice(t, 1, "%").count() == 4
    rows = reports.invoice(t, 1, "\\%").collect()
    assert names(rows) == ["100% Wool"] and rows[0].order_total == Decimal("0.00")


def test_stray_backslash_does_not_raise(t):
    assert reports.invoice(t, 1, "\\disk").count() == 2


def test_no_overflow(t):
    rows = reports.invoice(t, 2).collect()
    assert rows[0].order_total == Decimal("99999999990.00")


def test_nulls_are_kept(t):
    rows = reports.invoice(t, 5).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.created_at is None and r.customer_city is None and r.customer_country is None


@pytest.mark.parametrize("order_id", [7, 99])
def test_empty_and_unknown_orders_give_no_rows(t, order_id):
    assert reports.invoice(t, order_id).count() == 0


def test_header_columns(t):
    r = reports.invoice(t, 3).collect()[0]
    assert (r.customer_name, r.customer_email, r.customer_city, r.customer_country) == \
        ("Bo Birch", "b@example.com", "Northport", "Y")
    assert r.line_total == Decimal("10.10")


EXPECTED_REPORT = [("Northport", 3, Decimal("100000000023.78")), (None, 2, Decimal("10.15")),
                   ("northport", 1, Decimal("9.99"))]


@pytest.mark.parametrize("sort", [None, "desc", "up", "", " asc"])
def test_city_report_descends_by_default(t, sort):
    rows = [tuple(r) for r in reports.city_distribution(t, None, sort).collect()]
    assert rows == EXPECTED_REPORT


@pytest.mark.parametrize("sort", ["asc", "ASC", "Asc"])
def test_city_report_ascends_for_asc_in_any_case(t, sort):
    rows = [tuple(r) for r in reports.city_distribution(t, None, sort).collect()]
    assert rows == list(reversed(EXPECTED_REPORT))


def test_city_filter_is_case_insensitive_and_skips_null(t):
    rows = [tuple(r) for r in reports.city_distribution(t, "PORT").collect()]
    assert rows == [("Northport", 3, Decimal("100000000023.78")), ("northport", 1, Decimal("9.99"))]


def test_city_report_schema(t):
    assert reports.city_distribution(t).schema.simpleString() == \
        "struct<customer_city:string,number_of_orders:bigint,total_amount_usd:decimal(32,2)>"


def test_invoice_schema(t):
    assert reports.invoice(t, 1).schema.simpleString() == (
        "struct<order_id:bigint,created_at:timestamp_ntz,customer_name:string,customer_email:string,"
        "customer_city:string,customer_country:string,product_name:string,product_category:string,"
        "quantity:int,unit_price:decimal(10,2),line_total:decimal(21,2),order_total:decimal(31,2)>")


def test_batch_cut_to_one_order_equals_single_invoice(t):
    batch = sorted(tuple(r) for r in reports.invoice_batch(t, [1]).collect())
    single = sorted(tuple(r) for r in reports.invoice(t, 1).collect())
    assert batch == single


def test_invoice_lines_add_up_to_city_totals(t):
    lines = reports.invoice_batch(t).collect()
    report = reports.city_distribution(t).collect()
    assert sum(r.line_total for r in lines) == sum(r.total_amount_usd for r in report)
    assert len({r.order_id for r in lines}) == sum(r.number_of_orders for r in report)


def test_city_report_json_keeps_null_city_and_exact_totals(spark, t):
    rows = exports.city_report_json_export(t, scratch_path(spark, "test-json")).collect()
    objects = [json.loads(r.json, parse_float=Decimal) for r in rows]
    assert all(set(o) == {"customerCity", "numberOfOrders", "totalAmountUsd"} for o in objects)
    by_city = {o["customerCity"]: (o["numberOfOrders"], o["totalAmountUsd"]) for o in objects}
    assert by_city == {c: (n, a) for c, n, a in EXPECTED_REPORT}


def test_invoice_json_keeps_microseconds_and_nulls(spark, t):
    rows = exports.invoice_json_export(t, scratch_path(spark, "test-json"), [5, 1]).collect()
    objects = [json.loads(r.json, parse_float=Decimal) for r in rows]
    assert len(objects) == 5
    five = [o for o in objects if o["orderId"] == 5][0]
    assert five["createdAt"] is None and "customerCity" in five and five["customerCity"] is None
    one = [o for o in objects if o["orderId"] == 1][0]
    assert one["createdAt"] == "2024-01-01T12:00:00.123456"
    assert one["orderTotal"] == Decimal("23.68")


def test_answer_report_requests_positions(spark, t):
    requests = spark.createDataFrame(
        [(1, None, "orders_distribution", None, None, None, "asc"),
         (2, None, "orders_distribution", None, None, "PORT", None),
         (3, None, "orders_distribution", None, None, "zzz", None),
         (4, None, "invoice", 1, "disk", None, None)],
        "request_id bigint, requested_at timestamp_ntz, endpoint string, order_id bigint, search_term string, "
        "city_filter string, sort_direction string")
    rows = sorted(tuple(r) for r in reports.answer_report_requests(t, requests).collect())
    assert rows == [(1, 1, "northport", 1, Decimal("9.99")), (1, 2, None, 2, Decimal("10.15")),
                    (1, 3, "Northport", 3, Decimal("100000000023.78")),
                    (2, 1, "Northport", 3, Decimal("100000000023.78")), (2, 2, "northport", 1, Decimal("9.99"))]
    answers = reports.answer_invoice_requests(t, requests).collect()
    assert sorted(r.product_name for r in answers) == ["Disk 10", "Disk 2"]
    assert {r.order_total for r in answers} == {Decimal("20.35")}
