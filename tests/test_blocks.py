"""Building-block jobs agree with the reports they are part of."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import blocks, jobs
from orderlens.operators import generate
from orderlens.sources.tables import SCHEMAS
from tests.fixtures import T0, tables


@pytest.fixture(scope="module")
def base(sf0001):
    return sf0001


def test_unique_picks_are_the_lines_after_slot_twenty(spark, base):
    picks = blocks.gen_unique_picks(spark, base)
    lines = jobs.gen_order_items(spark, base)
    fixed = lines.where((F.col("id") - F.col("order_id") * generate.MAX_SLOTS) <= generate.FIXED_SLOTS)
    assert picks.count() + fixed.count() == lines.count()


def test_city_blocks_make_up_the_report(spark, base):
    report = {r.customer_city: (r.number_of_orders, r.total_amount_usd)
              for r in jobs.city_distribution(spark, base).collect()}
    counts = {r.customer_city: r.number_of_orders for r in blocks.count_distinct_orders(spark, base).collect()}
    sums = {r.customer_city: r.total_amount_usd for r in blocks.sum_revenue(spark, base).collect()}
    assert report == {c: (counts[c], sums[c]) for c in counts}


def test_order_expansion_drops_orders_without_lines(spark, base):
    expanded = {r.order_id for r in blocks.join_order_items(spark, base).select("order_id").distinct().collect()}
    empty = {r.id for r in jobs.orders_without_lines(spark, base).collect()}
    assert not expanded & empty


def test_json_value_and_text_agree_on_valid_details(spark, base):
    text = {r.id: r.city for r in blocks.json_get_text(spark, base).collect()}
    value = {r.id: (None if r.city is None else r.city.toPython())
             for r in blocks.json_get_value(spark, base).collect()}
    assert any(text.values())
    assert all(str(value[i]) == city for i, city in text.items() if city is not None)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """The hand-built tables as files, with a few logged requests made up for the test."""
    folder, t = str(tmp_path_factory.mktemp("small")), tables(spark)
    requests = [(1, T0, "invoice", 1, " disk\t ", None, None), (2, T0, "invoice", 1, " \t", None, None),
                (3, T0, "orders_distribution", None, None, "north", "ASC"), (4, T0, "orders_distribution", None, None, None, None)]
    frames = {"customers": t.customers, "products": t.products, "purchase_orders": t.orders, "order_items": t.items,
              "api_requests": spark.createDataFrame(requests, SCHEMAS["api_requests"])}
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("block, expected", [
    (blocks.filter_optional, [(1, "invoice", False), (2, "invoice", True), (3, "orders_distribution", False), (4, "orders_distribution", True)]),
    (blocks.str_trim, [(1, " disk\t ", "disk\t"), (2, " \t", "\t"), (3, None, None), (4, None, None)]),
    (blocks.str_lower, [(3, "ASC", "asc"), (4, None, None)]),
    (blocks.case_when, [(3, "asc"), (4, "desc")]),
    (blocks.str_concat, [(1, "Ada Ash"), (2, "Bo Birch"), (3, "Cy Cedar"), (4, "Di Dale"), (5, "Ed Elm"), (6, "Flo Fir")]),
    (blocks.join_order_customer, [(1, 1, T0, "Northport", "X"), (1, 2, T0, "Northport", "X"), (2, 3, T0, "Northport", "Y"),
                                  (3, 4, T0, "northport", "X"), (4, 5, None, None, None), (5, 6, T0, None, None), (6, 7, T0, "Southby", "X")]),
    (blocks.round_money, [(None, Decimal("5.08")), ("Northport", Decimal("33333333341.26")), ("northport", Decimal("9.99"))]),
])
def test_blocks_on_hand_built_tables(spark, small, block, expected):
    assert sorted(map(tuple, block(spark, small).collect()), key=lambda r: [str(v or "") for v in r]) == expected


def test_scan_reads_all_four_tables(spark, small):
    counts = {r.table_name: r["count"] for r in blocks.table_scan(spark, small).groupBy("table_name").count().collect()}
    assert counts == {"customers": 6, "products": 5, "purchase_orders": 7, "order_items": 9}
