"""Physical plans: pushed filters, pruned columns, one shuffle of the lines, no slow paths."""

import contextlib
import io

import pytest

from orderlens import load_tables, session
from orderlens.operators import analytics, reports


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return load_tables(spark, sf0001)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_invoice_order_id_reaches_both_scans(t):
    text = formatted(reports.invoice(t, 45))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,45)" in text
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,45)" in text


def test_city_report_prunes_columns(t):
    text = formatted(reports.city_distribution(t))
    assert "ReadSchema: struct<id:bigint,order_id:bigint,product_id:bigint,quantity:int>" in text
    assert "ReadSchema: struct<id:bigint,price:decimal(10,2)>" in text
    assert "ReadSchema: struct<id:bigint,details:string>" in text


def test_city_report_shuffles_lines_once(t):
    text = plan_text(reports.city_distribution(t))
    lines_exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert len(lines_exchanges) == 1


@pytest.mark.parametrize(("build", "by_order"), [
    (reports.city_distribution, 1),
    (reports.invoice_batch, 2),  # lines, and orders with their customer
])
def test_large_products_cost_one_more_shuffle_of_the_lines(spark, t, build, by_order):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = plan_text(build(t))
    finally:
        spark.conf.set(key, before)
    assert text.count("Exchange hashpartitioning(product_id") == 2  # lines and products
    assert text.count("Exchange hashpartitioning(order_id") == by_order


@pytest.mark.parametrize("build", [
    lambda t: reports.city_distribution(t),
    lambda t: reports.invoice_batch(t, None, "kitchen"),
    lambda t: analytics.category_revenue(t),
    lambda t: analytics.top_customers_per_city(t),
    lambda t: analytics.revenue_rollup_country_city(t),
])
def test_reports_stay_in_the_jvm(t, build):
    text = plan_text(build(t))
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in text


def test_distinct_counts_use_no_expand(t):
    for df in (reports.city_distribution(t), analytics.category_revenue(t), analytics.country_distribution(t)):
        assert "Expand" not in plan_text(df)


def test_shuffles_get_more_partitions_for_larger_tables(spark, sf0001, monkeypatch):
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "1000000")
    load_tables(own, sf0001)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert own.conf.get(first, None) is None
    monkeypatch.setattr(session, "SHUFFLE_BYTES_PER_TASK", 1000)
    load_tables(own, sf0001)
    assert int(own.conf.get(first)) > 50
    # A task size that the session has chosen stays.
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "1000000"


def test_larger_tables_get_more_shuffle_partitions(spark):
    def first_partitions(megabytes: int) -> int:
        fresh = spark.newSession()
        session.fit_partitions(fresh, megabytes << 20)
        return int(fresh.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or 0)
    assert first_partitions(1) == 0
    assert first_partitions(8_000) == 10 * first_partitions(800) > 0
