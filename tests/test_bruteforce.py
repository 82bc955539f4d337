"""Queries without reference SQL against brute-force versions computed in Python."""

import itertools
import math
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens import load_tables
from orderlens.operators import analytics, baskets, graph, quality, sketches
from orderlens.operators.sales import order_totals


@pytest.fixture(scope="module")
def t(spark, sf0001):
    return load_tables(spark, sf0001)


@pytest.fixture(scope="module")
def basket_sets(t):
    rows = t.items.select("order_id", "product_id").where("product_id IS NOT NULL").distinct().collect()
    out = defaultdict(set)
    for r in rows:
        out[r.order_id].add(r.product_id)
    return out


def brute_pairs(basket_sets, min_orders):
    counts = Counter()
    for items in basket_sets.values():
        counts.update(itertools.combinations(sorted(items), 2))
    return {k: v for k, v in counts.items() if v >= min_orders}


@pytest.mark.parametrize("min_orders", [2, 10])
def test_product_pair_counts(t, basket_sets, min_orders):
    got = {(r.product_a, r.product_b): r.n_orders for r in baskets.product_pair_counts(t, min_orders).collect()}
    assert got == brute_pairs(basket_sets, min_orders)


def test_components(t, basket_sets):
    edges = brute_pairs(basket_sets, 3)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in {n for e in edges for n in e}:
        groups[find(node)].append(node)
    expected = {n: min(g) for g in groups.values() for n in g}
    got = {r.product_id: r.component_id for r in graph.product_co_purchase_components(t, 3).collect()}
    assert got == expected


def test_product_rank_is_the_stationary_solution(t, basket_sets):
    edges = brute_pairs(basket_sets, 3)
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    p = w / w.sum(axis=1, keepdims=True)
    n = len(nodes)
    m = np.eye(n) - 0.85 * p.T
    expected = np.linalg.solve(m, np.full(n, 0.15 / n))
    got = {r.product_id: r.score for r in graph.product_rank(t, 3).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for node, i in idx.items():
        assert got[node] == pytest.approx(expected[i], rel=1e-6, abs=1e-9)


def test_ranks_of_separate_groups_are_found_in_few_rounds(spark):
    edges = [(1, 2, 5), (2, 3, 1), (3, 4, 7), (10, 11, 1), (11, 12, 2), (10, 12, 9), (20, 21, 3)]
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, orders in edges:
        w[nodes.index(a), nodes.index(b)] = w[nodes.index(b), nodes.index(a)] = orders
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * (w / w.sum(axis=1, keepdims=True)).T, np.full(len(nodes), 0.15 / len(nodes)))
    ranks = graph.weighted_pagerank(spark.createDataFrame(edges, "product_a long, product_b long, n_orders long"), max_iter=15)
    assert {r.product_id: r.score for r in ranks.collect()} == pytest.approx(dict(zip(nodes, expected)), abs=1e-10)


def brute_itemsets(basket_sets, min_support):
    n = len(basket_sets)
    need = min_support * n
    frequent, level = {}, [frozenset([i]) for i in {i for b in basket_sets.values() for i in b}]
    while level:
        counts = {s: sum(1 for b in basket_sets.values() if s <= b) for s in level}
        kept = {s: c for s, c in counts.items() if c >= need}
        frequent.update(kept)
        keys = list(kept)
        level = list({a | b for a in keys for b in keys if len(a | b) == len(a) + 1})
    return frequent, n


def test_frequent_itemsets_and_rules(t, basket_sets):
    expected, n = brute_itemsets(basket_sets, 0.1)
    got = {tuple(r.items): (r.n_orders, r.support) for r in baskets.frequent_itemsets(t, 0.1).collect()}
    assert got.keys() == {tuple(sorted(s)) for s in expected}
    for s, c in expected.items():
        assert got[tuple(sorted(s))][0] == c
        assert got[tuple(sorted(s))][1] == pytest.approx(c / n)
    rules = {(tuple(r.antecedent), r.consequent): (r.confidence, r.lift, r.support)
             for r in baskets.association_rules(t, 0.1, 0.2).collect()}
    expected_rules = {}
    for s, c in expected.items():
        for y in s:
            x = s - {y}
            if x and c / expected[x] >= 0.2:
                expected_rules[(tuple(sorted(x)), y)] = (c / expected[x], c / expected[x] / (expected[frozenset([y])] / n),
                                                         c / n)
    assert rules.keys() == expected_rules.keys()
    for k, v in expected_rules.items():
        assert rules[k] == pytest.approx(v)


def test_sketches_are_within_their_bounds(spark, sf001):
    t = load_tables(spark, sf001)
    from orderlens.operators.reports import city_totals
    exact = {r.customer_city: r.number_of_orders for r in city_totals(t).collect()}
    approx = {r.customer_city: r.approx_orders for r in sketches.approx_distinct_orders_by_city(t).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    totals = sorted(r.order_total for r in order_totals(t).collect() if r.order_total is not None)
    n = len(totals)
    for r in sketches.approx_order_total_quantiles(t).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.order_total]
        assert any(abs(rank - r.probability * n) <= 0.01 * n for rank in ranks)
    lines = t.items.dropDuplicates(["id"]).where("product_id IS NOT NULL").groupBy("product_id").count().collect()
    all_lines = sum(r["count"] for r in lines)
    shares = {r.product_id: r["count"] / all_lines for r in lines}
    got = {r.product_id: r.approx_share for r in sketches.heavy_hitter_products(t).collect()}
    assert {p for p, s in shares.items() if s >= 0.01} <= got.keys()
    assert all(shares[p] >= 0.009 and abs(got[p] - shares[p]) <= 0.1 * shares[p] for p in got)


def test_order_sample_laws(spark, sf001):
    t = load_tables(spark, sf001)
    n = t.orders.select("id").distinct().count()
    a = [r.order_id for r in sketches.order_sample(t, 0.2, 3).collect()]
    assert len(a) == len(set(a))
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
    shuffled = type(t)(t.customers, t.products, t.orders.repartition(13), t.items)
    b = [r.order_id for r in sketches.order_sample(shuffled, 0.2, 3).collect()]
    assert sorted(a) == sorted(b)


def test_customer_order_gaps(t):
    rows = {r.id: r for r in t.orders.dropDuplicates(["id"]).collect() if r.created_at is not None}
    by_customer = defaultdict(list)
    for r in rows.values():
        by_customer[r.customer_id].append(r)
    expected = {}
    for orders in by_customer.values():
        orders.sort(key=lambda r: (r.created_at, r.id))
        prev = None
        for r in orders:
            gap = None if prev is None else math.floor((r.created_at - prev.created_at).total_seconds())
            expected[r.id] = (None if prev is None else prev.id, gap)
            prev = r
    got = {r.order_id: (r.previous_order_id, r.gap_seconds) for r in analytics.customer_order_gaps(t).collect()}
    assert got == expected


def test_city_name_variants(t):
    from orderlens.functions.json_fields import detail_field
    cities = [r.c for r in t.customers.select(detail_field("details", "city").alias("c")).collect() if r.c is not None]
    keyed = defaultdict(Counter)
    for c in cities:
        keyed[unicodedata.normalize("NFC", c).strip().lower()][c] += 1
    expected = {k: (sorted(v), sum(v.values())) for k, v in keyed.items() if len(v) >= 2}
    got = {r.city_key: (r.variants, r.n_customers) for r in quality.city_name_variants(t).collect()}
    assert got == expected
