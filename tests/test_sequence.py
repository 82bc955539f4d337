"""Ordered scans give the same answer as a per-key loop, also when one key dominates."""

import random

import pytest

from orderlens.operators.sequence import with_previous, with_running_sum


@pytest.fixture
def uncoalesced(spark):
    """Keep every range partition, as large inputs would, so parts really split keys."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, old)


def make_rows(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        key = 1 if rnd.random() < 0.6 else rnd.randint(2, 40)   # key 1 holds most rows
        rows.append((i, key, rnd.randint(0, 500), rnd.randint(0, 3)))
    return rows


@pytest.mark.parametrize("coalesce", [True, False])
def test_previous_and_running_sum_match_a_loop(spark, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(coalesce).lower())
    rows = make_rows(4)
    df = spark.createDataFrame(rows, "id bigint, k bigint, ts bigint, v int").repartition(5)
    got_prev = {r.id: r.previous_id for r in with_previous(df, "k", ["ts", "id"], ["id"]).collect()}
    got_sum = {r.id: r.acc for r in with_running_sum(df, "k", ["ts", "id"], "v", "acc").collect()}
    expected_prev, expected_sum = {}, {}
    for key in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        total, prev = 0, None
        for r in ordered:
            total += r[3]
            expected_prev[r[0]] = prev
            expected_sum[r[0]] = total
            prev = r[0]
    assert got_prev == expected_prev
    assert got_sum == expected_sum
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_hot_key_is_split_over_several_tasks(uncoalesced):
    spark = uncoalesced
    rows = make_rows(5)
    df = spark.createDataFrame(rows, "id bigint, k bigint, ts bigint, v int")
    from pyspark.sql import functions as F
    parts = (df.repartitionByRange("k", "ts", "id").where("k = 1")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts > 1
