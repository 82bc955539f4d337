"""Each query with a reference statement returns the same rows as DuckDB, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from orderlens import jobs
from orderlens.operators.sql import available, reference_sql
from tests.compare import assert_same, duck, duck_rows, spark_rows

# Queries whose row order is part of the result.
ORDERED = {"city_distribution", "city_distribution_filtered", "top_products_by_revenue"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", available())
def test_matches_reference(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duck_rows(con, reference_sql(name))
    assert df.columns == cols
    assert_same(spark_rows(df), expected, ordered=name in ORDERED)
