"""Small hand-built tables covering the reports' edge cases.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2024, 1, 1, 12, 0, 0, 123456)

CUSTOMERS = [
    (1, "Ada", "Ash", "a@example.com", '{"city":"Northport","country":"X"}'),
    (2, "Bo", "Birch", "b@example.com", '{"city":"Northport","country":"Y"}'),
    (3, "Cy", "Cedar", "c@example.com", '{"city":"northport","country":"X"}'),
    (4, "Di", "Dale", "d@example.com", "{}"),
    (5, "Ed", "Elm", "e@example.com", '{"city":null}'),
    (6, "Flo", "Fir", "f@example.com", '{"city":"Southby","country":"X"}'),
]
PRODUCTS = [
    (1, "Disk 2", "Storage", Decimal("10.10")),
    (2, "Disk 10", "Storage", Decimal("0.05")),
    (3, "Storage Box", "Home", Decimal("3.33")),
    (4, "100% Wool", "Home", Decimal("0.00")),
    (5, "adapter", "Cables", Decimal("99999999.99")),
]
ORDERS = [(1, 1, T0), (2, 1, T0), (3, 2, T0), (4, 3, T0), (5, 4, None), (6, 5, T0), (7, 6, T0)]
ITEMS = [(1, 1, 1, 2), (2, 1, 2, 3), (3, 1, 3, 1), (4, 1, 4, 5), (5, 2, 5, 1000), (6, 3, 1, 1), (7, 4, 3, 3),
         (8, 5, 2, 1), (9, 6, 1, 1)]


def tables(spark, customers=None, products=None, orders=None, items=None) -> Tables:
    return Tables(
        customers=spark.createDataFrame(CUSTOMERS if customers is None else customers, SCHEMAS["customers"]),
        products=spark.createDataFrame(PRODUCTS if products is None else products, SCHEMAS["products"]),
        orders=spark.createDataFrame(ORDERS if orders is None else orders, SCHEMAS["purchase_orders"]),
        items=spark.createDataFrame(ITEMS if items is None else items, SCHEMAS["order_items"]),
    )
