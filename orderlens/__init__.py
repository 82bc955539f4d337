"""orderlens: retail order analytics on Spark.

Reports (invoices, the city report and their relatives), integrity checks and
loading, maintenance jobs, synthetic data generation, streaming variants and
basket/graph/learning analytics over four tables: customers, products, orders
(``purchase_orders``) and order lines (``order_items``).

Every job is a DataFrame plan; nothing is collected to the driver unless the
result is itself a small report.
"""

from orderlens.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
