"""DuckDB statements that state what some queries return, used as test oracles.

Each ``<name>.sql`` file computes the same rows as the query of that name
over views named like the tables (``customers``, ``products``,
``purchase_orders``, ``order_items``, ``api_requests``, ...).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
