"""Join helpers that keep broadcasts behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most
    ``max_rows`` rows; beyond that the frame is returned unmarked and Spark
    plans a shuffle join instead (with AQE splitting skewed partitions).

    The check is one counting job over ``df``; use it for sides that are small
    by construction (reports with one row per city, parameter lists), not for
    tables that grow with the data.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
