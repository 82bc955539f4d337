"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import scratch_path


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Alternates two steps until nothing changes: each node hangs its larger neighbours below the
    smallest node it knows, then itself and its smaller neighbours. Long paths halve with every
    round, so the number of rounds grows with the logarithm of the graph's size. Every round is
    written to the shared checkpoint folder. Self-loops and null ends are ignored."""
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    links = _saved(links, "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = (both.where(F.col("near") > F.col("node")).join(lowest, "node")
                 .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        lowest = large.groupBy("node").agg(F.min("near").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "near")).alias("node"), F.col("low").alias("near"))
        links = _saved(small.where("node != near").distinct(), "components")
        # The smallest node of a component never is on the left, so its edges name it.
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return links.select("node", F.col("near").alias("component")).unionByName(roots)
