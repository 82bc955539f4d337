"""Graph analytics on the product co-purchase graph.

The graph's edges are the frequent product pairs; both algorithms iterate
joins and aggregates over the edge list, checkpointing to the shared
checkpoint folder every round so the lineage (and recovery after a lost
executor) stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.baskets import product_pair_counts
from orderlens.plans.components import connected_components
from orderlens.sources.tables import Tables

# Nodes whose numbers are sent to every task, 16 bytes each; more are joined by a shuffle.
MAX_BROADCAST_NODES = 2_000_000


def _both_ways(edges: DataFrame, weight: str) -> DataFrame:
    """Each edge as ``src, dst, w`` from either end, made from one pass over ``edges``."""
    a, b = F.col("product_a"), F.col("product_b")
    ends = F.array(F.struct(a.alias("src"), b.alias("dst")), F.struct(b.alias("src"), a.alias("dst")))
    return edges.select(F.inline(ends), F.col(weight).alias("w"))


def product_co_purchase_components(t: Tables, min_orders: int = 10) -> DataFrame:
    """``(product_id, component_id)``: the smallest product id that each product is connected to
    through pairs bought together in at least ``min_orders`` orders."""
    return (connected_components(product_pair_counts(t, min_orders), "product_a", "product_b")
            .withColumnsRenamed({"node": "product_id", "component": "component_id"}))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      max_iter: int = 200) -> DataFrame:
    """Stationary scores of ``s(v) = (1-d)/N + d * sum_u s(u) w(u,v) / W(u)``
    on an undirected weighted graph (every node has an edge, so no mass is
    lost and the scores sum to 1).

    With ``s = W z`` the equations are symmetric, and conjugate gradients solve them in far fewer
    rounds than repeated walks. A round reads the edges once. It starts from the
    scores of a walk without jumps, ``W(v) / sum(W)``, and ends when both sides of the
    equations differ by less than ``tol`` in all."""
    links = _both_ways(edges, "n_orders").repartition("src").checkpoint(eager=True)
    nodes = links.groupBy(F.col("src").alias("node")).agg(F.sum("w").cast("double").alias("total")).checkpoint(eager=True)
    n, weight = nodes.agg(F.count("*"), F.sum("total")).first()
    if n == 0:
        return nodes.select(F.col("node").alias("product_id"), F.lit(0.0).alias("score"))
    # Per node: its part of the solution, what its equation lacks, and the direction of the next step.
    rest, total = F.col("rest"), F.col("total")
    state = (nodes.withColumn("z", F.lit(1.0 / weight)).withColumn("rest", (1 - damping) * (F.lit(1.0 / n) - total / weight))
             .withColumn("step", rest / total))
    for _ in range(max_iter):
        steps = state.select(F.col("node").alias("src"), "step")
        flow = (links.join(F.broadcast(steps) if n <= MAX_BROADCAST_NODES else steps, "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("w") * F.col("step")).alias("inflow")))
        # Each round is stored, so a lost executor repeats only its own part of one round.
        state = state.join(flow, "node").withColumn("change", total * F.col("step") - damping * F.col("inflow")).drop("inflow").checkpoint(eager=True)
        change = F.col("change")
        lacking, size, along, mixed, square = state.agg(
            F.sum(F.abs(rest)), F.sum(rest * rest / total), F.sum(F.col("step") * change),
            F.sum(rest * change / total), F.sum(change * change / total)).first()
        if lacking < tol:
            break
        length = size / along
        turn = max(size - 2 * length * mixed + length * length * square, 0.0) / size
        state = (state.withColumn("z", F.col("z") + length * F.col("step")).withColumn("rest", rest - length * change)
                 .withColumn("step", rest / total + turn * F.col("step")).drop("change"))
    return state.select(F.col("node").alias("product_id"), (total * F.col("z")).alias("score"))


def product_rank(t: Tables, min_orders: int = 10) -> DataFrame:
    return weighted_pagerank(product_pair_counts(t, min_orders))
