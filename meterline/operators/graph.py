"""Stationary importance of zones in the trip flow graph (PageRank by power iteration).

Edges are trip counts between zones, aggregated from the facts with a partial
aggregate; the graph therefore has at most (zones x zones) edges whatever the
number of trips. Each iteration is a join of edge weights to the current
ranks and a sum per destination; lineage is cut with ``checkpoint()`` into
the session's shared checkpoint folder every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import broadcast_if_small
from meterline.workspace import checkpoint_root


def flow_edges(facts: DataFrame, src: str = "PickupLocationId", dst: str = "DropLocationId") -> DataFrame:
    """``(src, dst, w)``: trips per ordered zone pair, self-loops included."""
    return facts.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 200, check_every: int = 10) -> DataFrame:
    """PageRank fixed point of a weighted directed graph; ``(node, score)`` with scores summing to 1.

    r(b) = (1 - d)/n + d * (sum_a r(a) w(a,b)/out(a) + sum over dangling a of r(a)/n).

    Each step references the previous ranks once: it computes
    r'(b) = (1 - d)/n + d * inflow(b), and since the ranks sum to 1 the mass
    held by dangling nodes is exactly 1 - sum(r'), spread evenly. That sum is
    a window over the node set, whose size is bounded by the number of zones.
    Iterates until the L1 change over a block of ``check_every`` steps is
    below ``tol``; not getting there in ``max_iter`` steps is an error.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    probs = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")).checkpoint()
    small_nodes = broadcast_if_small(nodes)
    everything = Window.partitionBy()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    done = 0
    while done < max_iter:
        previous = ranks
        for _ in range(min(check_every, max_iter - done)):
            flow = probs.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("inflow")
            )
            partial = small_nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("_r")
            )
            ranks = partial.select("node", (F.col("_r") + (F.lit(1.0) - F.sum("_r").over(everything)) / F.lit(n)).alias("rank"))
            done += 1
        ranks = ranks.checkpoint()
        change = ranks.join(previous.withColumnRenamed("rank", "_prev"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev")))
        ).first()[0]
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
    return ranks.select(F.col("node"), F.col("rank").alias("score"))
