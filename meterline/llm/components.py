"""Connected components of an undirected graph by alternating star contraction.

Every round points each node's neighbours at the smallest node around it, first
those with larger ids, then those with smaller ones. The edges turn into stars
whose centre is the smallest node of the component, after a number of rounds
that grows with the logarithm of the graph. Minima are aggregated before the
shuffle, and the joins can be split when one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.workspace import stored


def components(edges: DataFrame, step: str = "components") -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``.

    The component is the smallest node that can be reached. Repeated edges,
    either direction and edges from a node to itself make no difference; nodes
    without an edge to another node do not appear.
    """
    edges = stored(_downward(edges), step)
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = stored(_small_star(_large_star(edges)), step)
    centres = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.withColumn("component", F.col("node"))
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``a`` to its smaller node ``b``."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return _downward(
        both.join(least, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(moved.unionByName(least.select("a", F.col("least").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and a sum of hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
