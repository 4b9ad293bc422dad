"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stored edges that one task reads; small graphs thus don't leave many tiny shuffle files.
EDGES_PER_TASK = 500_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(least, "u")
    smaller = linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge; the component is its smallest node.

    ``edges`` has columns ``u`` and ``v`` of one orderable type; direction, repeats and
    self-links don't matter. Large-star and small-star steps alternate until the edges
    stop changing, which takes a number of rounds logarithmic in the size of the largest
    component. Each round is checkpointed, so a lost executor repeats one round at most,
    and a node with very many neighbours is only aggregated and joined, never gathered.
    """
    edges = (
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        tasks = 8 + state[0] // EDGES_PER_TASK
        # Only stored edges are coalesced. Joins keep their sort buffers until their task ends, so a task that
        # ran the joins of many shuffle partitions, one after the other, would hold the buffers of them all.
        edges = _small_star(_large_star(edges.coalesce(tasks))).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
