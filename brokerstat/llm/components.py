"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerstat.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``, where root is the smallest node reachable.

    Each round points a node's larger neighbours, then the node and its smaller neighbours, at the
    smallest node around.  Links only ever become shorter, their number does not grow, and the
    rounds needed grow with the logarithm of the longest path.  Every round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    edges = stored(_sorted(links.select("a", "b").where("a <> b")), "links")
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        # Stored, so that adaptive execution can split a node with very many links in the join.
        lowest = stored(both.groupBy("node").agg(F.min("near").alias("low")).select(
            "node", F.least("node", "low").alias("low")), "lowest_neighbours")
        larger = both.where("near > node").join(lowest, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
        edges_up = _sorted(larger.where("a <> b"))
        lowest = edges_up.groupBy("b").agg(F.min("a").alias("low"))
        smaller = edges_up.join(lowest, "b")
        after = stored(_sorted(
            smaller.select(F.col("a"), F.col("low")).union(lowest.select("b", "low")).toDF("a", "b").where("a <> b")),
            "links")
        if _signature(after) == _signature(edges):
            break
        edges = after
    stars = edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def _sorted(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first."""
    a, b = links.columns
    return links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
