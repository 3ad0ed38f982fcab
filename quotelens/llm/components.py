"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.llm.tables import stored


def _star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Join every (node, neighbour) with the node's lowest label."""
    return edges.join(stored(lowest, "component-minima"), "node")


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge only, to a node without any: then those are the components."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionByName(edges.select(F.col("other").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is connected to.

    A node's neighbours are never gathered: minima are aggregated before they are shuffled, and
    joined back to the edges, so a node with very many links is spread over many tasks. Links of a
    node to itself and repeated links are allowed.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "component-edges")
    while not _settled(edges):
        # Large star: link larger neighbours to the smallest neighbour.
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = _star(both, lowest).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        edges = stored(large.where("node <> other").distinct(), "component-edges")
        # Small star: link smaller neighbours and the node itself to the smallest neighbour.
        lowest = edges.groupBy("node").agg(F.min("other").alias("low"))
        small = _star(edges, lowest).select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
        edges = stored(small.where("node <> other").distinct(), "component-edges")
    low = edges.groupBy("other").agg(F.first("other").alias("component")).select(F.col("other").alias("node"), "component")
    return edges.select("node", F.col("other").alias("component")).unionByName(low)
