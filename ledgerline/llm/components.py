"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import checkpointed


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``larger``: link the neighbours above the node, else those below it and the node itself. Both
    keep components as they are. The minima come from a partial aggregate and a join, so a node with
    a very large share of the edges is summed where its edges are, and its join partition can be split.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    links = edges.union(turned) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = links.join(least, "a")
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select("b", "m").union(least.select("a", "m")).toDF("a", "b")
    return out.where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of its component, for every node that has an edge.

    ``edges`` has two columns of one sortable type. Rounds of linking to the smallest neighbour
    alternate over the nodes above and below, until all edges are stars around their roots; their
    number grows with the logarithm of the nodes. Each round's edges are checkpointed, so that a
    lost executor costs one round at most.
    """
    edges = checkpointed(edges.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.toDF("node", "root")
        seen = state
        edges = checkpointed(_to_smallest(_to_smallest(edges, True), False))
