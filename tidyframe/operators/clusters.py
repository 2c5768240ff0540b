"""Connected components, by turning every component into a star around its smallest node.

Each round links every node's larger neighbours to its smallest one, then does the same with the
smaller neighbours. Long chains shrink by a constant factor per round, so the number of rounds grows
with the logarithm of the longest chain. A round is a few joins and aggregations over the edges; its
result is checkpointed to the session's shared checkpoint folder, so a lost executor recomputes only
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, left: str, right: str, label: str = "component") -> DataFrame:
    """(``left``, label) with the smallest node of its component, for every node that has an edge to another."""
    links = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b").distinct()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == seen:
            return links.select(F.col("a").alias(left), F.col("b").alias(label)).unionByName(
                links.select(F.col("b").alias(left), F.col("b").alias(label)).distinct()
            )
        seen = state


def min_label_components(edges: DataFrame, node: str, token: str, label: str = "component") -> DataFrame:
    """Smallest node id of each node's component, for nodes with at least one token.

    Nodes are linked through shared tokens; each is linked to the smallest node of its tokens, so a
    token shared by very many nodes gives no more links than it has nodes.
    """
    edges = edges.select(node, token).where(F.col(token).isNotNull()).distinct()
    smallest = edges.groupBy(token).agg(F.min(node).alias("_smallest"))
    linked = connected_components(edges.join(smallest, token), node, "_smallest", label)
    nodes = edges.select(node).distinct()
    return nodes.join(linked, node, "left").withColumn(label, F.coalesce(label, node))
