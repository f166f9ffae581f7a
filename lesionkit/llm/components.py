"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionkit.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); a component is named by its smallest node.

    Each round takes the smallest name among a node and its neighbours, then
    the name that this name's node has by now, so that names cross long paths
    in few rounds. Rounds end when no name changes.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a <> b").distinct().checkpoint()
    names = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
    names = names.checkpoint()
    while True:
        near = both.join(names.select(F.col("node").alias("b"), F.col("component").alias("c")), "b")
        near = near.groupBy("a").agg(F.min("c").alias("c")).withColumnRenamed("a", "node")
        closer = names.join(near, "node").select(
            "node", F.least("component", "c").alias("next"), F.col("component").alias("before")
        )
        jump = closer.select(F.col("node").alias("next"), F.col("next").alias("far"))
        moved = closer.join(jump, "next", "left").select(
            "node", F.least("next", "far").alias("component"), (F.least("next", "far") < F.col("before")).alias("moved")
        )
        moved = moved.checkpoint()
        names = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return names
