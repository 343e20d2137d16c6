"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsight.session import checkpoint


def _pointers(edges: DataFrame) -> DataFrame:
    """(node, top): every node points to the smallest of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("top")))


def _followed(up: DataFrame) -> DataFrame:
    """The pointers with one more step taken, and whether that moved them."""
    over = up.select(F.col("node").alias("top"), F.col("top").alias("next"))
    return checkpoint(up.join(over, "top").select("node", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")))


def nearby_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); nodes with equal labels are connected.

    Much cheaper than ``components``, but a component may have several labels.  Stars that
    share their centres mostly have one.
    """
    return _followed(_pointers(edges)).select("node", F.col("top").alias("label"))


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b); the label is its component's smallest node.

    Every node points to its smallest neighbour, pointers are followed to their ends by
    doubling, and the ends become the nodes of a smaller graph, until no edge is left.
    """
    labels, edges = None, checkpoint(edges.select("a", "b").where("a != b").distinct())
    while labels is None or edges.limit(1).count():
        up = _pointers(edges)
        while True:
            up = _followed(up)
            moved, up = up.where("moved").limit(1).count(), up.drop("moved")
            if not moved:
                break
        ends = up.select(F.col("node").alias("label"), "top")
        labels = up.withColumnRenamed("top", "label") if labels is None else labels.join(ends, "label", "left").select("node", F.coalesce("top", "label").alias("label"))
        edge_ends = lambda side: up.select(F.col("node").alias(side), F.col("top").alias(f"{side}_top"))
        edges = checkpoint(
            edges.join(edge_ends("a"), "a").join(edge_ends("b"), "b").select(F.col("a_top").alias("a"), F.col("b_top").alias("b")).where("a != b").distinct()
        )
    return checkpoint(labels)
