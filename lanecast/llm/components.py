"""Connected components by hooking nodes to smaller ones and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.sources.files import checkpoint_to_shared_folder


def label_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, label each `node` with the smallest node in its `component`, which is omitted.

    The edge count never grows, and the number of iterations is logarithmic in the path length. Star graphs formed by
    groups of duplicates converge in one or two iterations. Every iteration is checkpointed.
    """
    # Each iteration reads the edges twice, so checkpoint them to keep both reads consistent.
    edges = checkpoint_to_shared_folder(edges)
    while True:
        oriented_edges = edges.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        oriented_edges = oriented_edges.filter(F.col("node") != F.col("other"))
        parents = checkpoint_to_shared_folder(
            oriented_edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        neighbor_parents = parents.select(
            F.col("node").alias("other"), F.col("parent").alias("beyond")
        )
        is_parent_edge = F.col("other") == F.col("parent")
        # Shortcut each parent edge to the grandparent, and reconnect every other edge to the parents of its endpoints.
        edges_with_parents = (
            oriented_edges.distinct()
            .join(parents, "node")
            .join(neighbor_parents, "other", "left")
        )
        edges = checkpoint_to_shared_folder(
            edges_with_parents.select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("beyond", "other").alias("other"),
                (~is_parent_edge | F.isnotnull("beyond")).alias("moved"),
            )
        )
        if not edges.filter("moved").count():
            return parents.withColumnRenamed("parent", "component")
