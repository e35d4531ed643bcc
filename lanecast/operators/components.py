"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.sources.files import checkpoint_to_shared_folder


def connected_components(edges: DataFrame, group_col: str) -> DataFrame:
    """Label every `node` in the edge list (`one`, `other`) with its `component`, separately per `group_col` value.

    Each iteration draws a new pseudo-random order and merges every node into the first among itself and its
    neighbours. The graph shrinks by a constant factor per iteration regardless of its shape, so even long chains
    need only O(log n) iterations.
    """
    merge_history = []
    for seed in count():
        canonical_edges = edges.select(
            group_col,
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        edges = checkpoint_to_shared_folder(
            canonical_edges.filter(F.col("one") != F.col("other")).distinct()
        )
        if edges.isEmpty():
            break
        min_hash_node = F.when(
            F.xxhash64("one", F.lit(seed)) < F.xxhash64("other", F.lit(seed)),
            F.col("one"),
        )
        endpoints = edges.select(
            group_col,
            F.explode(F.array("one", "other")).alias("node"),
            min_hash_node.otherwise(F.col("other")).alias("candidate"),
        )
        merges = endpoints.groupBy(group_col, "node").agg(
            F.min_by("candidate", F.xxhash64("candidate", F.lit(seed))).alias(
                "component"
            )
        )
        merge_history.append(merges)
        edges = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "one", merges, group_col),
            "other",
            merges,
            group_col,
        )

    labels = edges.select(
        group_col, F.col("one").alias("node"), F.col("other").alias("component")
    )
    for merges in reversed(merge_history):
        labels = _relabel_merged_nodes(merges, "component", labels, group_col)
    return labels


def _relabel_merged_nodes(
    df: DataFrame, node_col: str, merges: DataFrame, group_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its component from `merges`, leaving unmatched nodes unchanged."""
    targets = merges.select(
        group_col, F.col("node").alias(node_col), F.col("component").alias("target")
    )
    joined = df.join(targets, [group_col, node_col], "left")
    return joined.withColumn(node_col, F.coalesce("target", node_col)).drop("target")
