"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a min aggregation,
which is combined map-side, and a join, whose skewed partitions Spark splits for high-degree nodes.
"""

from pyspark.sql import DataFrame

from flowsentry.llm.frames import join_group_aggregates, checkpoint_and_release_shuffles
from flowsentry.operators.frames import aggregate_by


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for each non-root node in ``edges_df`` (``node``, ``other``).

    Two nodes are connected if they share a root. A node with no output row is its own root.
    """
    edges_df = checkpoint_and_release_shuffles(
        edges_df.filter("node != other").select("node", "other").distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_and_release_shuffles(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("other", "root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, other, false) AS (node, points)"
    )
    return (
        aggregate_by(
            endpoints_df, ["node"], is_inner="bool_or(points) AND count(*) > 1"
        )
        .filter("is_inner")
        .count()
        == 0
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    undirected_df = edges_df.selectExpr(
        "stack(2, node, other, other, node) AS (centre, neighbour)"
    )
    min_node_df = aggregate_by(
        undirected_df, ["centre"], other="least(centre, min(neighbour))"
    )
    return join_group_aggregates(
        undirected_df.filter("neighbour > centre"), min_node_df, "centre"
    ).selectExpr("neighbour AS node", "other")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum. Edges must satisfy ``node > other``."""
    joined_df = join_group_aggregates(
        edges_df, aggregate_by(edges_df, ["node"], least="min(other)"), "node"
    )
    return joined_df.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()
