"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size rather than with its diameter, and the edge count
never increases. A node's neighbours are only aggregated to their minimum, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, given undirected (``node``, ``other``) edges.

    A component's ID is its smallest node. Nodes may be of any orderable type.
    """
    oriented_edges = edges.where("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = stage_to_parquet(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = stage_to_parquet(_small_star(stage_to_parquet(_large_star(edges))))
    members = edges.selectExpr("node", "other AS component")
    return members.union(edges.select("other", "other").distinct())


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    min_neighbours = directed_edges.groupBy("node").agg(
        F.min("other").alias("smallest")
    )
    return look_up(directed_edges, stage_to_parquet(min_neighbours), ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = _with_min_neighbour(_symmetrize_edges(edges)).where("other > node")
    return directed_edges.selectExpr("other AS node", "least(node, smallest) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    directed_edges = _with_min_neighbour(edges)
    rewired_edges = directed_edges.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return rewired_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_status = edges_by_node.agg(
        F.expr("count(*) > 1 AND bool_or(other < node)").alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
