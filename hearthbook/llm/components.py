"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.joins import checkpoint_and_free_shuffles, with_group_aggregates


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (`node`, `other`), map each `node` to `root`, the smallest node in its component.

    Root nodes are omitted from the output. Every iteration is checkpointed, and the number of iterations is
    logarithmic in the size of the largest component.
    """
    oriented = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = checkpoint_and_free_shuffles(oriented.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_free_shuffles(
            _small_star(checkpoint_and_free_shuffles(_large_star(edges))).distinct()
        )
    return edges.withColumnRenamed("other", "root")


def with_component_roots(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `root` column with the smallest node in each `node`'s component, which may be the node itself."""
    return nodes.join(find_connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", ["other"], F.min("other").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    neighbors = _with_min_neighbor(_symmetrize_edges(edges))
    return neighbors.filter("other > node").selectExpr(
        "other AS node", "least(node, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return _with_min_neighbor(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("smallest"))
    )
    return nodes.filter("smallest < node AND degree > 1").count() == 0
