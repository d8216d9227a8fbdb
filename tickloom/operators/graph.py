"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.frames import join_aggregate
from tickloom.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by the undirected edges ``(a, b)`` with ``component``, its smallest reachable node.

    The number of iterations grows with the logarithm of a component's size, not with its diameter.
    """
    graph = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    graph = materialize(graph.where(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(graph):
        graph = materialize(_small_star(_large_star(graph)))
    roots = graph.select(F.col("other").alias("node"), "other").distinct()
    return graph.unionByName(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_aggregate(
        edges,
        edges.groupBy("node").agg(F.min(F.least("node", "other")).alias("least")),
        "node",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "other")).alias("node")
    new_edges = _with_min_neighbour(edges).select(
        endpoints, F.col("least").alias("other")
    )
    return new_edges.where(F.col("node") != F.col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("other").alias("least"))
    )
    return nodes.where(
        (F.col("least") < F.col("node")) & (F.col("links") > 1)
    ).isEmpty()
