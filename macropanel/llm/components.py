"""Distributed computation of a graph's connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.workspace import Workspace


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("is_inner")
    )
    return nodes.agg(F.count_if("is_inner")).first()[0] == 0


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, component)`` for each endpoint of the ``(first, second)`` edges.

    The component ID is its smallest node ID. Alternating large-star and small-star steps (Kiveris et al., 2014)
    converge in a logarithmic number of iterations, even on a path graph. Skew from high-degree nodes is limited to
    a partially aggregated minimum and to joins whose partitions Spark can split.
    """
    oriented = input_edges.select(
        F.greatest("first", "second").alias("high"),
        F.least("first", "second").alias("low"),
    )
    edges = workspace.store(oriented.filter("high != low").distinct())
    while not _is_forest_of_stars(edges):
        min_neighbours = workspace.store(_smallest_neighbours(edges))
        large_star_df = edges.join(
            min_neighbours, F.col("low") == F.col("node"), "left"
        )
        edges = workspace.store(
            large_star_df.select("high", F.coalesce("smallest", "low").alias("low"))
        )
        small_star_df = edges.join(
            workspace.store(_smallest_neighbours(edges)), F.col("high") == F.col("node")
        )
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = workspace.store(
            small_star_df.select(
                new_high.alias("high"), F.col("smallest").alias("low")
            ).distinct()
        )
    roots = edges.select(F.col("low").alias("high"), "low").distinct()
    return workspace.store(edges.union(roots).toDF("node", "component"))
