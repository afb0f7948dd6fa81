"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from versewood.llm.groups import with_group_totals
from versewood.llm.staging import ScratchTables


def connected_components(input_edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns of any orderable type. Each step is materialised in ``scratch``,
    never increases the edge count, and splits high-degree nodes to limit skew. The number of steps
    grows with the logarithm of the largest component's size, regardless of its diameter.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("root")
    edges = input_edges.select(*endpoints).filter(col("node") != col("root"))
    while True:
        edges = scratch.store("stars", edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(scratch.store("stars", _large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees_df = edges_by_node.agg(
        count("*").alias("links"), F.min("other").alias("smallest")
    )
    return degrees_df.filter(
        (col("links") > 1) & (col("smallest") < col("node"))
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = with_group_totals(
        _symmetrize_edges(edges), "node", "other", F.min("other").alias("smallest")
    )
    larger_df = adjacency_df.filter(col("other") > col("node"))
    return larger_df.select(
        col("other").alias("node"), least("smallest", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    adjacency_df = with_group_totals(
        edges, "node", "root", F.min("root").alias("smallest")
    )
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return adjacency_df.select(source_node.alias("node"), col("smallest").alias("root"))
