"""Connected components of a graph stored as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). They never increase the edge count, and reduce a chain of n nodes to a star in about log n iterations, where
label propagation would take n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stallwatch.operators.skew import lookup
from stallwatch.scratch import IterationCheckpointer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component. ``edges`` must have exactly two columns, both non-null.

    Returns ``node`` and ``root`` for every node that is not itself a root.
    """
    src, dst = map(col, edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    checkpointer = IterationCheckpointer("links")
    current_edges = checkpointer.advance(oriented_edges.distinct())
    while not _is_forest_of_stars(current_edges):
        current_edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(current_edges)))
        )
    return current_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    with_min_root = lookup(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return with_min_root.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root = lookup(edges, _min_root_per_node(edges), "node")
    return with_min_root.select(
        new_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("side") == 0).alias("has_root")
    )
    return degrees.filter(col("has_root") & (col("links") > 1)).isEmpty()
