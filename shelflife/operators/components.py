"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in about log(n)
iterations regardless of graph diameter and never increases the edge count. A node's neighbours are processed only
through aggregations and salted joins, so even a node with a third of all edges is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct, when

from shelflife.operators.skew import lookup_join
from shelflife.session import checkpoint


def edges_from_shared_values(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build (``child``, ``parent``) edges linking each node to the smallest node with the same ``value_cols``."""
    node_bounds = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("_last")
    )
    shared_values = node_bounds.where(col("parent") < col("_last"))
    edges = lookup_join(df, shared_values, value_cols).select(
        col(node_col).alias("child"), "parent"
    )
    return edges.where(col("child") > col("parent"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to the smallest node in its component, as ``parent``. Root nodes have no row of their own.

    Every input edge must satisfy ``child > parent``.
    """
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    directions = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in [edges.columns, edges.columns[::-1]]
    )
    return edges.select(inline(array(*directions)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent, if it has one."""
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF("parent", "least")
    joined = lookup_join(edges, min_parents, ["parent"], "left")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("least"))
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    return (
        lookup_join(edges, min_parents, ["child"])
        .select(new_child.alias("child"), col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("edges"), F.min("other").alias("least"))
    )
    return degrees.where((col("least") < col("node")) & (col("edges") > 1)).isEmpty()
