"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from churnledger.operators.joins import lookup_join
from churnledger.runtime import checkpoint


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return ``(child, parent)`` for each non-root node, where ``parent`` is its component's root (minimum node ID).

    ``node_pairs`` is an edge list with two node ID columns. The number of iterations is logarithmic
    in the length of the longest path, and each iteration is checkpointed.
    """
    node_columns = node_pairs.columns
    edges = node_pairs.select(
        greatest(*node_columns).alias("child"), least(*node_columns).alias("parent")
    )
    edges = checkpoint(edges.filter(col("child") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_compress_paths(checkpoint(_link_to_min_parent(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or(col("role") == "child").alias("is_child")
    )
    return nodes.filter(col("is_child") & (col("edges") > 1)).count() == 0


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each child and its other parents to its minimum parent (the small-star step)."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    new_child = when(col("parent") == col("smallest"), col("child")).otherwise(
        col("parent")
    )
    return lookup_join(edges, min_parents, ["child"]).select(
        new_child.alias("child"), col("smallest").alias("parent")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("child")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("child", "parent")
    )
    joined = lookup_join(edges, grandparents, ["parent"], "left")
    return joined.select(
        "child", coalesce("grandparent", "parent").alias("parent")
    ).distinct()
