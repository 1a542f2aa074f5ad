"""Distributed connected components for arbitrarily large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node connected to it by edges (``a``, ``b``).

    Roots have no output row. Each node takes its smallest neighbour as its parent, if smaller than
    itself. The resulting trees are contracted into single nodes, and the algorithm recurses on the
    remaining edges. Every two rounds at least halve the node count. Neighbours are only ever
    aggregated, and every join reads materialized data, so adaptive query execution can split the
    skewed join key of a large component.
    """
    oriented_df = edges_df.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges_df = materialize(oriented_df.filter("a != b").distinct())
    parents_df = edges_df.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("root")
    )
    if edges_df.isEmpty():
        return parents_df.limit(0)
    trees_df = _compress_paths(materialize(parents_df))
    merged_df = connected_components(
        map_to_root(map_to_root(edges_df, "a", trees_df), "b", trees_df)
    )
    return map_to_root(trees_df, "root", merged_df).unionByName(merged_df)


def map_to_root(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    roots_df = components_df.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined_df = df.join(roots_df, node_col, "left")
    return joined_df.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def _compress_paths(trees_df: DataFrame) -> DataFrame:
    """Point every node at its root by pointer jumping, doubling the distance each iteration."""
    while True:
        updated_df = materialize(
            map_to_root(trees_df.withColumn("was", F.col("root")), "root", trees_df)
        )
        trees_df = updated_df.select("node", "root")
        if updated_df.filter("root != was").isEmpty():
            return trees_df
