"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size, not with its diameter.
The edge count never increases, and no node's adjacency list is ever collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup
from tripmart.runtime import materialize


def find_connected_components(
    pairs_df: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Add a ``group`` column with the smallest node in each row's connected component.

    Nodes are connected when they share a non-null ``link_col`` value. Nodes must not be null.
    ``pairs_df`` is computed only once.
    """
    pairs_df = materialize(pairs_df, "links")
    linked_df = pairs_df.select(node_col, link_col).dropna()
    # Connecting each node to its link's smallest node yields the same components as all pairs.
    min_nodes_df = linked_df.groupBy(link_col).agg(F.min(node_col).alias("low"))
    edges_df = lookup(linked_df, min_nodes_df, [link_col]).select(
        F.col(node_col).alias("high"), "low"
    )
    roots_df = contract_edges(edges_df).toDF(node_col, "group")
    return lookup(pairs_df, roots_df, [node_col]).withColumn(
        "group", F.coalesce("group", node_col)
    )


def contract_edges(edges_df: DataFrame) -> DataFrame:
    """Contract edges (``high``, ``low``) until each points to its component's smallest node.

    Requires ``high >= low``. Every non-root node appears as a ``high`` in the result.
    """
    edges_df = _materialize_edges(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = _materialize_edges(
            _small_star(_materialize_edges(_large_star(edges_df)))
        )
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    return lookup(edges_df, min_neighbours_df, ["low"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges_df, min_neighbours_df, ["high"])
        .select(new_high, "smallest")
        .toDF("high", "low")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
