"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). They never increase the edge count, and converge in few iterations even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainsight.operators.core.lookup import lookup
from mainsight.session import materialize_as_table


def connected_components(graph_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return `(node, component)` for every connected node except each component's minimum node, which is its ID."""
    edges_df = materialize_as_table(
        graph_df.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _has_converged(edges_df):
        edges_df = materialize_as_table(_small_star(_large_star(edges_df)))
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges_df,
        _find_min_neighbours(edges_df).withColumnRenamed("high", "low"),
        "low",
        spread_by="high",
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup(
        edges_df, _find_min_neighbours(edges_df), "high", "inner", spread_by="low"
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes_df.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
