"""Connected components by alternating large-star and small-star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, long paths shrink geometrically, and adjacency lists are never collected: each step
is a min aggregation and a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from retail_mart.operators.joins import skew_safe_join
from retail_mart.operators.lineage import materialize_as_parquet


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row."""
    canonical_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    canonical_edges = materialize_as_parquet(
        canonical_edges.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize_as_parquet(
            _small_star(_large_star(canonical_edges))
        )
    return canonical_edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_alias, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
