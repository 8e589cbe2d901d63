"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.storage import materialize_compact


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes get no row, and edges with a null endpoint are ignored. Every iteration is materialized,
    so losing an executor recomputes at most one iteration. Adjacency lists are never collected: the
    minimum neighbour is aggregated and joined back, and Spark can split that join's skewed partitions.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while True:
        edges = materialize_compact(edges.distinct(), "stars")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def with_roots(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    """Add the component ``root`` of the node in ``node_col``, defaulting to the node itself."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("root", F.coalesce("root", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Re-derive the join key: joining on the grouping key would skip the shuffle needed to split a skewed join.
    return (
        edges.groupBy("high")
        .agg(F.max("high").alias("node"), F.min("low").alias("smallest"))
        .drop("high")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").count() == 0
