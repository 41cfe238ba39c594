"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter. Adjacency lists are never
collected: each step is a per-node minimum followed by a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.distributed.joins import skew_join
from foliomill.storage.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where the root is its component's minimum."""
    oriented_df = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(oriented_df.where(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = skew_join(edges_df, min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its minimum neighbour."""
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        src_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees_df.where((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
