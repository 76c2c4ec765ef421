"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step collects a node's adjacency list: each is a partial aggregation and a join, which Spark can split on skewed
keys. Every step is materialized to shared storage, so losing an executor recomputes at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from shelfcast.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component, given (``node``, ``other``) edges.

    Root nodes are omitted from the result.
    """
    directed_df = edges_df.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    links_df = materialize(directed_df.filter("node > root").distinct())
    while not _is_forest_of_stars(links_df):
        links_df = _small_star(_large_star(links_df))
    return links_df


def _min_root_per_node(links_df: DataFrame) -> DataFrame:
    return materialize(links_df.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Redirect each edge from its root to that root's minimum neighbour, if it has a smaller one."""
    joined_df = links_df.join(
        _min_root_per_node(links_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return materialize(
        joined_df.select("node", coalesce("least", "root").alias("root")).distinct()
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined_df = links_df.join(_min_root_per_node(links_df), "node")
    relinked_df = joined_df.select(
        explode(array("node", "root")).alias("node"), col("least").alias("root")
    )
    return materialize(relinked_df.filter("node > root").distinct())


def _is_forest_of_stars(links_df: DataFrame) -> bool:
    endpoints_df = links_df.select(
        posexplode(array("node", "root")).alias("is_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("links"), F.min("is_root").alias("is_only_root")
    )
    return degrees_df.filter("links > 1 AND is_only_root = 0").isEmpty()
