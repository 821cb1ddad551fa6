"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). No step increases
the edge count or collects an adjacency list, and the number of iterations grows logarithmically
with the graph's size rather than with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import drop_materialized, materialize


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node reachable from each node via the two-column ``edges``."""
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    links = materialize(links.filter("node != parent").distinct())
    converged = False
    while not converged:
        large_star_links = _large_star(links)
        drop_materialized(links)
        links = _small_star(large_star_links)
        converged = large_star_links.unionByName(links).filter("is_new").isEmpty()
        drop_materialized(large_star_links)
    roots = links.select(
        F.col("node").alias(node_col), F.col("parent").alias("component")
    )
    return nodes.join(roots, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's parent with that parent's smallest parent, if it has one."""
    grandparents = _smallest_parents(links).withColumnRenamed("node", "parent")
    return _deduplicate_links(
        join_per_key(links, grandparents, "parent", "left").select(
            "node",
            F.coalesce("smallest", "parent").alias("parent"),
            F.col("smallest").isNotNull().alias("is_new"),
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    needs_relink = F.col("parent") != F.col("smallest")
    return _deduplicate_links(
        join_per_key(links, _smallest_parents(links), "node").select(
            F.when(needs_relink, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("smallest").alias("parent"),
            needs_relink.alias("is_new"),
        )
    )


def _smallest_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("smallest"))


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("node", "parent").agg(F.bool_or("is_new").alias("is_new"))
    )
