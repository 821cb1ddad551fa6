"""A pre-partitioned edge table that is shuffled once and reused in iterative joins."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.lookup import lookup
from paperpulse.operators.sizing import get_shuffle_partitions

EDGES_PER_SHARD = 50_000


class Adjacency:
    """Context manager that caches ``edges``, partitioned and sorted by the join key ``end``.

    Joins then shuffle only the node values. To handle skew, the edges of a high-degree node (hub)
    are salted into shards and its value is replicated to each shard. Lost partitions are recomputed
    from the source table.
    """

    def __init__(self, edges: DataFrame, end: str, other_end: str):
        self._end = end
        self._hubs = None
        num_shards = math.ceil(edges.count() / EDGES_PER_SHARD)
        if num_shards > 1:
            hub_degrees = (
                edges.groupBy(end).count().filter(F.col("count") > EDGES_PER_SHARD)
            )
            keyed_df = hub_degrees.withColumn(end, F.col(end).cast("string"))
            self._hubs = lookup(keyed_df, end, F.ceil(F.col("count") / EDGES_PER_SHARD))
        num_partitions = max(
            min(num_shards, get_shuffle_partitions(edges.sparkSession)), 1
        )
        self._edges = (
            self._with_shards(edges)
            .select(
                *edges.columns, F.pmod(F.xxhash64(other_end), "_shards").alias("_shard")
            )
            .repartition(num_partitions, end, "_shard")
            .sortWithinPartitions(end, "_shard")
        )

    def __enter__(self) -> "Adjacency":
        self._edges.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()

    def join(self, values: DataFrame) -> DataFrame:
        """Inner-join the edges with the per-node ``values`` on the ``end`` column."""
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        replicated_df = self._with_shards(values).select(
            *values.columns, shard_ids.alias("_shard")
        )
        return self._edges.join(replicated_df, [self._end, "_shard"]).drop("_shard")

    def _with_shards(self, rows: DataFrame) -> DataFrame:
        if self._hubs is None:
            return rows.withColumn("_shards", F.lit(1).cast("bigint"))
        keyed_df = rows.withColumn("_hub", F.col(self._end).cast("string"))
        return self._hubs.attach(keyed_df, "_hub", "_shards").fillna({"_shards": 1})
