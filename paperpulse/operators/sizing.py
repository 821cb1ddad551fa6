"""Partition sizing and safeguards for unusually large or skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

HOT_KEY_THRESHOLD = 64
MAX_CROWDED_KEYS = 1_000
TEXT_BYTES_PER_TASK = 16 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fan_out(
    rows: DataFrame, *keys: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition before a fan-out, since Spark would size partitions by the smaller input."""
    return rows.repartition(
        max(get_shuffle_partitions(rows.sparkSession), min_tasks), *keys
    )


def estimate_text_partitions(rows: DataFrame, column: str) -> int:
    """Estimate a partition count that bounds ``column`` bytes per task and keeps all cores busy.

    Spark sizes partitions by the compressed text, but exploded terms use over ten times the memory.
    """
    (total_bytes,) = rows.select(F.sum(F.octet_length(column))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil((total_bytes or 0) / TEXT_BYTES_PER_TASK), cores)


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` to the driver, or return ``None`` if it has more than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def join_per_key(
    rows: DataFrame, aggregates: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate with one row per key onto ``rows``, which may contain hot keys.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle. An aggregate is already partitioned by its key and would skip the shuffle, leaving
    the hot key in one task. Copying the join key hides that partitioning from the planner.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    value_cols = [column for column in aggregates.columns if column not in join_keys]
    rekeyed = aggregates.select(F.inline(F.array(F.struct(*join_keys))), *value_cols)
    return rows.join(rekeyed, join_keys, how)


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into rows with non-hot keys and rows with hot keys.

    A non-hot key is guaranteed to have at most ``HOT_KEY_THRESHOLD`` rows, so they can be collected
    into one array. Hot keys need a skew-aware plan; if there are too many to collect to the driver,
    they are matched with a join. The second result is ``None`` if there are no hot keys. Detection
    reads only the ``key`` column.
    """
    key_hash = F.xxhash64(key)
    key_counts = rows.groupBy(key_hash.alias("hash")).count()
    hot_hashes = key_counts.filter(F.col("count") > HOT_KEY_THRESHOLD).select("hash")
    collected_hashes = collect_if_small(hot_hashes, MAX_CROWDED_KEYS)
    if collected_hashes is None:
        hashed_rows = rows.withColumn("_hash", key_hash)
        return tuple(
            join_per_key(
                hashed_rows, hot_hashes.toDF("_hash"), "_hash", join_type
            ).drop("_hash")
            for join_type in ("left_anti", "left_semi")
        )
    if not collected_hashes:
        return rows, None
    is_hot_key = key_hash.isin([row["hash"] for row in collected_hashes])
    return rows.filter(~is_hot_key), rows.filter(is_hot_key)
