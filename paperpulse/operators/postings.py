"""Posting lists: sorted paper ids, split into fixed-size blocks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.functions.arrays import nested_literal
from paperpulse.operators.sizing import repartition_for_fan_out
from paperpulse.sources.workspace import materialize

ROWS_PER_RANGE = 100_000
POSTINGS_PER_TASK = 1_000_000
_SPLITS_PER_TASK = 4
_MAX_RANGES = 20_000
_CANDIDATES_PER_BOUNDARY = 5


def compute_id_boundaries(
    papers: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> list[str]:
    """Return boundaries that partition the ids into ranges of similar size.

    The boundaries affect load balancing only, not results.
    """
    num_rows = papers.count()
    num_ranges = min(math.ceil(num_rows / rows_per_range), _MAX_RANGES)
    if num_ranges < 2:
        return []
    # Sample by hash on the map side, so only the sampled ids are shuffled and collected.
    stride = max(num_rows // (num_ranges * _CANDIDATES_PER_BOUNDARY), 1)
    sampled_ids = papers.select("id").filter(
        F.col("id").isNotNull() & (F.xxhash64("id") % stride == 0)
    )
    sorted_ids = sorted(row["id"] for row in sampled_ids.distinct().collect())
    return sorted_ids[_CANDIDATES_PER_BOUNDARY::_CANDIDATES_PER_BOUNDARY]


def id_range(boundaries: Sequence[str]) -> Column:
    """Return a row's range index by binary search: the number of sorted ``boundaries`` <= its id."""
    bounds = nested_literal(list(boundaries), "array<string>")
    steps = nested_literal(
        [2**n for n in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(bounds, index + step - 1) <= F.col("id")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def build_posting_blocks(
    postings: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Split each group's distinct ids, sorted ascending, into numbered ``block`` rows of ``ids``.

    Intended for ids that fit in a single range, which bounds the size of each posting list.
    """
    blocks = F.sequence(F.lit(0), F.floor((F.size("ids") - 1) / block_size).cast("int"))
    return (
        postings.groupBy(*by)
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("block", F.explode(blocks))
        .withColumn("ids", F.slice("ids", F.col("block") * block_size + 1, block_size))
    )


def build_ranged_posting_blocks(
    postings: DataFrame, by: Sequence[str], block_size: int
) -> DataFrame:
    """Build the same blocks as :func:`build_posting_blocks` for any number of ids.

    Requires an ``id_range`` column. Each range of a group is sorted independently, offset by the
    sizes of the preceding ranges and split at block boundaries, so no task sorts an entire group.
    The task count scales with the number of postings, keeping task size bounded.
    """
    postings = materialize(postings)
    range_key = [*by, "id_range"]
    range_sizes = materialize(postings.groupBy(*range_key).count())
    num_postings, num_ranges = range_sizes.select(
        F.sum("count"), F.count_distinct("id_range")
    ).first()
    num_tasks = math.ceil((num_postings or 1) / POSTINGS_PER_TASK)
    running_total = F.sum("count").over(Window.partitionBy(*by).orderBy("id_range"))
    offsets = range_sizes.select(
        *range_key, (running_total - F.col("count")).alias("offset")
    )
    # Spread each range over only a few tasks, so an id's postings stay adjacent and compress well.
    salt = F.pmod(
        F.xxhash64(*by), math.ceil(_SPLITS_PER_TASK * num_tasks / max(num_ranges, 1))
    )
    salted = postings.unionByName(offsets, allowMissingColumns=True).withColumn(
        "portion", salt
    )

    offset, block = F.col("offset"), F.col("block")
    block_bounds = (
        F.floor(pos / block_size) for pos in (offset, offset + F.size("ids") - 1)
    )
    start = F.greatest(block * block_size - offset, F.lit(0))
    length = (block + 1) * block_size - offset - start
    block_slice = F.slice("ids", (start + 1).cast("int"), length.cast("int"))
    partial_blocks = (
        repartition_for_fan_out(salted, "id_range", "portion", min_tasks=num_tasks)
        .groupBy(*range_key, "portion")
        .agg(
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.max("offset").alias("offset"),
        )
        .withColumn("block", F.explode(F.sequence(*block_bounds)))
        .select(*by, block.cast("int"), block_slice.alias("ids"))
    )
    return (
        repartition_for_fan_out(partial_blocks, *by, "block", min_tasks=num_tasks)
        .groupBy(*by, "block")
        .agg(F.sort_array(F.flatten(F.collect_list("ids"))).alias("ids"))
    )
