"""Count word co-occurrences without exploding each paper into one row per pair.

Each word is paired with every more frequent word locally, within its block. Only the partial counts
are shuffled, and only pairs that co-occur more often than expected by chance become rows.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.learning.blocks import Block, Blocks, as_lists
from paperpulse.learning.tallies import (
    TALLY_SCHEMA,
    merge_tally_batches,
    group_by_shard,
    index_words_by_total,
    estimate_shard_count,
    build_tallies,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shared_papers(
    blocks: Blocks,
    words: DataFrame,
    periods: Sequence[int],
    min_lift: float,
    num_papers: int,
) -> DataFrame:
    """Return ``(a, b, a_papers, b_papers, together)``, where ``b`` is the more frequent word.

    ``blocks`` holds the distinct words and ``period`` of all ``num_papers`` papers. ``words`` lists
    each ``word`` to pair, with its ``papers`` per period and their ``total``. A pair is returned if
    its count minus two standard errors is positive and at least ``min_lift`` times the count
    expected under independence.
    """
    words, get_total = index_words_by_total(words)
    num_shards = estimate_shard_count(
        blocks.documents.select(F.sum(F.size("places") ** 2 / 2)).first()[0] or 0
    )

    def count_pairs(block: Block, word_ids: pa.Table) -> pa.Table:
        return _count_block_pairs(block, word_ids, periods, num_shards)

    def filter_by_lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = merge_tally_batches(batches)
        b_ids, period = np.divmod(tally.partners, len(periods))
        is_new_pair = np.diff(tally.owners << 32 | b_ids, prepend=-1) != 0
        a = tally.keys[tally.owners[is_new_pair]]
        b = b_ids[is_new_pair]
        pair_ids = np.cumsum(is_new_pair) - 1
        pair_counts = np.bincount(pair_ids, tally.counts)
        lower_bound = pair_counts - 2 * np.sqrt(pair_counts)
        is_significant = (lower_bound > 0) & (
            lower_bound * num_papers >= min_lift * (get_total(a) * get_total(b))
        )
        by_period = np.zeros((is_significant.sum(), len(periods)), np.int64)
        mask = is_significant[pair_ids]
        by_period[np.cumsum(is_significant)[pair_ids[mask]] - 1, period[mask]] = (
            tally.counts[mask]
        )
        count_lists = as_lists(by_period.ravel(), len(by_period))
        yield pa.record_batch(
            {
                "a_number": a[is_significant],
                "b_number": b[is_significant],
                "together": count_lists,
            }
        )

    def alias_words(side: str) -> DataFrame:
        return words.selectExpr(
            f"number AS {side}_number", f"word AS {side}", f"papers AS {side}_papers"
        )

    tallies = blocks.meet(
        blocks.placed(words.select("word", "number")),
        count_pairs,
        TALLY_SCHEMA,
        ["period"],
    )
    return (
        group_by_shard(tallies, num_shards)
        .applyInArrow(
            filter_by_lift, "a_number long, b_number long, together array<long>"
        )
        .join(alias_words("b"), "b_number")
        .join(alias_words("a"), "a_number")
        .select("a", "b", "a_papers", "b_papers", "together")
    )


def _count_block_pairs(
    block: Block, word_ids: pa.Table, periods: Sequence[int], num_shards: int
) -> pa.Table:
    """Count each word's co-occurrences with higher-ID words in the same paper, per period."""
    words = block.by_place(word_ids["place"], word_ids["number"], missing=-1)[
        block.places
    ]
    rows = np.repeat(np.arange(len(block.sizes)), block.sizes)
    rows, words = np.divmod(np.sort((rows << 32 | words)[words >= 0]), 1 << 32)
    ends = np.cumsum(np.bincount(rows))
    period = pc.index_in(block.documents["period"], pa.array(periods)).to_numpy()
    word_period_keys = words * len(periods) + period[rows]

    def get_following_words(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = ends[rows[positions]] - positions - 1
        offsets = np.repeat(positions + 1 - (np.cumsum(counts) - counts), counts)
        return counts, word_period_keys[np.arange(counts.sum()) + offsets]

    return build_tallies(words, get_following_words, num_shards)
