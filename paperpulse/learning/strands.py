"""Deterministic per-period topic detection based on word co-occurrence.

A *strand* is a cluster of words that co-occur in every period. Within each period, active strands
that largely appear in the same papers are merged into a topic, so the number of topics is inferred
from the data. Every decision requires counts to differ by more than their sampling error, so that
noise is not mistaken for change.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.stats import round_for_ranking
from paperpulse.graphs.components import with_component
from paperpulse.learning.blocks import Block, Blocks
from paperpulse.learning.pairs import shared_papers
from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import materialize

# Two words are just a phrase, and a single word in a paper may be an incidental mention.
_MIN_WORDS_PER_STRAND = 3
_MIN_WORDS_PER_USE = 2
_FADED_SHARE = 0.25
_OVERLAP_THRESHOLD = 0.5


def word_strands(
    words: Blocks | DataFrame, periods: Sequence[int], min_lift: float
) -> DataFrame:
    """Cluster words into strands and return ``(word, strand)`` rows.

    ``words`` holds all papers, either as blocks or as distinct ``(id, period, word)`` rows. Each
    word is linked to the most similar of the more frequent words, provided that the pair has a lift
    of at least ``min_lift`` and its co-occurrence is not far below expectation in any period.
    """
    blocks = words if isinstance(words, Blocks) else _to_blocks(words, "word")
    num_papers = blocks.documents.filter("size(places) > 0").count()
    pairs = _cooccurring_pairs(blocks, periods, min_lift, num_papers)
    cooccurrences = _sum_counts("together")
    count_product = _sum_counts("a_papers").cast("double") * _sum_counts("b_papers")
    similarity = _lower_confidence_bound(cooccurrences) / F.sqrt(count_product)
    expected = F.zip_with(
        "a_papers",
        "b_papers",
        lambda a, b: cooccurrences
        * F.least(a / _sum_counts("a_papers"), b / _sum_counts("b_papers")),
    )
    edges = (
        pairs.filter(
            ~F.array_contains(F.zip_with("together", expected, _has_faded), True)
        )
        .groupBy("a")
        .agg(F.max_by("b", F.struct(round_for_ranking(similarity), "b")).alias("b"))
    )
    edges = materialize(edges)
    nodes = edges.select(F.explode(F.array("a", "b")).alias("word")).distinct()
    members = with_component(nodes, "word", edges).withColumnRenamed(
        "component", "strand"
    )
    large_strands = (
        members.groupBy("strand")
        .count()
        .filter(F.col("count") >= _MIN_WORDS_PER_STRAND)
    )
    return materialize(
        join_per_key(members, large_strands, "strand").select("word", "strand")
    )


def strand_uses(blocks: Blocks, strands: DataFrame) -> DataFrame:
    """Return ``(id, period, strand, words)`` for each strand a paper uses, with numeric ids."""

    def find_block_uses(block: Block, members: pa.Table) -> pa.Table:
        encoded = members["strand"].combine_chunks().dictionary_encode()
        codes = block.by_place(members["place"], encoded.indices, missing=-1)[
            block.places
        ]
        row_indices = np.repeat(np.arange(len(block.sizes)), block.sizes)
        packed_pairs, word_counts = np.unique(
            (row_indices << 32 | codes)[codes >= 0], return_counts=True
        )
        is_used = word_counts >= _MIN_WORDS_PER_USE
        row_indices, codes = np.divmod(packed_pairs[is_used], 1 << 32)
        block_uses = block.documents.take(row_indices).append_column(
            "strand", encoded.dictionary.take(codes)
        )
        return block_uses.append_column("words", pa.array(word_counts[is_used]))

    schema = "block int, row int, period int, strand string, words long"
    uses = blocks.meet(blocks.placed(strands), find_block_uses, schema, ["period"])
    paper_id = F.shiftleft(F.col("block").cast("long"), 32) + F.col("row")
    return materialize(uses.select(paper_id.alias("id"), "period", "strand", "words"))


def period_topics(uses: DataFrame, papers_by_period: dict[int, int]) -> DataFrame:
    """Return ``(period, strand, topic)`` for active strands, naming topics by their first strand.

    A strand is inactive in periods where its share of papers is far below its peak. Two strands are
    linked if they share most of their papers in some period, and the link holds in every period
    where that overlap is not far below its peak.
    """
    periods = list(papers_by_period)
    totals = F.lit(list(papers_by_period.values()))
    blocks = _to_blocks(uses, "strand")

    def peak_share(counts: Column | str, denominators: Column) -> Column:
        shares = F.zip_with(
            counts,
            denominators,
            lambda count, total: F.try_divide(_lower_confidence_bound(count), total),
        )
        return F.array_max(shares)

    def explode_active_periods(counts_col: str, denominators: Column) -> Column:
        def is_active(_: Column, i: Column) -> Column:
            return ~_has_faded(
                F.col(counts_col)[i],
                peak_share(counts_col, denominators) * denominators[i],
            )

        return F.explode(F.filter(F.lit(periods), is_active)).alias("period")

    def node_key(strand_col: str) -> Column:
        return F.struct("period", F.col(strand_col).alias("strand"))

    active_strands = _paper_counts(blocks, periods).select(
        "word", explode_active_periods("papers", totals)
    )
    nodes = materialize(active_strands.select(node_key("word").alias("node")))
    max_counts = F.zip_with("a_papers", "b_papers", lambda a, b: F.greatest(a, b))
    edges = (
        _cooccurring_pairs(blocks, periods)
        .filter(peak_share("together", max_counts) >= _OVERLAP_THRESHOLD)
        .select("a", "b", explode_active_periods("together", max_counts))
        .select(node_key("a").alias("node"), node_key("b").alias("other"))
        .join(nodes, "node", "left_semi")
        .join(nodes.toDF("other"), "other", "left_semi")
    )
    components = with_component(nodes, "node", edges)
    return materialize(
        components.select("node.*", F.col("component.strand").alias("topic"))
    )


def _to_blocks(df: DataFrame, token_col: str) -> Blocks:
    """Group rows by ``id`` and ``period`` into blocks of papers, using ``token_col`` as tokens."""
    papers = df.groupBy("id", "period").agg(F.collect_list(token_col).alias("tokens"))
    return Blocks.of(materialize(papers.drop("id")))


def _cooccurring_pairs(
    blocks: Blocks, periods: Sequence[int], min_lift: float = 0.0, num_papers: int = 0
) -> DataFrame:
    """Return word pairs ``(a, b)`` with per-period ``a_papers``, ``b_papers`` and ``together``.

    Each word is paired with every more frequent word that it co-occurs with significantly, at a
    lift of at least ``min_lift`` in a corpus of ``num_papers`` papers.
    """
    total = F.col("total")
    counts = _paper_counts(blocks, periods).withColumn("total", _sum_counts("papers"))
    # A pair cannot occur in more papers than either word, which bounds both its count and its lift.
    candidates = counts.filter(
        (_lower_confidence_bound(total) > 0) & (min_lift * total <= num_papers)
    )
    return shared_papers(blocks, candidates, periods, min_lift, num_papers)


def _paper_counts(blocks: Blocks, periods: Sequence[int]) -> DataFrame:
    count = F.col("count")
    counts = (
        F.sum(F.when(F.col("period") == period, count).otherwise(0))
        for period in periods
    )
    return (
        blocks.word_counts("period")
        .groupBy("word")
        .agg(F.array(*counts).alias("papers"))
    )


def _sum_counts(counts_col: str) -> Column:
    return F.aggregate(
        counts_col, F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )


def _lower_confidence_bound(count: Column) -> Column:
    """Return the count minus two standard errors, floored at zero."""
    return F.greatest(count - 2 * F.sqrt(count), F.lit(0.0))


def _has_faded(count: Column, expected: Column) -> Column:
    threshold = _FADED_SHARE * expected
    return count < threshold - F.sqrt(threshold)
