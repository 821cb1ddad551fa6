"""Exact top-k inner product search, using histogram-based selection instead of sorting.

Queries and candidates are partitioned into blocks, and a task scores one pair of blocks (a tile)
by matrix multiplication. The score matrix is never stored or shuffled. Each pass builds histograms
over the range known to contain a query's k-th score, and the merged histogram narrows that range
to one bin. Once the range is a single value, a final pass returns the candidates that reach it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from paperpulse.sources.workspace import materialize

_BIN_BITS = 7
_BINS = 1 << _BIN_BITS
_SCORES_PER_BATCH = 1_000_000
_MAX_EXACT_DOUBLE = 2**53
_MAX_SCORE = 2**61
_NO_SCORE = -(2**62)


def quantise(vector: Column, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    query_block: int = 8_192,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. A candidate with the same id as the query is excluded. Ranks start at 1, ties go to the
    smaller id, and a query with fewer than ``k`` candidates returns them all. Rows with a null id,
    vector or component are dropped, and shorter vectors are zero-padded. Queries are deduplicated,
    while duplicate candidates are ranked separately. If either input is empty, so is the result.

    Raises ``OverflowError`` if the vector norms are so large that scores may not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, query_stats = _materialize_vectors(
        _filter_valid_vectors(queries).distinct()
    )
    candidates, candidate_stats = _materialize_vectors(
        _filter_valid_vectors(candidates)
    )
    # Scores are bounded by the product of the norms. The margin allows for rounding error.
    score_bound = math.ceil(query_stats.norm * candidate_stats.norm * (1 + 1e-9))
    if score_bound >= _MAX_SCORE:
        raise OverflowError("Scores may not fit 62 bits; quantise with a smaller scale")
    tile_rows = max(math.ceil(query_stats.rows / query_block), 1)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    tile_columns = math.ceil(
        max(candidate_stats.rows / candidate_block, parallelism / tile_rows)
    )

    def map_tiles(searches: DataFrame, reduce: Callable, schema: str) -> DataFrame:
        left = searches.withColumns(
            {"i": _block(tile_rows), "j": _explode_block_ids(tile_columns)}
        )
        right = candidates.withColumns(
            {"i": _explode_block_ids(tile_rows), "j": _block(tile_columns)}
        )
        scan = partial(_scan_tile, reduce, score_bound < _MAX_EXACT_DOUBLE)
        tiles = left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))
        return tiles.applyInArrow(
            lambda left_block, right_block: scan(left_block, right_block), schema
        )

    # Invariant: a query's k-th score has rank ``missing`` within the range starting at ``low``.
    searches = queries.withColumns(
        {"low": F.lit(-score_bound).cast("long"), "missing": F.lit(k)}
    )
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        bin_counts = map_tiles(
            searches, partial(_count_bins, shift), "row long, bin long, count long"
        )
        searches = materialize(_narrow_score_ranges(searches, bin_counts, shift))
    matches = map_tiles(
        searches, _select_top_scores, "row long, query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = F.struct(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("vector").cast("array<long>").alias("vector"),
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return vectors.select(F.inline(F.array(typed))).filter(is_valid)


def _materialize_vectors(vectors: DataFrame) -> tuple[DataFrame, Row]:
    """Return the vectors with a stable ``row`` id, plus their count (``rows``) and max ``norm``."""
    materialized = materialize(
        vectors.withColumn("row", F.monotonically_increasing_id())
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    max_norm = F.coalesce(F.max(norm), F.lit(0.0))
    return (
        materialized,
        materialized.select(F.count("*").alias("rows"), max_norm.alias("norm")).first(),
    )


def _block(num_blocks: int) -> Column:
    return F.pmod(F.hash("row"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _narrow_score_ranges(
    searches: DataFrame, bin_counts: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's score range to the lowest bin that contains one of its top-k scores."""
    bin_window = Window.partitionBy("row").orderBy(F.desc("bin"))
    cutoff_bins = (
        bin_counts.groupBy("row", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(bin_window) - F.col("count"))
        .join(searches.select("row", "missing"), "row")
        .filter("above < missing")
        .groupBy("row")
        .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
    )
    return searches.join(cutoff_bins, "row").select(
        "row",
        "vec_id",
        "vector",
        (F.col("low") + F.shiftleft("bin", shift)).alias("low"),
        (F.col("missing") - F.col("above")).alias("missing"),
    )


def _scan_tile(
    reduce: Callable, fits_double: bool, searches: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Score a tile in query batches, with candidates sorted by id, and reduce each batch."""
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    left, right = _to_padded_matrices(
        [searches, candidates], np.float64 if fits_double else np.int64
    )
    batch_size = max(_SCORES_PER_BATCH // max(len(ids), _BINS), 1)
    results = []
    for start in range(0, max(len(searches), 1), batch_size):
        batch = searches.slice(start, batch_size)
        scores = (left[start : start + batch_size] @ right.T).astype(np.int64)
        scores[_column_vector(batch, "vec_id") == ids] = _NO_SCORE
        results.append(reduce(batch, ids, scores))
    return pa.concat_tables(results)


def _to_padded_matrices(tables: list[pa.Table], dtype: type) -> Iterator[np.ndarray]:
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = np.concatenate(lengths).max(initial=0)
    for table, length in zip(tables, lengths):
        matrix = np.zeros((len(table), width), dtype)
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        yield matrix


def _column_vector(searches: pa.Table, name: str) -> np.ndarray:
    return searches[name].to_numpy()[:, None]


def _count_bins(
    shift: int, searches: pa.Table, _: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build each query's score histogram, omitting bins below this tile's local top-k cutoff."""
    # The first and last bins are underflow and overflow bins for out-of-range scores.
    bins = np.clip((scores - _column_vector(searches, "low")) >> shift, -1, _BINS)
    bins += np.arange(len(searches))[:, None] * (_BINS + 2) + 1
    counts = np.bincount(bins.ravel(), minlength=len(searches) * (_BINS + 2))
    counts = counts.reshape(-1, _BINS + 2)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_indices, bin_indices = np.nonzero(
        (counts > 0) & (counts_above < _column_vector(searches, "missing"))
    )
    return pa.table(
        {
            "row": searches["row"].take(query_indices),
            "bin": bin_indices,
            "count": counts[query_indices, bin_indices],
        }
    )


def _select_top_scores(
    searches: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Select the scores above each query's k-th score, plus up to ``missing`` ties."""
    kth_score = _column_vector(searches, "low")
    is_tie = scores == kth_score
    is_selected_tie = is_tie & (
        is_tie.cumsum(axis=1) <= _column_vector(searches, "missing")
    )
    query_indices, candidate_indices = np.nonzero(
        (scores > kth_score) | is_selected_tie
    )
    return pa.table(
        {
            "row": searches["row"].take(query_indices),
            "query_id": searches["vec_id"].take(query_indices),
            "vec_id": ids[candidate_indices],
            "score": scores[query_indices, candidate_indices],
        }
    )
