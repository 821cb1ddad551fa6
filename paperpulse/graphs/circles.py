"""Compute overlaps between author circles on large papers without generating a row per pair.

A *circle* is a group of authors who appear on exactly the same large papers, identified by its
smallest author name. Circles are grouped into blocks by their largest paper. Each block receives
the circle-paper memberships (``seats``) for its papers once, then computes its circles' overlaps
with all other circles by matrix multiplication.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import materialize

CIRCLES_PER_BLOCK = 2_048
SEATS_PER_TASK = 500_000
_STRIP = 2_048
_BLOCK_KEYS = ["anchor", "block"]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def circle_neighbours(circle_papers: DataFrame) -> DataFrame:
    """Return each circle's ``reach``, closest ``other`` circle and count of ``shared`` papers.

    ``circle_papers`` has one row per paper ``id`` and ``circle``, with the circle's number of
    ``members`` and the paper's ``team_size``. ``reach`` is the number of distinct authors on the
    circle's papers, including its own members.
    """
    own, others = (
        df.groupBy(*_BLOCK_KEYS, "part") for df in build_tiles(circle_papers)
    )
    overlaps = own.cogroup(others).applyInArrow(
        _compute_tile_overlaps, "circle string, reach long, other string, shared long"
    )
    closest = F.min(
        F.when(F.col("shared") > 0, F.struct(-F.col("shared"), "other", "shared"))
    )
    return overlaps.groupBy("circle").agg(
        F.sum("reach").alias("reach"),
        *(closest[name].alias(name) for name in ("other", "shared")),
    )


def build_tiles(circle_papers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the cogroup inputs: each block's own memberships, and all memberships of its papers.

    The second is hash-partitioned by circle into task-sized parts. The first is replicated to
    every part.
    """
    circles = circle_papers.groupBy("circle").agg(
        F.max(F.struct("team_size", "id"))["id"].alias("anchor"),
        F.count("*").alias("seats"),
    )
    load_factor = F.greatest(
        F.count("*") / CIRCLES_PER_BLOCK, F.sum("seats") / SEATS_PER_TASK
    )
    block_counts = circles.groupBy("anchor").agg(F.ceil(load_factor).alias("blocks"))
    block_id = F.pmod(F.xxhash64("circle"), "blocks").alias("block")
    circle_blocks = join_per_key(circles, block_counts, "anchor").select(
        "circle", "anchor", block_id
    )
    own = materialize(circle_papers.join(circle_blocks, "circle"))

    papers = own.select(*_BLOCK_KEYS, "id", "team_size").distinct()
    part_counts = papers.groupBy(*_BLOCK_KEYS).agg(
        F.ceil(F.sum("team_size") / SEATS_PER_TASK).alias("parts")
    )
    part_counts = materialize(part_counts)
    all_part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    part_id = F.pmod(F.hash("circle"), "parts").alias("part")
    others = papers.join(part_counts, _BLOCK_KEYS).join(circle_papers, "id")
    others = others.select(*_BLOCK_KEYS, part_id, "id", "circle", "members")
    return (
        own.join(part_counts, _BLOCK_KEYS).select(
            *_BLOCK_KEYS, all_part_ids, "id", "circle"
        ),
        # Re-project to get fresh attribute ids, since the two sides of a cogroup must not share any.
        others.select(F.inline(F.array(F.struct("*")))),
    )


def _compute_tile_overlaps(own: pa.Table, others: pa.Table) -> pa.Table:
    """Compute the reach and closest neighbour of each circle in a block, within a single part."""
    circles = own["circle"].unique()
    candidates = others["circle"].unique().sort()
    papers = own["id"].unique()
    own_circle = _index_in(own["circle"], circles)
    own_paper = _index_in(own["id"], papers)
    other_circle = _index_in(others["circle"], candidates)
    other_paper = _index_in(others["id"], papers)
    member_counts = np.zeros(len(candidates))
    member_counts[other_circle] = others["members"].to_numpy()
    self_index = _index_in(circles, candidates)

    reach, closest, max_shared = np.zeros((3, len(circles)), np.int64)
    for start in range(0, len(candidates), _STRIP):
        batch = np.arange(start, min(start + _STRIP, len(candidates)))
        in_batch = (other_circle >= start) & (other_circle <= batch[-1])
        rows = other_circle[in_batch] - start
        columns = other_paper[in_batch]
        shared = np.zeros((len(circles), len(batch)))
        unique_papers = np.unique(columns)
        for paper_chunk in np.split(
            unique_papers, range(_STRIP, len(unique_papers), _STRIP)
        ):
            own_incidence = _incidence_matrix(
                len(circles), own_circle, own_paper, paper_chunk
            )
            shared += (
                own_incidence
                @ _incidence_matrix(len(batch), rows, columns, paper_chunk).T
            )
        reach += ((shared > 0) @ member_counts[batch]).astype(np.int64)
        shared[self_index[:, None] == batch] = 0
        # Candidates are sorted, so ties resolve to the smallest circle name.
        is_closer = shared.max(axis=1) > max_shared
        closest[is_closer] = start + shared.argmax(axis=1)[is_closer]
        max_shared[is_closer] = shared.max(axis=1)[is_closer]
    closest_names = candidates.take(pa.array(closest, mask=max_shared == 0))
    return pa.table(
        {
            "circle": circles,
            "reach": reach,
            "other": closest_names,
            "shared": max_shared,
        }
    )


def _index_in(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def _incidence_matrix(
    size: int, circle: np.ndarray, paper: np.ndarray, papers: np.ndarray
) -> np.ndarray:
    """Build the circle-by-paper incidence matrix for ``papers``, which must be sorted."""
    matrix = np.zeros((size, len(papers)), np.float32)
    mask = np.isin(paper, papers)
    matrix[circle[mask], np.searchsorted(papers, paper[mask])] = 1
    return matrix
