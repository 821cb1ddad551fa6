"""PageRank on undirected graphs, with a guaranteed relative error bound.

The transition matrix of an undirected graph has real eigenvalues, so Chebyshev iteration applies
(Saad, "Iterative Methods for Sparse Linear Systems", 12.3). It needs about a third as many passes
over the edges as standard power iteration.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.graphs.adjacency import Adjacency
from paperpulse.sources.workspace import drop_materialized, materialize

JUMP_PROBABILITY = 0.15
TOLERANCE = 0.01
_MAX_STEPS = 200


def with_unique_id(nodes: DataFrame, output_col: str = "node") -> DataFrame:
    """Add a unique numeric id to each row, which is cheaper to shuffle repeatedly than a name."""
    return materialize(nodes.withColumn(output_col, F.monotonically_increasing_id()))


def with_stationary_scores(
    nodes: DataFrame,
    relative_degree: Column,
    hops: Sequence[DataFrame],
    jump_prob: float = JUMP_PROBABILITY,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``score``, the stationary probability of each ``node``, scaled to a mean of 1.

    Each random-walk step follows ``hops``, transition tables of ``(source, target, chance)``: one
    for an ordinary graph, or two for a round trip across a bipartite graph. ``relative_degree``, a
    node's degree divided by the mean, sets the initial scores. Disconnected graphs can be scored
    together.

    The scores solve ``score = jump_prob + (1 - jump_prob) * inflow``. Once no absolute residual
    exceeds ``tolerance * jump_prob``, every score has a relative error of at most ``tolerance``.
    """
    initial_scores = nodes.select(
        "node", (jump_prob + (1 - jump_prob) * relative_degree).alias("score")
    )
    with ExitStack() as stack:
        adjacencies = [
            stack.enter_context(Adjacency(hop, "source", "target")) for hop in hops
        ]
        return nodes.join(
            _iterate_until_converged(initial_scores, adjacencies, jump_prob, tolerance),
            "node",
        )


def _iterate_until_converged(
    initial_scores: DataFrame,
    hops: Sequence[Adjacency],
    jump_prob: float,
    tolerance: float,
) -> DataFrame:
    damping = 1 - jump_prob
    # Eigenvalue bounds of the linear system. A bipartite round trip has no negative eigenvalues,
    # which halves the interval.
    eig_min = jump_prob
    eig_max = 1.0 if len(hops) == 2 else 1 + damping
    centre = (eig_max + eig_min) / 2
    radius = (eig_max - eig_min) / 2
    # The step size is a column, not a literal, so every iteration reuses the same generated code.
    rate = F.col("rate")
    next_rate = F.when(
        rate == 1 / centre, 1 / (centre - radius**2 / (2 * centre))
    ).otherwise(1 / (centre - rate * radius**2 / 4))
    delta = (rate * centre - 1) * F.col("change") + rate * F.col("residual")
    residual = jump_prob + damping * F.sum("inflow") - F.max("score")

    state = initial_scores.withColumns(
        {"change": F.lit(0.0), "rate": F.lit(1 / centre)}
    )
    previous_state = state
    for _ in range(_MAX_STEPS):
        state = materialize(
            state.unionByName(_inflows(state, hops), allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("score", "change", "rate")),
                residual.alias("residual"),
            )
        )
        drop_materialized(previous_state)
        previous_state = state
        if state.filter(F.abs("residual") > tolerance * jump_prob).isEmpty():
            return state.selectExpr("node", "score + residual AS score")
        updates = {"score": F.col("score") + delta, "change": delta, "rate": next_rate}
        state = state.withColumns(updates).drop("residual")
    raise RuntimeError(
        f"No convergence in {_MAX_STEPS} steps; is the network undirected?"
    )


def _inflows(state: DataFrame, hops: Sequence[Adjacency]) -> DataFrame:
    """Propagate scores along ``hops`` and return each final edge's contribution to its ``node``."""
    source_scores = state.selectExpr("node AS source", "score AS amount")
    for hop in hops:
        contribs = hop.join(source_scores).selectExpr(
            "target AS node", "amount * chance AS inflow"
        )
        source_scores = contribs.groupBy("node").sum("inflow").toDF("source", "amount")
    return contribs
