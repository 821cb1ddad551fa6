"""Communities of high modularity, by a parallel form of the Louvain method.

All nodes weigh their best move at once, and a changing part of them makes it, because neighbours
that all move together would only trade places. Whole communities then move in the same way,
in turn with the nodes, until modularity stops growing. See Blondel et al. (2008), and Lu,
Halappanavar and Kalyanaraman, "Parallel Heuristics for Scalable Community Detection" (2015).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import evaluate_once
from paperpulse.graphs.adjacency import Adjacency
from paperpulse.graphs.components import with_component
from paperpulse.operators.sizing import join_per_key
from paperpulse.sources.workspace import drop_materialized, materialize

_INITIAL_SWEEPS = 6
_MOVING_PERCENT = 70
_MIN_RELATIVE_GAIN = 0.01


def find_communities(links: DataFrame) -> DataFrame:
    """``(name, strength, community)`` for the ends of undirected links ``(a, b, weight)``.

    Every community is connected by its own links and is called after its smallest name.
    """
    links = materialize(links)
    both_ways = links.unionByName(links.toDF("b", "a", "weight"))
    names = both_ways.groupBy(F.col("a").alias("name")).agg(
        F.sum("weight").alias("strength")
    )
    # Hashes only steer the search. Connectivity and naming are settled on the names themselves.
    edges = both_ways.selectExpr(
        "xxhash64(a) AS node", "xxhash64(b) AS neighbour", "weight"
    )
    members = _optimise_modularity(edges)
    inner_links = (
        links.join(
            members.selectExpr("node AS end_a", "community"),
            F.expr("xxhash64(a) = end_a"),
        )
        .withColumn("node", F.xxhash64("b"))
        .join(members, ["node", "community"])
        .select("a", "b")
    )
    return with_component(names, "name", inner_links).withColumnRenamed(
        "component", "community"
    )


def _optimise_modularity(edges: DataFrame) -> DataFrame:
    """``(node, strength, community)`` with the highest modularity that was reached."""
    strengths = edges.groupBy("node").agg(F.sum("weight").alias("strength"))
    members = materialize(
        strengths.selectExpr("*", "node AS community", "node AS dice")
    )
    total = members.select(F.sum("strength")).first()[0]
    if total is None:
        return members

    # A weightless loop makes staying one of every node's choices.
    edges = edges.unionByName(
        members.selectExpr("node", "node AS neighbour", "0L AS weight")
    )
    with Adjacency(edges, "neighbour", "node") as adjacency:
        return _merge_until_converged(adjacency, members, total)


def _merge_until_converged(
    adjacency: Adjacency, members: DataFrame, total: int
) -> DataFrame:
    may_move = F.pmod("dice", 100) < _MOVING_PERCENT

    def sweep(current: DataFrame) -> DataFrame:
        weighed = _with_mass(current)
        moved = _apply_best_moves(
            adjacency.join(_as_targets(weighed)), weighed, total, may_move
        )
        moved = materialize(moved.withColumn("dice", F.xxhash64("dice")))
        drop_materialized(current)
        return moved

    for _ in range(_INITIAL_SWEEPS):
        members = sweep(members)
    best, best_modularity = members, float("-inf")
    while True:
        between = materialize(_build_community_graph(adjacency, members))
        modularity = _modularity(between, total)
        if modularity - best_modularity <= _MIN_RELATIVE_GAIN * abs(modularity):
            return members if modularity > best_modularity else best
        best, best_modularity = members, modularity
        members = sweep(_merge_communities(between, members, total))
        drop_materialized(between)


def _with_mass(members: DataFrame) -> DataFrame:
    masses = members.groupBy("community").agg(F.sum("strength").alias("mass"))
    return join_per_key(members, masses, "community")


def _as_targets(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "node AS neighbour", "community AS target", "mass AS target_mass"
    )


def _apply_best_moves(
    edges: DataFrame, members: DataFrame, total: int, may_move: Column
) -> DataFrame:
    """Put each node that may move in that ``target`` of its edges where modularity gains most."""
    stays = F.col("target") == F.col("community")
    others_there = F.col("target_mass") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("pull") - F.col("strength") * (others_there / total)
    # A node on its own only joins something heavier, so that two of them cannot swap.
    is_allowed = F.expr(
        "mass > strength OR struct(target_mass, target) > struct(mass, community)"
    )
    return (
        edges.groupBy("node", "target", "target_mass")
        .agg(F.sum("weight").alias("pull"))
        .join(members, "node")
        .filter(stays | (may_move & is_allowed))
        # With a copied key the join is free to split a hub, whose best moves are then combined.
        .withColumn("node", evaluate_once(F.col("node")))
        .groupBy("node", "strength", "dice")
        .agg(F.max_by("target", F.struct(gain, stays, "target")).alias("community"))
    )


def _build_community_graph(edges: Adjacency, members: DataFrame) -> DataFrame:
    """The graph whose nodes are the communities. Its loops hold their inner weight."""
    return (
        edges.join(members.selectExpr("node AS neighbour", "community AS other"))
        .join(members, "node")
        .groupBy("community", "other")
        .agg(F.sum("weight"))
        .toDF("node", "neighbour", "weight")
    )


def _modularity(between: DataFrame, total: int) -> float:
    inner = F.sum(F.when(F.col("node") == F.col("neighbour"), F.col("weight")))
    part = inner / total - (F.sum("weight") / total) ** 2
    return (
        between.groupBy("node").agg(part.alias("part")).select(F.sum("part")).first()[0]
    )


def _merge_communities(between: DataFrame, members: DataFrame, total: int) -> DataFrame:
    """Let each community make its best move, as a node on its own in the graph of communities."""
    communities = (
        between.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .selectExpr("*", "node AS community", "strength AS mass", "0L AS dice")
    )
    outer = between.withColumn("weight", F.expr("if(node = neighbour, 0, weight)"))
    choices = join_per_key(outer, _as_targets(communities), "neighbour")
    moves = _apply_best_moves(choices, communities, total, F.lit(True))
    renamed = moves.selectExpr("node AS community", "community AS merged")
    merged = join_per_key(members, renamed, "community")
    return materialize(
        merged.selectExpr("node", "strength", "dice", "merged AS community")
    )
