"""Compare graph jobs with in-memory reference implementations."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from paperpulse.dataset import Dataset
from paperpulse.graphs import circles, coauthors
from paperpulse.graphs.components import with_component
from paperpulse.graphs.word_links import word_links
from paperpulse.operators.authorship import authorships
from paperpulse.plans.authors import (
    author_influence,
    closest_coauthors,
    coauthor_components,
)
from paperpulse.plans.keywords import keyword_centrality, keyword_communities
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_same_rows, to_tuples
from tests.tables import paper, read_table, write_tables


@pytest.fixture(scope="module")
def data_dir(sample_dir, awkward_dir, tmp_path_factory):
    papers = read_table(sample_dir, "papers") + read_table(awkward_dir, "papers")
    stop_words = read_table(sample_dir, "stop_words")
    return write_tables(
        tmp_path_factory.mktemp("mixed"), papers=papers, stop_words=stop_words
    )


def titles(data_dir):
    tokenize = by_hand.make_tokenizer(data_dir)
    papers = (row for row in read_table(data_dir, "papers") if row["id"] is not None)
    return [(row["domain"], row["id"], tokenize(row["title"])) for row in papers]


def page_rank(weights):
    """Compute PageRank (mean score 1) by power iteration over ``{(source, target): weight}``."""
    index = {node: n for n, node in enumerate({source for source, _ in weights})}
    sources, targets = np.array(
        [(index[source], index[target]) for source, target in weights]
    ).T
    transition_probs = np.array(list(weights.values()), float)
    transition_probs /= np.bincount(sources, transition_probs)[sources]
    scores = np.ones(len(index))
    for _ in range(100):
        scores = 0.15 + 0.85 * np.bincount(targets, scores[sources] * transition_probs)
    return dict(zip(index, scores))


def test_coauthor_components(spark, data_dir):
    teams = by_hand.read_authors_by_paper(data_dir).values()
    component = by_hand.connected_components(teams)
    members = Counter(component.values())
    papers = Counter(component[min(team)] for team in teams)
    expected = [
        (author, name, members[name], papers[name])
        for author, name in component.items()
    ]
    assert_same_rows(coauthor_components(spark, data_dir), expected)


def test_long_chain_forms_single_component(spark):
    nodes_df = spark.range(101).toDF("node")
    edges_df = spark.range(100).selectExpr(
        "id * 37 % 101 AS a", "(id + 1) * 37 % 101 AS b"
    )
    assert_same_rows(
        with_component(nodes_df, "node", edges_df), [(node, 0) for node in range(101)]
    )


@pytest.mark.parametrize("max_small_team", [0, 2])
def test_coauthor_summary_is_independent_of_team_size_threshold(
    spark, awkward_dir, monkeypatch, max_small_team
):
    monkeypatch.setattr(circles, "CIRCLES_PER_BLOCK", 4)
    monkeypatch.setattr(circles, "SEATS_PER_TASK", 100)
    monkeypatch.setattr(circles, "_STRIP", 5)
    authorships_df = authorships(Dataset(spark, awkward_dir).papers)
    assert_matches_sql(
        coauthors.coauthor_summary(authorships_df, max_small_team),
        "closest_coauthors",
        awkward_dir,
    )


def test_very_large_teams_are_counted_without_pair_explosion(spark, tables):
    names = [f"{number:06}" for number in range(150_000)]
    teams = [names[:100_000], names[50_000:], [names[0], names[-1]]]
    data_dir = tables(
        papers=[paper(f"p{n}", author=team) for n, team in enumerate(teams)]
    )
    actual = {row[0]: row[1:] for row in to_tuples(closest_coauthors(spark, data_dir))}
    assert actual["000000"] == (2, 100_000, "000001", 1)
    assert actual["050000"] == (2, 149_999, "050001", 2)
    assert actual["149998"] == (1, 99_999, "050000", 1)
    assert actual["149999"] == (2, 100_000, "000000", 1)


def test_large_teams_with_varying_membership(spark, tables):
    incidence = np.random.default_rng(1).random((30, 1_000)) < 0.8
    names = np.array([f"{number:04}" for number in range(1_000)])
    papers = [
        paper(f"p{n}", author=names[mask].tolist()) for n, mask in enumerate(incidence)
    ]
    data_dir = tables(papers=papers)
    shared = incidence.T.astype(int) @ incidence * (1 - np.eye(1_000, dtype=int))
    columns = (
        names,
        incidence.sum(0),
        (shared > 0).sum(1),
        names[shared.argmax(1)],
        shared.max(1),
    )
    assert_same_rows(
        closest_coauthors(spark, data_dir), zip(*(col.tolist() for col in columns))
    )

    _, memberships_df = coauthors.build_circles(
        authorships(Dataset(spark, data_dir).papers)
    )
    assert (
        sum(side.count() for side in circles.build_tiles(memberships_df))
        <= 10 * incidence.sum()
    )


def test_author_influence(spark, data_dir):
    weights, papers = Counter(), Counter()
    for team in by_hand.read_authors_by_paper(data_dir).values():
        papers.update(team)
        weights.update({(a, b): 1 / len(team) for a in team for b in team})
    expected = {
        a: (papers[a], pytest.approx(score, rel=0.01))
        for a, score in page_rank(weights).items()
    }
    rows = to_tuples(author_influence(spark, data_dir))
    assert {row[0]: row[1:] for row in rows} == expected
    assert np.mean([row[2] for row in rows]) == pytest.approx(1)


def test_keyword_centrality(spark, data_dir):
    ids_by_edge = by_hand.group_into_sets(
        (((domain, a), (domain, b)), paper_id)
        for domain, paper_id, tokens in titles(data_dir)
        for a, b in [*zip(tokens, tokens[1:]), *zip(tokens[1:], tokens)]
        if a != b
    )
    degrees = Counter(source for source, _ in ids_by_edge)
    scores = page_rank({edge: len(ids) for edge, ids in ids_by_edge.items()})
    expected = {
        word: (degrees[word], pytest.approx(s, rel=0.01)) for word, s in scores.items()
    }
    assert {
        row[:2]: row[2:] for row in to_tuples(keyword_centrality(spark, data_dir))
    } == expected


def build_adjacency(edges, labels):
    adjacency = {}
    for (a, b), weight in edges.items():
        adjacency.setdefault(labels[a], Counter())[labels[b]] += weight
        adjacency.setdefault(labels[b], Counter())[labels[a]] += weight
    return adjacency


def modularity(edges, labels):
    total = 2 * sum(edges.values())
    adjacency = build_adjacency(edges, labels)
    return sum(
        row[c] / total - (row.total() / total) ** 2 for c, row in adjacency.items()
    )


def louvain(edges):
    total = 2 * sum(edges.values())
    labels = {word: word for edge in edges for word in edge}
    while True:
        adjacency = build_adjacency(edges, labels)
        membership, volume = {node: node for node in adjacency}, {
            n: neighbours.total() for n, neighbours in adjacency.items()
        }
        previous = None
        while previous != membership:
            previous = dict(membership)
            for node, neighbours in adjacency.items():
                degree = neighbours.total()
                volume[membership[node]] -= degree
                weights = Counter({membership[node]: 0})
                for neighbour in neighbours.keys() - {node}:
                    weights[membership[neighbour]] += neighbours[neighbour]
                membership[node] = max(
                    weights, key=lambda c: weights[c] * total - volume[c] * degree
                )
                volume[membership[node]] += degree
        if all(node == community for node, community in membership.items()):
            return labels
        labels = {word: membership[node] for word, node in labels.items()}


def build_title_edges(data_dir):
    ids_by_edge = by_hand.group_into_sets(
        (edge, paper_id)
        for _, paper_id, tokens in titles(data_dir)
        for edge in combinations(sorted(set(tokens)), 2)
    )
    return {edge: len(ids) for edge, ids in ids_by_edge.items() if len(ids) >= 2}


@pytest.mark.parametrize("max_short", [3, 8, 1_000])
def test_word_links_are_independent_of_title_length_threshold(
    spark, data_dir, max_short
):
    dataset = Dataset(spark, data_dir)
    edges_df = word_links(dataset.papers, "title", dataset.cleaner, 2, max_short)
    assert_same_rows(
        edges_df,
        [(*edge, weight) for edge, weight in build_title_edges(data_dir).items()],
    )


def test_very_long_title_is_counted_without_pair_explosion(spark, tables):
    long_title = " ".join(
        "w" + "".join(letters) for letters in product("abcdefghij", repeat=5)
    )
    papers = [
        paper("giant", title=long_title),
        paper("small", title="waaaaa wjjjjj other"),
    ]
    dataset = Dataset(spark, tables(papers=papers))
    assert to_tuples(word_links(dataset.papers, "title", dataset.cleaner, 2)) == [
        ("waaaaa", "wjjjjj", 2)
    ]


def test_keyword_communities_are_connected_and_close_to_louvain(spark, data_dir):
    edges = build_title_edges(data_dir)
    adjacency = build_adjacency(edges, {word: word for edge in edges for word in edge})

    rows = to_tuples(keyword_communities(spark, data_dir))
    assert_same_rows(
        [row[::2] for row in rows],
        [(word, weights.total()) for word, weights in adjacency.items()],
    )
    labels = {word: community for word, community, _ in rows}
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert labels == by_hand.connected_components(
        [*internal_edges, *([word] for word in labels)]
    )
    assert modularity(edges, labels) >= 0.85 * modularity(edges, louvain(edges))
