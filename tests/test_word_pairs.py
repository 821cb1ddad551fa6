"""Tests for word co-occurrence counting, using synthetic abstracts."""

import random

from paperpulse.learning.strands import word_strands
from tests import by_hand
from tests.comparing import create_df, to_tuples
from tests.tables import make_synthetic_words
from tests.test_learning import reference_topic_groups


def get_word_clusters(spark, abstracts):
    papers = [(f"p{n}", 2010, words) for n, words in enumerate(abstracts)]
    df = create_df(spark, "id string, period int, words array<string>", papers)
    clusters = word_strands(
        df.selectExpr("id", "period", "explode(words) AS word"), [2010], 3.0
    )
    words_by_cluster = by_hand.group_into_sets(
        to_tuples(clusters.select("strand", "word"))
    )
    return sorted(map(sorted, words_by_cluster.values()))


def test_papers_are_not_reshuffled_per_word(spark, shuffled_bytes):
    rng = random.Random(1)
    words = make_synthetic_words(1_200)
    topic_words = ["field", "method", "tool"]
    abstracts = [
        rng.sample(words, 300) + topic_words * (n % 10 == 0) for n in range(600)
    ]
    assert get_word_clusters(spark, abstracts) == [topic_words]
    assert shuffled_bytes() < 10 * sum(len(" ".join(tokens)) for tokens in abstracts)


def test_counts_aggregate_across_blocks_and_shards(spark, monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("paperpulse.learning.blocks.WORDS_PER_BLOCK", 200)
    monkeypatch.setattr("paperpulse.learning.tallies.PAIRS_PER_SHARD", 300)
    rng = random.Random(2)
    words = make_synthetic_words(160)
    abstracts = [
        sorted({*rng.sample(words[n % 20 :: 20], 6), *rng.sample(words, 4)})
        for n in range(400)
    ]
    expected = reference_topic_groups(abstracts, 3.0)
    assert len(expected) >= 10 and get_word_clusters(spark, abstracts) == expected
