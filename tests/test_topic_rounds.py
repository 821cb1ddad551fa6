"""Tests for shuffle volume across topic model iterations, using synthetic abstracts."""

import random

from paperpulse.learning import topics
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.tables import make_synthetic_words


def test_fit_avoids_reshuffling_documents_and_is_independent_of_block_size(
    spark, shuffled_bytes, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    words = make_synthetic_words(400)
    rows = [(f"{n:04}", rng.sample(words[n % 2 :: 2], 100)) for n in range(2_000)]
    documents = create_df(
        spark, "id string, tokens array<string>", [*rows, ("lone", ["unshared"])]
    )
    assignments = sorted(to_tuples(topics.Topics.fit(documents, 2).members))
    assert shuffled_bytes() < 2 * sum(len(" ".join(tokens)) for _, tokens in rows)
    assert [topic for _, topic in assignments] in ([0, 1] * 1_000, [1, 0] * 1_000)

    monkeypatch.setattr(topics, "WORDS_PER_BLOCK", 20_000)
    assert_same_rows(topics.Topics.fit(documents, 2).members, assignments)
