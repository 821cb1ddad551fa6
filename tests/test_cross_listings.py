"""Tests for cross-listing suggestions across many domains, using synthetic papers."""

import random

from paperpulse.plans.categories import suggest_cross_listings
from tests.comparing import assert_same_rows
from tests.tables import make_synthetic_words, paper


def test_shuffles_only_top_candidates(spark, tables, shuffled_bytes, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    rng = random.Random(1)
    words = make_synthetic_words(30)
    domains = [f"d{n}" for n in range(200)]

    def make_cross_listed_paper(n, day):
        primary = domains[n % 200]
        secondary = domains[(n + 1) % 200]
        text_columns = {"title": None, "summary": " ".join(rng.sample(words, 25))}
        return paper(
            f"p{n}",
            day,
            primary,
            primary_category=primary,
            categories=[primary, secondary],
            **text_columns,
        )

    recent_ids = range(1_000, 4_000)
    papers = [
        make_cross_listed_paper(n, "2024-01-01" if n in recent_ids else "2020-01-01")
        for n in range(4_000)
    ]
    suggestions = suggest_cross_listings(spark, tables(papers=papers))
    assert shuffled_bytes() < 6 * len(recent_ids) * len(domains)
    assert_same_rows(
        suggestions.filter("rank = 1"),
        [(f"p{n}", 1, domains[(n + 1) % 200]) for n in recent_ids],
    )
