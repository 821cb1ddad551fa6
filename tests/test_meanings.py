"""Compare related-term suggestions on synthetic abstracts with a brute-force vector search."""

import math
import random
from collections import Counter, defaultdict

from paperpulse.learning.meanings import find_spelling_variants
from paperpulse.plans.keywords import suggest_related_terms
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.tables import make_synthetic_words, paper


def run_suggestions(spark, tables, texts, watch_terms):
    data_dir = tables(
        papers=[paper(f"p{n}", summary=" ".join(text)) for n, text in enumerate(texts)],
        watch_terms=[(term, "list") for term in watch_terms],
    )
    return to_tuples(suggest_related_terms(spark, data_dir, top_n=3).drop("is_variant"))


def unit_vectors(texts):
    cooccurrences = defaultdict(Counter)
    totals = Counter()
    for text in set(map(tuple, texts)):
        for start, end in (
            (n, n + size) for size in (1, 2) for n in range(len(text) - size + 1)
        ):
            context = text[max(start - 2, 0) : start] + text[end : end + 2]
            cooccurrences[" ".join(text[start:end])].update(context)
            totals.update(context)
    normalizer = sum(total**0.75 for total in totals.values())
    vectors = {}
    for term, counts in cooccurrences.items():
        lifts = {
            word: n / counts.total() * normalizer / totals[word] ** 0.75
            for word, n in counts.items()
        }
        ppmi = {word: math.log(lift) for word, lift in lifts.items() if lift > 1}
        vectors[term] = {
            word: x / math.hypot(*ppmi.values()) for word, x in ppmi.items()
        }
    return vectors


def test_contexts_are_not_shuffled_as_rows(spark, tables, shuffled_bytes):
    rng = random.Random(1)
    words = make_synthetic_words(500)
    texts = [rng.choices(words, k=100) for _ in range(1_000)]
    assert (
        len(run_suggestions(spark, tables, texts, [words[0], " ".join(texts[0][:2])]))
        == 6
    )
    assert shuffled_bytes() < 8 * sum(len(" ".join(text)) for text in texts)


def test_sharded_top_n_matches_brute_force(spark, tables, monkeypatch):
    monkeypatch.setattr("paperpulse.learning.blocks.WORDS_PER_BLOCK", 300)
    monkeypatch.setattr("paperpulse.learning.tallies.PAIRS_PER_SHARD", 3_000)
    monkeypatch.setattr("paperpulse.learning.meanings.QUERY_CONTEXTS_PER_VISIT", 20)
    rng = random.Random(2)
    words = ["decay", "halo", "decays", *make_synthetic_words(60)]
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [rng.choices(words, zipf_weights, k=n % 14) for n in range(400)]
    queries = ["decay", "halo", "decay halo", "halo halo"]
    vectors = unit_vectors(texts)
    variants_df = find_spelling_variants(
        create_df(spark, "tokens array<string>", zip(texts)),
        create_df(spark, "query string", zip(queries)),
    )
    spelling_similarity = {
        (query, term): score for query, term, score in to_tuples(variants_df)
    }

    def score(query, term):
        cosine = sum(
            x * vectors[query].get(word, 0) for word, x in vectors[term].items()
        )
        shrinkage = len(vectors[term]) / (len(vectors[term]) + 5)
        return (shrinkage * cosine + spelling_similarity.get((query, term), 0)) / 2

    expected = []
    for query in queries:
        candidates = [
            term
            for term in vectors
            if term != query and (" " in term) == (" " in query)
        ]
        top3 = sorted((-round(score(query, term), 9), term) for term in candidates)[:3]
        expected += [
            (query, n, term, score(query, term)) for n, (_, term) in enumerate(top3, 1)
        ]
    unmatched_queries = ["decay halo halo", "decay absent"]
    assert_same_rows(
        run_suggestions(spark, tables, texts, queries + unmatched_queries), expected
    )
