"""Evaluate models on held-out papers or on synthetic abstracts with known structure."""

import math
import random
from collections import Counter
from datetime import date
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pytest

from paperpulse.learning import topics as topic_model
from paperpulse.learning.naive_bayes import NaiveBayes
from paperpulse.learning.strands import word_strands
from paperpulse.operators.lookup import listed
from paperpulse.plans.categories import predict_primary_category, suggest_cross_listings
from paperpulse.plans.keywords import suggest_related_terms
from paperpulse.plans.topics import (
    assign_paper_topics,
    cluster_trend_shapes,
    topic_evolution,
)
from tests import by_hand
from tests.comparing import assert_same_rows, create_df, run_sql, to_tuples
from tests.tables import paper, read_table

HOLDOUT_START = date(2023, 1, 1)
MERGED_PAPERS_SQL = """
    SELECT
        id, min(submission_date) AS day, min(summary) AS summary, min(primary_category) AS category,
        list_intersect(flatten(list(categories)), (SELECT list(DISTINCT domain) FROM papers))
            AS listed
    FROM papers WHERE id IS NOT NULL GROUP BY id
"""


def split_train_test(data_dir):
    papers = [
        row for row in run_sql(MERGED_PAPERS_SQL, data_dir).to_pylist() if row["day"]
    ]
    return [row for row in papers if row["day"] < HOLDOUT_START], [
        r for r in papers if r["day"] >= HOLDOUT_START
    ]


def test_category_prediction_beats_majority_class_baseline(
    spark, sample_dir, output_dir
):
    train, holdout = split_train_test(sample_dir)
    rows = predict_primary_category(spark, sample_dir, output_dir=output_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(row["id"], row["category"]) for row in holdout]
    )

    majority = Counter(row["category"] for row in train if row["category"]).most_common(
        1
    )[0][0]
    labelled_rows = [row for row in rows if row.actual]
    accuracy = np.mean([row.predicted == row.actual for row in labelled_rows])
    assert accuracy >= 0.6 + np.mean([row.actual == majority for row in labelled_rows])
    assert spark.read.parquet(
        f"{output_dir}/accuracy"
    ).first().accuracy == pytest.approx(accuracy)


def test_prediction_uses_only_text_features(spark, tables):
    def make_paper(paper_id, day, category, text):
        return paper(
            paper_id, day, "nlin", primary_category=category, title=text, summary=None
        )

    data_dir = tables(
        papers=[
            make_paper("a", "2020-01-01", "hep-ex", "quark jet"),
            make_paper("b", "2020-01-01", "hep-ex", "quark decay"),
            make_paper("c", "2022-12-31", "cs.AI", "neural agent"),
            make_paper("mislabelled", "2023-01-01", "math", "neural agent"),
            make_paper("silent", "2023-01-01", None, None),
            make_paper("foreign", "2023-01-01", "cs.AI", "unheard words"),
            make_paper("undated", None, "cs.AI", "quark"),
        ]
    )
    predicted = dict(
        to_tuples(predict_primary_category(spark, data_dir).drop("actual"))
    )
    assert predicted == {
        "mislabelled": "cs.AI",
        "silent": "hep-ex",
        "foreign": "hep-ex",
    }


def test_weakly_predictive_common_word_affects_log_likelihood(spark):
    examples = [("a", ["left"])] * 11 + [("a", ["right"])] * 9
    examples += [("b", ["left"])] * 9 + [("b", ["right"])] * 11
    model = NaiveBayes.fit(
        create_df(spark, "label string, tokens array<string>", examples)
    )
    texts_df = create_df(spark, "id string, tokens array<string>", [("p", ["left"])])
    assert_same_rows(
        model.log_likelihoods(texts_df, listed("ab")),
        [("p", "a", math.log(11.1 / 20.2)), ("p", "b", math.log(9.1 / 20.2))],
    )


def test_cross_listing_suggestions_have_high_recall(spark, sample_dir, output_dir):
    train, holdout = (
        [row for row in split if row["category"]]
        for split in split_train_test(sample_dir)
    )

    def get_listings(row):
        return set(row["listed"] or []) - {row["category"]}

    rows = to_tuples(suggest_cross_listings(spark, sample_dir, output_dir=output_dir))
    suggested = {(paper_id, rank): domain for paper_id, rank, domain in rows}
    assert len(rows) == len(suggested) == 3 * len(holdout)
    priors = {row["category"]: Counter() for row in train + holdout}
    for row in train:
        priors[row["category"]].update(get_listings(row))

    top3_hits = top1_hits = baseline_hits = 0
    for row in holdout:
        top3 = [suggested[row["id"], rank] for rank in (1, 2, 3)]
        assert len({*top3, row["category"]}) == 4
        top3_hits += len(get_listings(row) & set(top3))
        top1_hits += top3[0] in get_listings(row)
        baseline_hits += any(
            d in get_listings(row) for d, _ in priors[row["category"]].most_common(1)
        )
    recall = top3_hits / sum(len(get_listings(row)) for row in holdout)
    assert recall >= 0.8 and top1_hits > baseline_hits
    assert spark.read.parquet(f"{output_dir}/recall").first().recall == pytest.approx(
        recall
    )


def entropy(values):
    counts = Counter(values)
    return -sum(
        n / counts.total() * math.log(n / counts.total()) for n in counts.values()
    )


def test_unsupervised_topics_align_with_categories(spark, sample_dir, output_dir):
    tokenize = by_hand.make_tokenizer(sample_dir)
    papers = [
        row
        for row in run_sql(MERGED_PAPERS_SQL, sample_dir).to_pylist()
        if tokenize(row["summary"])
    ]
    rows = to_tuples(assign_paper_topics(spark, sample_dir, output_dir=output_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [(r["id"], r["day"] and r["day"].year) for r in papers],
    )

    topic_by_paper = {paper_id: topic_id for paper_id, _, topic_id in rows}
    sizes = Counter(topic_by_paper.values())
    assert (
        set(sizes) <= set(range(30))
        and len(sizes) >= 15
        and max(sizes.values()) < len(rows) / 2
    )
    pairs = [
        (topic_by_paper[row["id"]], row["category"])
        for row in papers
        if row["category"]
    ]
    marginal_entropy_sum = sum(entropy(labels) for labels in zip(*pairs))
    assert marginal_entropy_sum - entropy(pairs) >= 0.4 * marginal_entropy_sum / 2

    topic_words = spark.read.parquet(f"{output_dir}/topic_words").collect()
    assert {row.topic for row in topic_words} >= set(sizes)
    assert {len(row.words) for row in topic_words} == {10}
    shares_df = (
        spark.read.parquet(f"{output_dir}/topic_shares").groupBy("year").sum("share")
    )
    assert all(total == pytest.approx(1) for _, total in to_tuples(shares_df))


def test_topic_assignment_with_insufficient_training_data(spark, tables):
    data_dir = tables(
        papers=[paper("a", None), paper("b"), paper("c", summary="of the")]
    )
    assert_same_rows(
        assign_paper_topics(spark, data_dir), [("a", None, 0), ("b", 2012, 0)]
    )


def test_detects_rare_word_topics_in_large_vocabulary(spark, tables):
    rng = random.Random(1)
    words = ["".join(letters) for letters in product(ascii_lowercase[:17], repeat=4)]
    common = words[:66_000]
    rare = [words[-40:], words[-80:-40]]
    abstracts = [" ".join(common[n % 2 :: 2]) for n in range(16)]
    abstracts += [" ".join(rng.sample(rare[n % 2], 10)) for n in range(40)]
    data_dir = tables(
        papers=[paper(f"{n:02}", summary=text) for n, text in enumerate(abstracts)]
    )
    labels = [
        row[2]
        for row in sorted(to_tuples(assign_paper_topics(spark, data_dir, topics=9)))
    ]
    groups = [set(part) for part in (labels[:16], labels[16::2], labels[17::2])]
    assert sum(map(len, groups)) == len(set(labels))


def test_topic_model_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(topic_model, "MAX_ROUNDS", 1)
    with pytest.raises(RuntimeError, match="settle"):
        assign_paper_topics(spark, awkward_dir)


def test_topic_evolution_detects_births_splits_merges_and_deaths(spark, tables):
    rng = random.Random(5)
    # Each topic is identified by the first letters of its words.
    periods = {
        "2010-01-01": ["a", "bc", "d", "e", "f"],
        "2015-01-01": ["a", "b", "c", "de", "g"],
    }

    def make_abstract(topic):
        return " ".join(
            letter + suffix
            for letter in topic
            for suffix in rng.sample("ijklmpqruv", 9)
        )

    papers = [
        paper(f"{day}{topic}{n}", day, summary=make_abstract(topic))
        for day, topics in periods.items()
        for topic in topics
        for n in range(30)
    ]
    rows = topic_evolution(spark, tables(papers=papers)).collect()
    actual = {
        (row.period, "".join(sorted({word[0] for word in row.words}))): (
            row.papers,
            row.origin,
            row.fate,
        )
        for row in rows
    }
    assert actual == {
        (2010, "a"): (30, None, "continued"),
        (2010, "bc"): (30, None, "split"),
        (2010, "d"): (30, None, "merged"),
        (2010, "e"): (30, None, "merged"),
        (2010, "f"): (30, None, "died"),
        (2015, "a"): (30, "continued", None),
        (2015, "b"): (30, "split", None),
        (2015, "c"): (30, "split", None),
        (2015, "de"): (30, "merged", None),
        (2015, "g"): (30, "born", None),
    }


def reference_topic_groups(abstracts, min_lift):
    postings = by_hand.group_into_sets(
        (word, n) for n, words in enumerate(abstracts) for word in words
    )
    parents = {}
    for a, b in combinations(
        sorted(postings, key=lambda word: (len(postings[word]), word)), 2
    ):
        overlap = len(postings[a] & postings[b])
        freq_product = len(postings[a]) * len(postings[b])
        lower_bound = overlap - 2 * math.sqrt(overlap)
        if lower_bound * len(abstracts) >= min_lift * freq_product:
            parents[a] = max(
                parents.get(a, ()), (round(lower_bound / math.sqrt(freq_product), 9), b)
            )

    def find_root(word):
        return find_root(parents[word][1]) if word in parents else word

    groups = by_hand.group_into_sets((find_root(word), word) for word in postings)
    return sorted(sorted(words) for words in groups.values() if len(words) >= 3)


def test_topic_groups_of_long_abstracts_match_brute_force(spark):
    rng = random.Random(3)
    # Filler words are more frequent than a topic's method and tool words, but less frequent than its field word.
    filler = [f"filler{n}" for n in range(400)]
    abstracts = [rng.sample(filler, 60) for _ in range(400)]
    for n, words in enumerate(abstracts):
        words += [f"field{n % 5}"] + [f"method{n % 5}", f"tool{n % 5}"][n // 200 :][:1]
    rows = [
        (f"p{n}", 2010, word) for n, words in enumerate(abstracts) for word in words
    ]
    groups_df = word_strands(
        create_df(spark, "id string, period int, word string", rows), [2010], 3.0
    )
    actual = by_hand.group_into_sets(
        to_tuples(groups_df.select("strand", "word"))
    ).values()
    assert sorted(map(sorted, actual)) == reference_topic_groups(abstracts, 3.0)
    assert {"field0", "method0", "tool0"} in actual


def spread(shapes, clusters):
    return sum(
        ((shapes[clusters == c] - shapes[clusters == c].mean(0)) ** 2).sum()
        for c in set(clusters)
    )


def k_means(shapes, seed):
    centroids = np.random.default_rng(seed).choice(shapes, 6, replace=False)
    for _ in range(60):
        clusters = ((shapes[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([shapes[clusters == c].mean(0) for c in set(clusters)])
    return clusters


def test_trend_cluster_inertia_is_close_to_reference_k_means(
    spark, sample_dir, output_dir
):
    tokenize = by_hand.make_tokenizer(sample_dir)
    papers = by_hand.read_dated_papers(sample_dir)
    ids_by_year = by_hand.group_into_sets((row["year"], row["id"]) for row in papers)
    years = sorted(ids_by_year)
    postings_by_word = by_hand.group_into_sets(
        (w, (r["year"], r["id"])) for r in papers for w in tokenize(r["summary"])
    )
    expected, shapes = [], []
    for word, postings in sorted(postings_by_word.items()):
        if (count := len({paper_id for _, paper_id in postings})) >= 20:
            year_counts = Counter(year for year, _ in postings)
            shares = np.array(
                [year_counts[year] / len(ids_by_year[year]) for year in years]
            )
            expected.append((word, count, years[shares.argmax()]))
            shapes.append(shares / np.linalg.norm(shares))

    rows = sorted(
        to_tuples(cluster_trend_shapes(spark, sample_dir, output_dir=output_dir))
    )
    assert [row[:3] for row in rows] == expected
    shapes, clusters = np.array(shapes), np.array([row[3] for row in rows])
    assert spread(shapes, clusters) <= 1.1 * min(
        spread(shapes, k_means(shapes, s)) for s in range(10)
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/cluster_shapes"),
        [
            (c, y, float(mean))
            for c in range(6)
            for y, mean in zip(years, shapes[clusters == c].mean(0))
        ],
    )


def test_suggests_terms_with_similar_contexts(spark, tables):
    rng = random.Random(2)
    contexts = {
        ("decay", "decays", "breakdown"): "rare meson width channel lifetime".split(),
        ("dark matter", "hidden mass"): "halo galaxy cold density lensing".split(),
        ("network", "deep model"): "neural layer training weights loss".split(),
    }
    abstracts = [
        " ".join([*rng.sample(context, 2), term, *rng.sample(context, 2)])
        for terms, context in contexts.items()
        for term in terms
        for _ in range(60)
    ]
    data_dir = tables(
        papers=[
            paper(f"p{n}", summary=text)
            for n, text in enumerate([*abstracts, None, ""])
        ],
        watch_terms=[
            (term, "list")
            for term in ("decay", "Decay", "dark matter", "absent", "", None)
        ],
    )
    rows = suggest_related_terms(spark, data_dir, top_n=2).collect()
    assert {row.term for row in rows} == {"decay", "Decay", "dark matter"}
    decay_suggestions = {
        (row.suggestion, row.is_variant) for row in rows if row.term == "decay"
    }
    assert decay_suggestions == {("decays", True), ("breakdown", False)}
    top_suggestions = {row.term: row.suggestion for row in rows if row.rank == 1}
    assert (top_suggestions["dark matter"], top_suggestions["Decay"]) == (
        "hidden mass",
        "decay",
    )


def test_suggests_single_occurrence_term_by_context_similarity(spark, tables):
    abstracts = [
        "rare meson decay width",
        "rare meson breakdown width",
        "cold halo galaxy lensing",
    ]
    data_dir = tables(
        papers=[paper(f"p{n}", summary=text) for n, text in enumerate(abstracts)],
        watch_terms=[("decay", "list")],
    )
    top_df = suggest_related_terms(spark, data_dir, top_n=1)
    assert to_tuples(top_df.select("suggestion", "is_variant")) == [
        ("breakdown", False)
    ]


def test_inflected_forms_are_suggested(spark, large_sample_dir, tables):
    papers = read_table(large_sample_dir, "papers")
    tokenize = by_hand.make_tokenizer(large_sample_dir)
    counts = Counter(word for row in papers for word in tokenize(row["summary"]))
    pairs = sorted(
        (row["lemma"], row["form"]) for row in read_table(large_sample_dir, "lemmas")
    )
    frequent_pairs = [
        (a, b) for a, b in pairs if a != b and min(counts[a], counts[b]) >= 5
    ]
    required_pairs = {("decay", "decays"), ("search", "searches")}
    expected = required_pairs | set(random.Random(1).sample(frequent_pairs, 60))
    data_dir = tables(
        papers=papers,
        stop_words=read_table(large_sample_dir, "stop_words"),
        watch_terms=[(lemma, "list") for lemma, _ in expected],
        lemmas=[],
    )
    actual = set(
        to_tuples(suggest_related_terms(spark, data_dir).select("term", "suggestion"))
    )
    assert required_pairs <= actual and len(expected & actual) >= 0.9 * len(expected)
