"""Test Naive Bayes scoring on synthetic texts with many labels."""

import math
import random
from collections import Counter

from paperpulse.learning import naive_bayes
from paperpulse.operators.lookup import listed
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.tables import make_synthetic_words


def test_scores_are_not_shuffled_for_each_label(
    spark, shuffled_bytes, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr(naive_bayes, "WORDS_PER_BLOCK", 5_000, raising=False)
    rng = random.Random(1)
    words = make_synthetic_words(100)
    word_counts = {
        f"label{n}": Counter(rng.choices(words[:90], k=400)) for n in range(30)
    }
    examples = [
        (label, [word])
        for label, counts in word_counts.items()
        for word in counts.elements()
    ]
    model = naive_bayes.NaiveBayes.fit(
        create_df(spark, "label string, tokens array<string>", examples)
    )
    texts = {f"p{n}": rng.sample(words, n % 40) for n in range(3_000)}
    word_counts["unseen"], fit_bytes = Counter(), shuffled_bytes()
    texts_df = create_df(spark, "id string, tokens array<string>", texts.items())
    actual = to_tuples(model.log_likelihoods(texts_df, listed(word_counts)))
    assert shuffled_bytes() - fit_bytes < 2 * sum(
        len(" ".join(text)) for text in texts.values()
    )

    def log_likelihood(text, counts):
        in_vocab = set(text) - set(words[90:])
        return sum(
            math.log((counts[word] + 0.1) / (counts.total() + 0.1 * 90))
            for word in in_vocab
        )

    assert_same_rows(
        actual,
        [
            (doc_id, label, log_likelihood(texts[doc_id], word_counts[label]))
            for doc_id in texts
            for label in word_counts
        ],
    )
