"""Tests for tokenization, lemmatization, bigrams and sentiment scoring."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.text import bigrams, ngrams, word_count
from paperpulse.operators.enrichment import PlainCleaner, enrich
from paperpulse.schema import DERIVED_SCHEMA, PAPER_COLUMNS
from tests import by_hand
from tests.comparing import create_df, to_tuples


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def apply_text_rule(spark, rule, texts):
    df, value_col = rule.apply(
        create_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    return dict(to_tuples(df.select("text", value_col.alias("value"))))


def test_plain_tokenization(spark, data):
    expected = {
        "Search for Higgs-boson decays at 13 TeV": [
            "search",
            "higgsboson",
            "decays",
            "tev",
        ],
        "We don't see Schrödinger's cat": ["dont", "see", "schrdingers", "cat"],
        r"$B^0 \to K^+\pi^-$ decays": ["to", "kpi", "decays"],
        "dark  matter\nand dark energy": ["dark", "matter", "dark", "energy"],
        "dark\u00a0matter": ["darkmatter"],
        "dark\x0bmatter": ["dark", "matter"],
        "5 \u212aelvin": ["kelvin"],
        "of the": [],
        "": [],
        None: [],
    }
    assert apply_text_rule(spark, data.cleaner, expected) == expected


def test_lemmatization(spark, data):
    expected = {
        "The spectra of Higgs-boson decays": ["spectrum", "decay"],
        "We don't see Schrödinger's 2 cats": ["see", "schrödinger", "cats"],
        "x axes, x2 axis": ["x", "axis", "axe"],
        "格子 mass": ["格子", "mass"],
        None: [],
    }
    assert apply_text_rule(spark, data.lemma_cleaner, expected) == expected


def test_sentiment(spark, data):
    expected = {
        "Good.": 0.5,
        "very good": 0.75,
        "very best": 1.0,
        "not good": -0.25,
        "It isn't very good": -0.375,
        "never that good": 0.5,
        "not barely very good": 0.75,
        "very": 0.25,
        "good, but very long": 0.375,
        "good and usual": 0.25,
        "NAÏVE and ill-posed": -0.3125,
        "good-looking": 0.0,
        "": 0.0,
        None: 0.0,
    }
    assert apply_text_rule(spark, data.sentiment, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("abtheAİß 格\t\n\x0b\x1c\u00a0\u2003-'.1😀", max_size=40), min_size=25
    )
)
def test_tokenization_matches_reference_on_arbitrary_text(
    spark, data, awkward_dir, texts
):
    df, tokens = data.cleaner.apply(
        create_df(spark, "text string", [(t,) for t in texts]), "text"
    )
    derived_cols = [
        tokens,
        bigrams(tokens),
        ngrams(tokens, 2),
        word_count(F.col("text")),
    ]
    tokenize = by_hand.make_tokenizer(awkward_dir)
    for text, actual_tokens, pairs, two_grams, length in df.select(
        "text", *derived_cols
    ).collect():
        assert actual_tokens == tokenize(text)
        assert pairs == two_grams == by_hand.bigrams(actual_tokens)
        assert length == len(text.split(" "))


def test_english_cleaner_matches_spark_ml(spark, sample_dir):
    papers = Dataset(spark, sample_dir).papers.filter("summary IS NOT NULL")
    normalized = papers.withColumn(
        "letters", F.regexp_replace(F.lower("summary"), r"[^a-z\s]", "")
    )
    tokenizer = RegexTokenizer(inputCol="letters", outputCol="pieces", minTokenLength=2)
    remover = StopWordsRemover(inputCol="pieces", outputCol="expected", locale="en_US")
    df, tokens = PlainCleaner.english().apply(
        remover.transform(tokenizer.transform(normalized)), "summary"
    )
    assert df.filter(tokens != F.col("expected")).isEmpty()


def test_enrichment_adds_four_columns(data):
    enriched = enrich(data.papers.select(*PAPER_COLUMNS), data.cleaner, data.sentiment)
    assert enriched.dtypes[7:] == [
        (field.name, field.dataType.simpleString()) for field in DERIVED_SCHEMA
    ]


def test_rejects_unknown_text_column(data):
    with pytest.raises(ValueError, match="abstract"):
        enrich(data.papers, data.cleaner, data.sentiment, ["abstract"])
