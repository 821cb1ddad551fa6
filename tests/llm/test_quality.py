import random
import re
from collections import Counter

from pyspark.sql import functions as F

from paperpulse.llm.quality import Rule, judge_quality
from paperpulse.llm.queries import quality_verdicts
from paperpulse.sources.workspace import materialize
from tests.comparing import assert_same_rows, create_df
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    make_prose,
    read_rows,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "a ",
        "a ",
        "b ",
        "A",
        "é",
        "😀",
        "#",
        "|",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "a a a",
        "a a a a",
        *("".join(rng.choices(parts, k=n)) for n in range(150)),
    ]
    assert_same_rows(
        judge_quality(make_documents(spark, texts)).select("doc_id", *COUNT_COLUMNS),
        [(n, *reference_counts(text)) for n, text in enumerate(texts)],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many distinct trigrams is enough to produce 32-bit hash collisions.
    n_words = 400_000
    numbers = spark.range(n_words - 2)
    trigram_hashes = numbers.select(
        F.hash(*((F.col("id") + n).cast("string") for n in range(3)))
    )
    assert trigram_hashes.distinct().count() < n_words - 2
    text = " ".join(map(str, range(n_words)))
    result = judge_quality(make_documents(spark, [text, f"{text} 7 8 9"]))
    assert collect_by_doc_id(result, "n_repeat_words") == [0, 6]


def test_counts_unicode_letters_and_capitals(spark):
    result = judge_quality(
        make_documents(spark, ["FÜR Éa 中 я1, 😀\xa0x", "plain", None])
    )
    assert_same_rows(
        result.select(
            "doc_id", "word_chars", "n_letters", "n_capitals", "n_stop_words"
        ),
        [(0, 12, 8, 4, 1), (1, 5, 5, 0, 0), (2, 0, 0, 0, 0)],
    )


def test_each_rule_flags_its_violation(spark):
    words = make_prose(0, 100).split()
    lines = [make_prose(n, 12) for n in range(8)]
    # Synthetic texts that each violate at most one rule.
    expected = {
        make_prose(1, 50): [],
        make_prose(1, 49): ["too_short"],
        " ".join(words[:75] + words[:25]): [],
        " ".join(words[:74] + words[:26]): ["repeated_words"],
        " ".join(word if len(word) < 6 else word * 3 for word in words): [
            "word_length"
        ],
        " ".join(word + "#" * (len(word) == 6) for word in words): ["symbols"],
        " ".join(w if len(w) < 6 else f"{n}000" for n, w in enumerate(words)): [
            "few_letters"
        ],
        make_prose(2).upper(): ["capitals"],
        " ".join(word for word in words if len(word) == 6): ["few_stop_words"],
        "\n".join([make_prose(3), *["go on"] * 2, *["ok"] * 2, *["no"] * 2, "ok"]): [],
        "\n".join([make_prose(3), "ok", "ok", "no", "no", "ok", "no"]): [
            "repeated_lines"
        ],
        "\n".join(words): ["short_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}... " for line in lines): ["cut_off_lines"],
        "": ["too_short"],
    }
    result = judge_quality(make_documents(spark, list(expected)))
    assert collect_by_doc_id(result, "broken_rules") == list(expected.values())
    assert collect_by_doc_id(result, "kept") == [
        not violations for violations in expected.values()
    ]


def test_custom_rules_and_stop_words(spark):
    rules = [Rule("foreign", "n_stop_words", per="n_words", at_least=0.5)]
    result = judge_quality(
        make_documents(spark, ["И так", "and so", None]), rules, stop_words=["и"]
    )
    assert collect_by_doc_id(result, "kept") == [True, False, True]


def test_filter_splits_text_once_without_shuffle(spark):
    docs = materialize(create_df(spark, "text string", [("a",)]))
    filtered = judge_quality(docs).filter("kept AND n_words > 60")
    assert_no_python_udfs(filtered)
    assert get_executed_plan(filtered).count(
        "split("
    ) == 1 and "Exchange" not in get_executed_plan(filtered)
    assert get_executed_plan(filtered).count("regexp_extract_all(") == 1


def test_sample_verdicts_match_labels(spark, sample_dir):
    verdicts = {
        row.doc_id: row for row in quality_verdicts(spark, sample_dir).collect()
    }
    for document in read_rows(sample_dir, "documents"):
        counts, row = reference_counts(document["text"]), verdicts[document["doc_id"]]
        assert row[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
    for label in read_rows(sample_dir, "labels"):
        row = verdicts[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
