"""Test text operators on nulls, duplicates, extreme texts, column conflicts and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paperpulse.llm.languages import identify_languages, train_languages
from paperpulse.llm.licenses import scan_licenses
from paperpulse.llm.line_dedup import drop_repeated_lines
from paperpulse.llm.mixing import mix_sources
from paperpulse.llm.pieces import default_model_path, encode_texts
from paperpulse.llm.quality import judge_quality
from paperpulse.llm.sanitising import sanitise
from paperpulse.llm.simhash import drop_near_duplicates, near_duplicate_groups
from paperpulse.llm.toxicity import grade_toxicity, train_toxicity
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.odd import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    with_conflicting_columns,
)


def graded(docs):
    grades_df = docs.select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    return grade_toxicity(docs, train_toxicity(docs, grades_df))


ROW_PRESERVING_OPERATORS = {
    "lines": drop_repeated_lines,
    "sanitising": sanitise,
    "toxicity": graded,
    "pieces": lambda docs: encode_texts(docs, default_model_path(), round_trip=True),
    "languages": lambda docs: identify_languages(docs, train_languages(docs)),
    "quality": judge_quality,
    "licenses": scan_licenses,
    "groups": near_duplicate_groups,
}
OPERATORS = ROW_PRESERVING_OPERATORS | {
    "mixing": mix_sources,
    "near_duplicates": drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_and_conflicting_columns(spark, name):
    docs = make_edge_case_documents(spark)
    baseline, with_conflicts = OPERATORS[name](docs), OPERATORS[name](
        with_conflicting_columns(docs)
    )
    baseline, with_conflicts = baseline.toArrow(), with_conflicts.toArrow()
    if name in ROW_PRESERVING_OPERATORS:
        assert Counter(baseline["doc_id"].to_pylist()) == Counter(
            row[0] for row in to_tuples(docs)
        )
    assert_same_rows(
        to_tuples(with_conflicts.select(baseline.column_names)), to_tuples(baseline)
    )
    assert (
        len({column.lower() for column in with_conflicts.column_names})
        == with_conflicts.num_columns
    )
    if name != "groups":
        passthrough_columns = [
            column
            for column in CONFLICTING_COLUMNS
            if column.lower() not in baseline.column_names
        ]
        assert set(to_tuples(with_conflicts.select(passthrough_columns))) == {
            tuple(passthrough_columns)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert (
        OPERATORS[name](
            make_edge_case_documents(spark).filter("doc_id = 404")
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_only_null_texts(spark, name):
    docs = make_edge_case_documents(spark).filter("text IS NULL")
    assert len(ROW_PRESERVING_OPERATORS[name](docs).collect()) == 2
