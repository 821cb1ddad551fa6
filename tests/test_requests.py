"""Tests for JSON request jobs against a reference that uses Python's JSON parser."""

from collections import Counter

import pytest

from paperpulse.plans.requests import (
    answer_report_requests,
    answer_trend_requests,
    unmatchable_request_terms,
    validate_report_requests,
)
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.tables import read_table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_validated_requests(data_dir):
    offered = [
        row["family"] for row in read_table(data_dir, "families") if row["offered"]
    ]
    bodies = {
        row["request_id"]: row["body"]
        for row in read_table(data_dir, "report_requests")
    }
    return [
        (request_id, *by_hand.validate_request(body, offered))
        for request_id, body in bodies.items()
    ]


def test_request_validation_matches_reference(spark, data_dir):
    assert_same_rows(
        validate_report_requests(spark, data_dir),
        reference_validated_requests(data_dir),
    )


def test_detects_unmatchable_request_terms(spark, data_dir):
    tokenize = by_hand.make_tokenizer(data_dir)
    request_counts = Counter(
        (row[3], term)
        for row in reference_validated_requests(data_dir)
        for term in set(row[5] or [])
    )
    expected = []
    for (report, term), count in request_counts.items():
        cleaned = " ".join(tokenize(term))
        if len(tokenize(term)) != (2 if report == "bigram_trends" else 1):
            expected.append((report, term, "wrong_length", cleaned, count))
        elif cleaned != term:
            expected.append((report, term, "not_cleaned", cleaned, count))
    assert expected
    assert_same_rows(unmatchable_request_terms(spark, data_dir), expected)


def test_trend_request_results_match_reference(spark, data_dir):
    tokenize = by_hand.make_tokenizer(data_dir)
    term_index = {}
    for family, row in by_hand.iter_family_rows(
        data_dir, read_table(data_dir, "papers")
    ):
        year = row["submission_date"] and str(row["submission_date"].year)
        for column in ("title", "summary"):
            tokens = tokenize(row[column])
            for report, terms in (
                ("word_trends", tokens),
                ("bigram_trends", by_hand.bigrams(tokens)),
            ):
                for term in terms:
                    ids_by_year = term_index.setdefault(
                        (family, report, f"cleaned_{column}", term), {}
                    )
                    ids_by_year.setdefault(year, set()).add(row["id"])
    expected = [
        (request_id, term, year, len(ids - {None}))
        for request_id, _, family, report, column, terms in reference_validated_requests(
            data_dir
        )
        for term in set(terms or [])
        for year, ids in term_index.get((family, report, column, term), {}).items()
    ]
    assert_same_rows(answer_trend_requests(spark, data_dir), expected)
