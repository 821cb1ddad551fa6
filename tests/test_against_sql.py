"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from paperpulse.jobs import all_jobs
from paperpulse.operators import revisions, sizing
from tests.comparing import REFERENCE_QUERIES, assert_matches_sql, run_sql

JOBS = all_jobs()
BATCH_JOBS = [name for name in REFERENCE_QUERIES if not name.startswith("stream_")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert run_sql(REFERENCE_QUERIES[name], awkward_dir).num_rows > 0
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", ["emerging_terms", "term_cooccurrence", "top_authors"])
def test_matches_sql_when_skewed_keys_exceed_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sizing, "MAX_CROWDED_KEYS", 0)
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_version_history_matches_sql_across_multiple_blocks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(revisions, "_VERSIONS_PER_BLOCK", 3)
    history = JOBS["paper_version_history"](spark, awkward_dir)
    assert_matches_sql(history, "paper_version_history", awkward_dir)


def test_every_reference_query_has_a_job():
    assert set(REFERENCE_QUERIES) <= set(JOBS)
