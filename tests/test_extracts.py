"""Tests for extract job options. Defaults are covered by the reference SQL tests."""

from datetime import date

import pytest

from paperpulse.plans import extracts
from tests.comparing import to_tuples
from tests.tables import paper


@pytest.fixture
def data_dir(tables):
    return tables(
        papers=[
            paper("a", "2012-01-31", "math", categories=["math", "cs.AI", "cs.AI"]),
            paper(
                "b", "2012-02-01", "math-ph", categories=["cs.AI"], title="", author=[]
            ),
            paper("c", "2013-01-01", "math", title=None),
        ]
    )


def ids(df):
    return sorted(paper_id for (paper_id,) in to_tuples(df.select("id")))


def test_family_matches_by_prefix_and_domain_matches_exactly(spark, data_dir):
    assert ids(extracts.scan_family(spark, data_dir, family="math")) == ["a", "b", "c"]
    assert ids(extracts.scan_family(spark, data_dir, family="math.")) == ["b"]
    assert ids(extracts.scan_family(spark, data_dir, family="m_th")) == []
    assert ids(extracts.scan_years(spark, data_dir, domain="math")) == ["a", "c"]


def test_range_end_is_exclusive(spark, data_dir):
    assert ids(extracts.scan_years(spark, data_dir, domain="math", end_year=2013)) == [
        "a"
    ]
    date_range = {"start": date(2012, 1, 31), "end": date(2012, 2, 1)}
    assert ids(
        extracts.select_papers(spark, data_dir, categories=["cs.AI"], **date_range)
    ) == ["a"]


def test_profile_distinguishes_null_from_empty(spark, data_dir):
    profile = {
        row[0]: row[1:] for row in to_tuples(extracts.scan_inferred(spark, data_dir))
    }
    assert len(profile) == 9
    assert profile["title"] == ("string", "string", 3, 1, 1)
    assert profile["author"] == ("array<string>", "array<string>", 3, 0, 1)
    assert profile["submission_date"] == ("date", "date", 3, 0, 0)
