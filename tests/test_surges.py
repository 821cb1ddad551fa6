"""Tests for term surge detection with bounded partition sizes, using synthetic papers."""

import re

import pytest

from paperpulse.operators import sizing
from paperpulse.plans.vocabulary import term_surges
from tests.comparing import assert_same_rows
from tests.tables import paper
from tests.test_scaling import get_executed_plan


def get_shuffle_partition_counts(key, df):
    """Return the partition count of each shuffle whose partitioning keys include ``key``."""
    pattern = rf"Exchange hashpartitioning\([^)]*\b{key}#[^)]*, (\d+)\)"
    return [int(count) for count in re.findall(pattern, get_executed_plan(df))]


@pytest.mark.parametrize("papers", [500, 1_000])
def test_bigrams_shuffle_once_and_partitions_scale_with_text(
    spark, tables, monkeypatch, papers
):
    monkeypatch.setattr(
        sizing, "TEXT_BYTES_PER_TASK", len("dark matter"), raising=False
    )
    data_dir = tables(
        papers=[paper(f"p{n}", summary="dark matter") for n in range(papers)]
    )
    surges = term_surges(spark, data_dir)
    assert papers in get_shuffle_partition_counts("id", surges)
    ranking_partitions, counting_partitions = get_shuffle_partition_counts(
        "term", surges
    )
    assert counting_partitions >= ranking_partitions >= papers
    plan_fragment = re.search(
        r"papers#\d+L >= 2.*?HashAggregate", get_executed_plan(surges), re.S
    )[0]
    assert "Window" in plan_fragment and "Exchange" not in plan_fragment


def test_yearly_totals_use_broadcast_join(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    plan = get_executed_plan(term_surges(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_duplicate_and_incomplete_rows_do_not_inflate_counts(spark, tables):
    papers = [
        paper("old", "2020-01-01", summary="higgs boson"),
        *(paper(f"blank{n}", "2020-01-01", summary=None) for n in range(7)),
        *[paper("crowded", "2021-01-01", summary="higgs boson")] * 100,
        paper("revised", "2021-01-01", summary="higgs boson, higgs boson"),
        paper("revised", "2021-02-01", summary="light higgs boson"),
        paper("plain", "2021-01-01", summary="higgs boson"),
        paper("empty", "2021-01-01", summary=""),
        paper(None, "2021-01-01", summary="higgs boson"),
        paper("undated", None, summary="higgs boson"),
    ]
    assert_same_rows(
        term_surges(spark, tables(papers=papers)),
        [("hep-ex", 1, "higgs boson", 2021, 3, 1, 1.0, 2.0)],
    )


@pytest.mark.parametrize("papers", [[], [paper("blank", summary=None)]])
def test_missing_text_returns_no_surges(spark, tables, papers):
    assert_same_rows(term_surges(spark, tables(papers=papers)), [])
