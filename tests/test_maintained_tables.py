"""Incremental table updates must be idempotent and safe to interrupt."""

import pytest

from paperpulse.plans.revisions import upsert_paper_revisions
from paperpulse.plans.term_tables import (
    build_term_year_table,
    build_word_index,
    update_term_year_counts,
)
from paperpulse.sources.files import Location
from paperpulse.sources.versioned import VersionedTable
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_same_rows, create_df, to_tuples
from tests.failures import SimulatedCrash, fail_once
from tests.tables import entry, paper, read_table


def test_upserts_are_merged_and_compacted_into_snapshots(spark, output_dir):
    table = VersionedTable(spark, output_dir, key=["key"], max_change_sets=3)
    assert table.version() == -1
    expected = {}
    for version in range(6):
        changes = {"always": version, f"added{version}": version}
        table.upsert(create_df(spark, "key string, value int", changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert table.version() == 5 and len(table.superseded()) == 4
    assert dict(to_tuples(table.read(1))) == {"always": 1, "added0": 0, "added1": 1}


def test_failed_merge_leaves_table_unchanged(
    spark, awkward_dir, tables, output_dir, monkeypatch
):
    landed_only_dir = tables(papers=read_table(awkward_dir, "papers"))
    upsert_paper_revisions(spark, landed_only_dir, output_dir=output_dir)
    table = VersionedTable(spark, f"{output_dir}/current_papers", key=["paper_key"])
    initial_rows = to_tuples(table.read())

    fail_once(monkeypatch, Location, "touch")
    with pytest.raises(SimulatedCrash):
        upsert_paper_revisions(spark, awkward_dir, output_dir=output_dir)
    assert_same_rows(table.read(), initial_rows)

    for _ in range(2):
        merged_df = upsert_paper_revisions(spark, awkward_dir, output_dir=output_dir)
        assert_matches_sql(merged_df, "upsert_paper_revisions", awkward_dir)


def test_word_counts_recover_from_failure_between_writes(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(
        papers=[paper("av1", title="Old jet"), paper("bv1", title="Jet")],
        feed_entries=[entry(1, "av2", "2012-07-04", title="New jet")],
    )
    fail_once(monkeypatch, VersionedTable, "upsert")
    with pytest.raises(SimulatedCrash):
        update_term_year_counts(spark, data_dir, output_dir=output_dir)

    changes_df = update_term_year_counts(spark, data_dir, output_dir=output_dir)
    assert_same_rows(changes_df, [("old", 2012, 1, 0), ("new", 2012, 0, 1)])
    assert update_term_year_counts(spark, data_dir, output_dir=output_dir).isEmpty()
    stored_df = VersionedTable(spark, f"{output_dir}/counts").read()
    assert_same_rows(stored_df, [("new", 2012, 1), ("jet", 2012, 2)])


def test_family_rebuild_preserves_other_families(spark, tables, output_dir):
    def write_corpus(title):
        return tables(
            papers=[
                paper(d, domain=d, title=title, summary=None) for d in ("hep-ex", "cs")
            ]
        )

    build_term_year_table(spark, write_corpus("old"), output_dir=output_dir)
    rebuilt_df = build_term_year_table(
        spark, write_corpus("new"), family="cs", output_dir=output_dir
    )
    assert_same_rows(
        rebuilt_df.select("family", "term"), [("hep-ex", "old"), ("cs", "new")]
    )


@pytest.mark.parametrize("rows_per_range", [20, 1_000_000])
def test_index_blocks_are_independent_of_range_partitioning(
    spark, awkward_dir, rows_per_range
):
    tokenize = by_hand.make_tokenizer(awkward_dir)
    postings = by_hand.group_into_sets(
        ((word, row["year"]), row["id"])
        for row in by_hand.read_dated_papers(awkward_dir)
        for word in tokenize(row["title"]) + tokenize(row["summary"])
    )
    expected = [
        (*key, start // 4, min(len(ids) - start, 4), sorted(ids)[start : start + 4])
        for key, ids in postings.items()
        for start in range(0, len(ids), 4)
    ]
    index_df = build_word_index(
        spark, awkward_dir, block_size=4, rows_per_range=rows_per_range
    )
    assert_same_rows(index_df, expected)
