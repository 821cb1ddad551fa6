"""Check jobs that read stored XML feed pages against the standard library XML parser."""

from collections import Counter

import pytest

from paperpulse.plans.audits import fetch_completeness_audit
from paperpulse.plans.ingest import harvest_feed_pages, repair_slices_from_pages
from paperpulse.sources.stores import SliceStore
from tests import by_hand
from tests.comparing import assert_same_rows, list_data_files, to_tuples
from tests.tables import make_feed_xml, make_page, paper, read_table


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_harvest_ingests_entries_and_quarantines_bad_pages(spark, data_dir, output_dir):
    pages = read_table(data_dir, "feed_pages")
    ingested = harvest_feed_pages(spark, data_dir, output_dir=output_dir)
    assert_same_rows(
        ingested, [row for page in pages for row in by_hand.parse_page_rows(page)]
    )
    reasons = dict(to_tuples(spark.read.parquet(f"{output_dir}/bad_pages")))
    assert set(reasons) == {
        page["page_id"] for page in pages if by_hand.feed_root(page) is None
    }
    assert all(reasons.values())


def test_harvest_skips_empty_partitions_and_is_idempotent(spark, tables, output_dir):
    pages = [
        make_page(1, make_feed_xml("<id>a</id>")),
        make_page(2, make_feed_xml(), domain="cs.AI"),
    ]
    data_dir = tables(feed_pages=pages)
    for _ in range(2):
        assert harvest_feed_pages(spark, data_dir, output_dir=output_dir).count() == 1
    assert [file.parts[-3:-1] for file in list_data_files(f"{output_dir}/slices")] == [
        ("domain=hep-ex", "slice_year=2012")
    ]


def test_fetch_completeness(spark, data_dir):
    pages_by_fetch = {}
    for page in read_table(data_dir, "feed_pages"):
        pages_by_fetch.setdefault(
            (page["fetch_id"], page["domain"], page["query_month"]), []
        ).append(page)
    expected = []
    for fetch_key, pages in pages_by_fetch.items():
        roots = [root for root in map(by_hand.feed_root, pages) if root is not None]
        totals = [root.findtext("{*}totalResults", "").strip() for root in roots]
        reported_total = max(
            (int(total) for total in totals if total.isdigit()), default=None
        )
        ids = [row[2] for page in pages for row in by_hand.parse_page_rows(page)]
        n_received = len(set(ids))
        is_complete = reported_total is not None and n_received >= reported_total
        status = "complete" if is_complete else "partial" if roots else "failed"
        n_bad_pages = len(pages) - len(roots)
        expected.append(
            (
                *fetch_key,
                len(pages),
                n_bad_pages,
                reported_total,
                n_received,
                len(ids) - n_received,
                status,
            )
        )
    assert_same_rows(fetch_completeness_audit(spark, data_dir), expected)


def test_repair_backfills_missing_rows_per_partition(spark, awkward_dir):
    stored_keys = [
        (r["domain"], r["slice_year"], r["id"])
        for r in read_table(awkward_dir, "papers")
    ]
    feed_keys = {
        row[:3]
        for page in read_table(awkward_dir, "feed_pages")
        for row in by_hand.parse_page_rows(page)
    }
    missing_keys = {row for row in feed_keys - set(stored_keys) if row[1] is not None}
    rows_before = Counter(row[:2] for row in stored_keys)
    rows_added = Counter(row[:2] for row in missing_keys)
    ids_after = Counter(
        row[:2] for row in missing_keys | set(stored_keys) if row[2] is not None
    )
    assert_same_rows(
        repair_slices_from_pages(spark, awkward_dir),
        [
            (*key, rows_before[key], rows_added[key], ids_after[key])
            for key in rows_before | rows_added
        ],
    )


def test_repair_is_append_only_and_idempotent(spark, tables, output_dir):
    papers = [paper("a"), paper("b", domain="cs.AI")]
    repair_slices_from_pages(spark, tables(papers=papers), output_dir=output_dir)
    files_before = list_data_files(output_dir)

    page = make_page(1, make_feed_xml("<id>a</id>", "<id>c</id><title>Found</title>"))
    data_dir = tables(papers=papers, feed_pages=[page])
    repair_slices_from_pages(spark, data_dir, output_dir=output_dir)
    files_after = list_data_files(output_dir)
    assert files_before < files_after
    assert [file.parts[-3] for file in files_after - files_before] == ["domain=hep-ex"]

    rerun_result = repair_slices_from_pages(spark, data_dir, output_dir=output_dir)
    assert (
        rerun_result.filter("rows_added > 0").isEmpty()
        and list_data_files(output_dir) == files_after
    )
    added_df = SliceStore(spark, f"{output_dir}/slices").read().filter("id = 'c'")
    assert to_tuples(added_df) == by_hand.parse_page_rows(page)[1:]
