"""Test the output of landing and load jobs, including reruns and failure recovery."""

import logging
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.plans import loads
from paperpulse.plans.audits import validate_landed_papers
from paperpulse.plans.end_to_end import PlannedRun, feed_to_reports, fetch_land_and_load
from paperpulse.plans.ingest import land_missing_slices
from paperpulse.plans.term_tables import build_term_year_table
from paperpulse.schema import ENRICHED_PAPER_SCHEMA, PAPER_COLUMNS
from paperpulse.sources.csv_files import infer_csv_types
from paperpulse.sources.sinks import bulk_load, get_folder_database
from paperpulse.sources.stores import Corpus, SliceStore
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    to_tuples,
)
from tests.failures import SimulatedCrash, fail_once
from tests.tables import entry, paper, read_table


def test_landing_preserves_existing_partitions_and_is_idempotent(
    spark, tables, output_dir
):
    papers = [paper("stored", "2012-01-01")]
    land_missing_slices(spark, tables(papers=papers), output_dir=output_dir)
    initial_files = list_data_files(output_dir)

    data_dir = tables(
        papers=papers, feed_entries=[entry(1, "late", "2012-05-05"), entry(2, "new")]
    )
    added_df = land_missing_slices(spark, data_dir, output_dir=output_dir)
    assert to_tuples(added_df.select("id")) == [("new",)]
    landed_files = list_data_files(output_dir)
    assert initial_files < landed_files and len(landed_files) == 2

    assert land_missing_slices(spark, data_dir, output_dir=output_dir).isEmpty()
    assert list_data_files(output_dir) == landed_files


def test_monthly_limit_keeps_latest_entries(spark, tables):
    dates = {
        "a": "2021-05-01",
        "c": "2021-05-02",
        "b": "2021-05-02",
        "d": "2021-05-31",
        "e": "2021-06-01",
    }
    entries = [
        entry(n, paper_id, day) for n, (paper_id, day) in enumerate(dates.items())
    ]
    added_df = land_missing_slices(spark, tables(feed_entries=entries), monthly_limit=2)
    assert_same_rows(added_df.select("id"), [("b",), ("d",), ("e",)])


def test_partially_written_partition_is_not_committed(
    spark, tables, output_dir, monkeypatch
):
    papers_df = Dataset(spark, tables(papers=[paper("a"), paper("b")])).papers
    store = SliceStore(spark, output_dir)
    fail_expr = F.when(F.col("id") == "b", F.raise_error("interrupted")).otherwise(
        F.col("title")
    )

    def fail_on_second_row(df):
        return df.sortWithinPartitions("domain", "slice_year", "id").withColumn(
            "title", fail_expr
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="interrupted"):
        patch.setattr(store, "_arrange", fail_on_second_row)
        store.add_missing(papers_df)
    assert store.read().isEmpty()
    store.add_missing(papers_df)
    assert store.read().count() == 2


def test_domain_load_respects_land_and_process_flags(spark, tables, output_dir):
    data_dir = tables(
        papers=[
            paper("a", domain="cs.AI"),
            paper("b", "2013-01-01", "cs.AI"),
            paper("c"),
        ]
    )
    database = get_folder_database(spark, output_dir)
    table = f"{database}.papers_cs_AI"

    def load(**options):
        return loads.load_domain_table(
            spark,
            data_dir,
            domain="cs.AI",
            output_dir=output_dir,
            database=database,
            **options,
        )

    assert load(land=False).isEmpty() and load(process=False).isEmpty()
    assert not spark.catalog.tableExists(table)
    assert load(land=False).count() == load().count() == 2
    assert to_tuples(load(end_year=2013).select("id", "author")) == [("a", ["Ada"])]
    assert load(start_year=2020).isEmpty() and spark.table(table).count() == 1


def test_reruns_with_same_output_dir_reuse_table(spark, tables, output_dir):
    data_dir = tables(papers=[paper("a"), paper("b")])
    for run in (1, 2, 3):
        assert (
            loads.load_domain_table(spark, data_dir, output_dir=output_dir).count() == 2
        )
        summary_df = loads.bulk_load_table(
            spark, data_dir, append=True, output_dir=output_dir
        )
        assert summary_df.first().row_count == 2 * run
        if run == 2:
            # Simulate a new Spark application, which starts with an empty catalog.
            for table in ("papers", "papers_hep_ex"):
                spark.sql(
                    f"DROP TABLE {get_folder_database(spark, output_dir)}.{table}"
                )
    assert len(list(Path(output_dir).rglob("papers_hep_ex"))) == 1


def test_emptied_partition_is_removed_from_reports(spark, tables, output_dir):
    entries = [entry(1, "a"), entry(2, "a", categories=["cs.AI"])]
    feed_to_reports(spark, tables(feed_entries=entries[:1]), output_dir=output_dir)
    reports_df = feed_to_reports(
        spark, tables(feed_entries=entries), output_dir=output_dir
    )
    assert set(to_tuples(reports_df.select("domain"))) == {("cs.AI",)}


@pytest.mark.parametrize("family", [None, "hep-ex"])
def test_rebuild_removes_counts_for_emptied_family(spark, tables, output_dir, family):
    papers = [paper("a", domain="cs.AI"), paper("b")]
    build_term_year_table(spark, tables(papers=papers), output_dir=output_dir)
    subset_dir = tables(papers=papers[:1])
    rebuilt_df = build_term_year_table(
        spark, subset_dir, family=family, output_dir=output_dir
    )
    assert set(to_tuples(rebuilt_df.select("family"))) == {("cs",)}


def test_domain_load_fails_fast_on_unknown_column(spark, awkward_dir, output_dir):
    with pytest.raises(ValueError, match="abstract"):
        loads.load_domain_table(
            spark, awkward_dir, text_columns=["abstract"], output_dir=output_dir
        )
    assert not Path(output_dir).exists()


def test_domain_reload_preserves_other_domains(spark, tables, output_dir):
    initial_papers = [paper("a"), paper("b", "2013-01-01"), paper("c", domain="cs.AI")]
    loads.load_planned_domains(
        spark, tables(papers=initial_papers), output_dir=output_dir
    )
    data_dir = tables(
        papers=[paper("d")], load_plan=[("hep-ex", 2012, 2014), ("math", 2012, 2013)]
    )
    reloaded_df = loads.load_planned_domains(spark, data_dir, output_dir=output_dir)

    assert_same_rows(
        reloaded_df.select("domain", "id"), [("hep-ex", "d"), ("cs.AI", "c")]
    )
    assert set(spark.read.parquet(f"{output_dir}/corpus").columns) == set(
        ENRICHED_PAPER_SCHEMA.names
    )
    assert not Path(output_dir, "corpus", "domain=math").exists()
    skipped_df = spark.read.parquet(f"{output_dir}/skipped_years")
    assert_same_rows(skipped_df, [("hep-ex", 2013), ("math", 2012)])


def test_run_retries_each_stage(spark, awkward_dir, monkeypatch):
    for stage in ("fetch", "land", "load"):
        fail_once(monkeypatch, PlannedRun, stage, after=True)
    summary_df = fetch_land_and_load(spark, awkward_dir, retry_delay_seconds=0)
    assert_matches_sql(summary_df, "fetch_land_and_load", awkward_dir)


def test_failed_run_skips_downstream_stages_and_can_be_restarted(
    spark, awkward_dir, output_dir, monkeypatch
):
    fail_once(monkeypatch, PlannedRun, "land", after=True)
    with pytest.raises(SimulatedCrash):
        fetch_land_and_load(spark, awkward_dir, output_dir=output_dir, retries=0)
    assert Corpus(spark, f"{output_dir}/corpus").read().isEmpty()
    landed_files = list_data_files(f"{output_dir}/slices")

    summary_df = fetch_land_and_load(spark, awkward_dir, output_dir=output_dir)
    assert_matches_sql(summary_df, "fetch_land_and_load", awkward_dir)
    assert list_data_files(f"{output_dir}/slices") == landed_files


def test_single_file_enrichment_overwrites_partitioned_output(
    spark, tables, output_dir
):
    data_dir = tables(papers=[paper("a"), paper("b", "2013-01-01"), paper("c", None)])
    partitioned_rows = to_tuples(
        loads.enrich_slices_to_folder(spark, data_dir, output_dir=output_dir)
    )
    assert len({file.parent for file in list_data_files(output_dir)}) == 3
    df = loads.enrich_slices_to_folder(
        spark, data_dir, output_dir=output_dir, single_file=True
    )
    assert len(list_data_files(output_dir)) == 1
    assert_same_rows(df, partitioned_rows)


def test_missing_column_warns_and_type_mismatch_raises(
    spark, tables, output_dir, caplog
):
    data_dir = tables(papers=[paper("a")])
    path = f"{data_dir}/papers.parquet"
    table_without_title = pq.read_table(path).drop_columns("title")
    pq.write_table(table_without_title, path)
    with caplog.at_level(logging.WARNING):
        assert (
            loads.enrich_slices_to_folder(spark, data_dir).first().cleaned_title == []
        )
    assert "title is missing" in caplog.text

    pq.write_table(table_without_title.append_column("title", pa.array([7])), path)
    with pytest.raises(ValueError, match="title is bigint"):
        validate_landed_papers(spark, data_dir, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_every_row_is_either_accepted_or_quarantined(spark, awkward_dir, output_dir):
    validate_landed_papers(spark, awkward_dir, output_dir=output_dir)
    papers_df = Dataset(spark, awkward_dir).papers
    validated_df = spark.read.parquet(f"{output_dir}/checked")
    assert_same_rows(validated_df.select(*papers_df.columns), to_tuples(papers_df))
    verdicts_df = validated_df.selectExpr("verdict", "size(reasons) > 0").distinct()
    assert_same_rows(verdicts_df, [("accepted", False), ("quarantined", True)])


def test_bulk_load_overwrites_or_appends_matching_files(spark, tables, output_dir):
    pattern = f"{tables(papers=[paper('a'), paper('b')])}/pap*.parquet"
    table = f"{get_folder_database(spark, output_dir)}.loaded"
    assert bulk_load(spark, pattern, table) == 2
    assert bulk_load(spark, pattern, table, append=True) == 4
    assert bulk_load(spark, pattern, table) == 2


def test_csv_round_trip_is_lossless(spark, tables, output_dir):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [
        None,
        "",
        " ",
        " padded\t",
        'a,"b"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
    ]
    texts += [
        "null",
        "#note",
        "格子\u2028😀",
        "\ufeff",
        "a\x00b",
        "id",
        "long " * 30_000,
    ]
    papers = [
        paper(text, title=text, summary=text, author=[text, None, text])
        for text in texts
    ]
    papers += [
        paper("empty", author=[], categories=None),
        paper("x") | dict.fromkeys(PAPER_COLUMNS),
    ]
    restored_df = loads.csv_sample_round_trip(
        spark, tables(papers=papers), output_dir=output_dir
    )
    assert_same_rows(
        restored_df, [tuple(row[name] for name in PAPER_COLUMNS) for row in papers]
    )
    types = infer_csv_types(spark, f"{output_dir}/sample")
    assert (types["submission_date"], types["author"]) == ("date", "string")


def test_csv_sample_is_subset_of_papers(spark, sample_dir):
    sample = Counter(
        map(repr, to_tuples(loads.csv_sample_round_trip(spark, sample_dir)))
    )
    papers = (
        tuple(row[name] for name in PAPER_COLUMNS)
        for row in read_table(sample_dir, "papers")
    )
    assert sample.total() == 1000 and sample <= Counter(map(repr, papers))
