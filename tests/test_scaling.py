"""Tests for query plan properties that affect scalability on a cluster."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from paperpulse import dataset
from paperpulse.dataset import Dataset
from paperpulse.graphs import adjacency
from paperpulse.jobs import all_jobs
from paperpulse.operators import postings, sizing
from paperpulse.operators.enrichment import PlainCleaner, enrich
from paperpulse.operators.families import with_family
from paperpulse.operators.lookup import InlineLookup, JoinedLookup, listed, lookup
from paperpulse.operators.postings import (
    compute_id_boundaries,
    build_ranged_posting_blocks,
)
from paperpulse.operators.ranking import prefilter_top_n, top_per_group
from paperpulse.operators.selection import (
    SliceSet,
    filter_domain_years,
    filter_by_load_plan,
)
from paperpulse.operators.sizing import join_per_key, split_hot_keys
from paperpulse.operators.terms import find_term_mentions
from paperpulse.plans import estimates
from paperpulse.sources.feed_entries import get_latest_per_month
from paperpulse.sources.files import Location
from paperpulse.sources.stores import SliceStore
from paperpulse.sources.workspace import (
    drop_materialized,
    materialize,
    get_shared_folder,
)
from tests.comparing import assert_same_rows, list_data_files, create_df, to_tuples
from tests.tables import paper, write_file


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def test_enrichment_is_single_projection(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    plan = get_executed_plan(enrich(data.papers, data.lemma_cleaner, data.sentiment))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("lower(") == 2


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("report_top_words_summary", "lower("),
        ("report_bigram_trends", "lower("),
        ("top_bigram_occurrences", "lower("),
        ("emerging_terms", "lower("),
        ("rising_and_falling_words", "lower("),
        ("watch_term_coverage", "lower("),
        ("monthly_sentiment", "lower("),
        ("fetch_completeness_audit", "from_xml("),
        ("validate_report_requests", "from_json("),
    ],
)
def test_expensive_parsing_runs_once(spark, sample_dir, name, costly):
    plan = get_executed_plan(all_jobs()[name](spark, sample_dir))
    assert plan.count(costly) == 1
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_report_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(all_jobs()["report_papers_per_month"](spark, sample_dir))
    assert "ReadSchema: struct<domain:string,id:string,submission_date:date>" in plan


def test_filters_prune_partitions(spark, tables, output_dir):
    data = Dataset(
        spark, tables(papers=[paper("wanted"), paper("other", domain="hep-th")])
    )
    store = SliceStore(spark, output_dir)
    store.replace(data.papers)
    (pruned_file,) = (
        file for file in list_data_files(output_dir) if "domain=hep-th" in file.parts
    )
    # Corrupt the file so the query fails unless its partition is pruned.
    pruned_file.write_text("no longer Parquet")

    for filtered_df in (
        with_family(store.read(), listed(["hep_ex"])),
        filter_domain_years(store.read(), "hep-ex", 2000, 2025),
        filter_by_load_plan(store.read(), data.load_plan),
        SliceSet(data.papers.filter("id = 'other'")).outside(store.read()),
    ):
        assert to_tuples(filtered_df.select("id")) == [("wanted",)]


def make_skewed_df(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )


def test_skew_join_splits_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_skewed_df(spark)
    joined = join_per_key(df, df.groupBy("key").count(), "key")
    assert joined.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(joined)


def test_adjacency_shards_hub_and_joins_without_reshuffling_edges(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(adjacency, "EDGES_PER_SHARD", 1_000)
    with adjacency.Adjacency(make_skewed_df(spark), "key", "value") as edges:
        joined = edges.join(spark.range(90_000).toDF("key"))
        partition_sizes = Counter(to_tuples(joined.select(F.spark_partition_id())))
        assert (
            partition_sizes.total() == 90_000 and max(partition_sizes.values()) < 20_000
        )
        joined.toArrow()
        assert get_executed_plan(joined).count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize("most_listed", [0, 1])
def test_split_hot_keys_isolates_skewed_rows(spark, monkeypatch, most_listed):
    monkeypatch.setattr(sizing, "MAX_CROWDED_KEYS", most_listed)
    regular_df, hot_df = split_hot_keys(make_skewed_df(spark), "key")
    assert (regular_df.count(), hot_df.count()) == (60_000, 30_000)
    assert split_hot_keys(regular_df, "key")[1] is None


@pytest.mark.parametrize(
    ("limit", "guard"), [(5, "5, Partial"), (2_000, "pmod(xxhash64(value")]
)
def test_top_per_group_avoids_shuffling_whole_group_to_one_partition(
    spark, limit, guard
):
    df = make_skewed_df(spark).filter("key = 0")
    top_df = top_per_group(df, ["key"], [], "value", limit)
    assert guard in get_executed_plan(top_df)
    smallest = sorted(value for _, value in to_tuples(df))[:limit]
    assert_same_rows(top_df.select("rank", "value"), enumerate(smallest, 1))


def test_skewed_month_is_prefiltered_before_ranking(spark):
    entries = spark.range(0, 200_000, 1, 8).selectExpr(
        "'hep-ex' AS domain",
        "DATE'2012-07-04' AS submission_date",
        "timestamp_seconds(id % 3) AS published",
        "format_string('%06d', id) AS id",
    )
    assert (
        10_000
        <= prefilter_top_n(entries, ["domain"], F.col("id"), 10_000).count()
        <= 20_000
    )
    latest_ids = get_latest_per_month(entries).select("id")
    assert_same_rows(latest_ids, [(f"{n:06}",) for n in range(2, 30_000, 3)])


def test_id_boundaries_are_selected_before_collect(spark, monkeypatch):
    ids = spark.range(0, 200_000, 1, 8).selectExpr("format_string('%06d', id) AS id")
    collected_dfs = []
    collect = type(ids).collect
    monkeypatch.setattr(
        type(ids), "collect", lambda df: collected_dfs.append(df) or collect(df)
    )
    boundaries = compute_id_boundaries(ids, 10_000)
    assert 12 <= len(boundaries) <= 28
    assert (
        "TakeOrdered" not in get_executed_plan(collected_dfs[0])
        and collected_dfs[0].count() <= 150
    )


def test_posting_partition_size_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_TASK", 1_000, raising=False)
    df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS term",
        "format_string('%06d', id) AS id",
        "int(id / 777) AS id_range",
    )
    blocks = build_ranged_posting_blocks(df, ["term"], 30)
    actual = to_tuples(blocks.select("term", "block", "ids", F.spark_partition_id()))
    partition_sizes = Counter(
        partition_id for *_, ids, partition_id in actual for _ in ids
    )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 2_000
    hot_term_ids = [f"{n:06}" for n in range(0, 40_000, 2)]
    assert sorted(
        (block, list(ids)) for term, block, ids, _ in actual if term == 0
    ) == [
        (start // 30, hot_term_ids[start : start + 30])
        for start in range(0, len(hot_term_ids), 30)
    ]


@pytest.mark.parametrize("by", [["year"], ["domain", "year"]])
def test_sketch_input_requires_no_shuffle(spark, sample_dir, by):
    assert "Exchange" not in get_executed_plan(
        estimates._occurrences_by(Dataset(spark, sample_dir), *by)
    )


def test_multiple_family_prefix_filters_are_pushed_down(spark, awkward_dir):
    papers = with_family(Dataset(spark, awkward_dir).papers, listed(["cs", "hep-ex"]))
    assert (
        "Or(StringStartsWith(domain,cs),StringStartsWith(domain,hep))"
        in get_executed_plan(papers)
    )


def test_repartitions_only_when_scan_parallelism_is_low(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dataset, "_SMALLEST_SPLIT_BYTES", 0)
    data = Dataset(spark, tmp_path)
    write_file(tmp_path / "papers.parquet" / "0.parquet", "papers", [paper("a")] * 50)
    assert data.leaves_cores_idle("papers") == (data.cores > 2)
    for index in range(1, data.cores):
        write_file(
            tmp_path / "papers.parquet" / f"{index}.parquet",
            "papers",
            [paper("a")] * 50,
        )
    assert "Exchange" not in get_executed_plan(data.spread("papers"))


def test_lookup_inlines_only_small_tables(spark):
    table = spark.range(10).selectExpr("string(id) AS word")
    assert isinstance(lookup(table, "word", max_rows=10), InlineLookup)
    assert isinstance(lookup(table, "word", max_rows=9), JoinedLookup)
    assert isinstance(
        lookup(table.withColumn("word", F.repeat("word", 5_000)), "word"), JoinedLookup
    )


def test_lookup_uses_join_when_total_key_size_is_large(spark):
    table = spark.range(5_000).selectExpr("lpad(string(id), 900, 'x') AS word")
    assert isinstance(lookup(table, "word"), JoinedLookup)


def test_long_term_does_not_disable_join_prefilter(spark, monkeypatch):
    cleaner = PlainCleaner.english()
    long_word = "z" * 5_000
    term_lookup = lookup(
        create_df(spark, "term string", [(long_word,), ("dark matter",)]), "term"
    )
    df = create_df(
        spark, "text string", [(f"cold dark matter {long_word} halo {long_word}s",)]
    )

    def get_mentions():
        return [
            term
            for (term,) in to_tuples(
                find_term_mentions(df, "text", cleaner, term_lookup)
            )
        ]

    assert sorted(get_mentions()) == ["dark matter", long_word]
    monkeypatch.setattr(JoinedLookup, "keep", lambda self, rows, key: rows)
    assert {term[:4] for term in get_mentions()} == {"dark", "zzzz"}


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_drop_materialized_deletes_only_intermediate_tables(spark, awkward_dir):
    intermediate_df = materialize(spark.range(3))
    papers = Dataset(spark, awkward_dir).papers
    files = [intermediate_df.inputFiles()[0], papers.inputFiles()[0]]
    drop_materialized(intermediate_df, papers)
    assert [Location(spark, file).exists() for file in files] == [False, True]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:///shared"
