"""Precomputed term counts and indexes, so trend requests can be served by a lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.dataset import Dataset
from paperpulse.functions.text import words_and_bigrams
from paperpulse.operators.enrichment import Cleaner
from paperpulse.operators.families import with_family
from paperpulse.operators.lookup import listed
from paperpulse.operators.postings import (
    ROWS_PER_RANGE,
    compute_id_boundaries,
    id_range,
    build_posting_blocks,
    build_ranged_posting_blocks,
)
from paperpulse.operators.revisions import (
    get_revisions_to_upsert,
    get_latest_revisions,
    with_version,
)
from paperpulse.operators.series import filter_dated_papers
from paperpulse.operators.terms import (
    unpivot_text_fields,
    get_distinct_paper_terms,
    count_terms,
)
from paperpulse.schema import TERM_YEAR_SCHEMA
from paperpulse.sources.feed_entries import entries_to_papers
from paperpulse.sources.files import partition_folder_name
from paperpulse.sources.sinks import overwrite_folder
from paperpulse.sources.stores import PartitionedStore
from paperpulse.sources.versioned import VersionedTable
from paperpulse.sources.workspace import materialize, resolve_output_folder

INDEX_BLOCK_SIZE = 1_000


class TermYearStore(PartitionedStore):
    """Yearly counts of all terms, partitioned by family."""

    schema = TERM_YEAR_SCHEMA
    partition_by = ["family"]

    def replace_family(self, family: str, df: DataFrame) -> None:
        """Overwrite one family's partition, even if ``df`` is empty."""
        partition_path = (
            f"{self.path}/{partition_folder_name(self.spark, 'family', family)}"
        )
        overwrite_folder(
            self._arrange(df.select(*self.schema.names)).drop("family"), partition_path
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Sorted files let a term lookup skip nearly every data page.
        return df.sortWithinPartitions("family", "field", "term")


def build_term_year_table(
    spark: SparkSession,
    data_dir: str,
    *,
    family: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write yearly paper and occurrence counts for every word and bigram to ``term_years``.

    Covers the titles and abstracts of all offered families. If ``family`` is given, only that
    partition is rebuilt.
    """
    dataset = Dataset(spark, data_dir)
    families = dataset.offered_families if family is None else listed([family])
    papers = with_family(filter_dated_papers(dataset.papers), families)
    texts = unpivot_text_fields(
        papers.select("id", "family", "year", "title", "summary")
    )
    group_cols = ["family", "field", "year"]
    counts = count_terms(texts, "text", dataset.cleaner, group_cols, words_and_bigrams)
    store = TermYearStore(
        spark, f"{resolve_output_folder(spark, output_dir, 'term_years')}/term_years"
    )
    if family is None:
        store.overwrite(counts)
    else:
        store.replace_family(family, counts)
    return store.read()


def build_word_index(
    spark: SparkSession,
    data_dir: str,
    *,
    block_size: int = INDEX_BLOCK_SIZE,
    rows_per_range: int = ROWS_PER_RANGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write ``word_index``, an inverted index from word and year to sorted blocks of paper ids.

    The index covers titles and abstracts, and supports drilling down from a trend to its papers.
    """
    dataset = Dataset(spark, data_dir)
    texts = filter_dated_papers(dataset.papers).withColumn(
        "text", F.concat_ws(" ", "title", "summary")
    )
    if boundaries := compute_id_boundaries(dataset.papers, rows_per_range):
        texts = texts.withColumn("id_range", id_range(boundaries))
        postings = get_distinct_paper_terms(
            texts, "text", dataset.cleaner, by=["year", "id_range"]
        )
        blocks = build_ranged_posting_blocks(postings, ["term", "year"], block_size)
    else:
        postings = get_distinct_paper_terms(texts, "text", dataset.cleaner, by=["year"])
        blocks = build_posting_blocks(postings, ["term", "year"], block_size)
    index = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'word_index')}/word_index"
    )
    index.replace(
        blocks.selectExpr("term AS word", "year", "block", "size(ids) AS papers", "ids")
    )
    return index.read()


def update_term_year_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored yearly title word counts from the feed.

    A new table is initialised from the landed papers. Returns only the counts changed by this
    run, so reapplying a batch returns no rows.
    """
    dataset = Dataset(spark, data_dir)
    store = TitleWordCounts(
        spark, resolve_output_folder(spark, output_dir, "word_counts"), dataset.cleaner
    )
    if store.version() < 0:
        store.build(dataset.papers)
    old_counts = store.read().withColumnRenamed("count", "old_count")
    store.apply(dataset.table("feed_entries"))
    new_counts = store.read().withColumnRenamed("count", "new_count")
    return (
        old_counts.join(new_counts, ["word", "year"], "full")
        .fillna(0)
        .filter("old_count != new_count")
    )


class TitleWordCounts:
    """Paper counts per title word and year, counting each paper once across its versions.

    ``counts`` is stored alongside its source rows, ``titles``, so that a superseded version's
    words can be subtracted. ``titles`` is committed last and determines the version of both
    tables: if a run fails between the two writes, the batch can safely be reapplied.
    """

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        self._cleaner = cleaner
        self.titles = VersionedTable(spark, f"{folder}/titles", key=["paper_key"])
        self.counts = VersionedTable(spark, f"{folder}/counts")

    def version(self) -> int:
        return self.titles.version()

    def read(self) -> DataFrame:
        return self.counts.read(self.version())

    def build(self, papers: DataFrame) -> None:
        titles = self._titles_of(with_version(papers.filter("id IS NOT NULL")))
        self.counts.replace(self._count(titles))
        self.titles.replace(titles, self.counts.version())

    def apply(self, entries: DataFrame) -> None:
        """Merge a batch of feed entries, cleaning only the titles that it adds or replaces."""
        stored_titles = self.titles.read()
        revisions = self._titles_of(
            get_latest_revisions(entries_to_papers(entries, "delivery_id"))
        )
        upserts = materialize(
            get_revisions_to_upsert(stored_titles, revisions).drop("action")
        )
        superseded_titles = stored_titles.join(upserts, "paper_key", "left_semi")
        self.counts.replace(
            self.read()
            .unionByName(self._count(upserts))
            .unionByName(
                self._count(superseded_titles).withColumn("count", -F.col("count"))
            )
            .groupBy("word", "year")
            .agg(F.sum("count").alias("count"))
            .filter("count > 0")
        )
        self.titles.upsert(upserts, self.counts.version())

    @staticmethod
    def _titles_of(papers: DataFrame) -> DataFrame:
        return papers.selectExpr(
            "paper_key", "version", "year(submission_date) AS year", "title"
        )

    def _count(self, titles: DataFrame) -> DataFrame:
        dated_titles = titles.filter("year IS NOT NULL").withColumnRenamed(
            "paper_key", "id"
        )
        paper_terms = get_distinct_paper_terms(
            dated_titles, "title", self._cleaner, by=["year"]
        )
        return paper_terms.groupBy(F.col("term").alias("word"), "year").count()
