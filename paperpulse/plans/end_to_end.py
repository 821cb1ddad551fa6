"""End-to-end pipelines from the feed to the corpus or the reports."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperpulse.catalogue import TREND_REPORTS
from paperpulse.dataset import Dataset
from paperpulse.operators.enrichment import enrich
from paperpulse.operators.reports import ReportMetrics
from paperpulse.operators.selection import SliceSet, filter_by_load_plan
from paperpulse.plans.ingest import fetch_missing_slices
from paperpulse.schema import SLICE_KEY
from paperpulse.sources.feed_entries import MONTHLY_FETCH_LIMIT, get_search_results
from paperpulse.sources.stores import Corpus, SliceStore
from paperpulse.sources.versioned import VersionedTable
from paperpulse.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def fetch_land_and_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    monthly_limit: int = MONTHLY_FETCH_LIMIT,
    retries: int = 1,
    retry_delay_seconds: float = 1.0,
) -> DataFrame:
    """Fetch the planned years that are missing, land them, and load every planned domain.

    Stages run sequentially and are retried on failure. Each stage is idempotent, so rerunning the
    job with the same ``output_dir`` completes an interrupted run. Returns the number of existing,
    newly landed and missing years per planned domain, with its corpus row and token counts.
    """
    folder = resolve_output_folder(spark, output_dir, "run")
    run = PlannedRun(Dataset(spark, data_dir), folder, monthly_limit)
    for stage in (run.fetch, run.land, run.load):
        _run_with_retries(stage, retries, retry_delay_seconds)
    return run.summary()


class PlannedRun:
    """The fetch, land and load stages for a load plan.

    The ``papers`` table is read in place, and only its missing slices are written to ``slices``.
    The landed data is the union of the two.
    """

    def __init__(
        self, data: Dataset, folder: str, monthly_limit: int = MONTHLY_FETCH_LIMIT
    ):
        self._data = data
        self._monthly_limit = monthly_limit
        self._kept_slices = SliceSet(data.papers)
        self.fetched = VersionedTable(data.spark, f"{folder}/fetched")
        self.store = SliceStore(data.spark, f"{folder}/slices")
        self.corpus = Corpus(data.spark, f"{folder}/corpus")

    def fetch(self) -> None:
        landed = SliceSet(self._data.papers.unionByName(self.store.read()))
        entries = self._data.table("feed_entries")
        plan = self._data.load_plan
        self.fetched.replace(
            fetch_missing_slices(entries, plan, landed, self._monthly_limit)
        )

    def land(self) -> None:
        self.store.add_missing(self.fetched.read())

    def load(self) -> None:
        new_papers = self._kept_slices.outside(self.store.read())
        planned = filter_by_load_plan(
            self._data.spread("papers").unionByName(new_papers), self._data.load_plan
        )
        self.corpus.replace(enrich(planned, self._data.cleaner, self._data.sentiment))

    def summary(self) -> DataFrame:
        metric_columns = ("loaded_rows", "title_tokens", "summary_tokens")
        loaded = filter_by_load_plan(self.corpus.read(), self._data.load_plan)
        slice_stats = loaded.groupBy(*SLICE_KEY).agg(
            F.count("*").alias("loaded_rows"),
            F.sum(F.size("cleaned_title")).alias("title_tokens"),
            F.sum(F.size("cleaned_summary")).alias("summary_tokens"),
        )
        domain_stats = (
            self._kept_slices.inside(slice_stats)
            .withColumn("was_kept", F.lit(True))
            .unionByName(
                self._kept_slices.outside(slice_stats).withColumn(
                    "was_kept", F.lit(False)
                )
            )
            .groupBy("domain")
            .agg(
                F.count_if("was_kept").cast("int").alias("years_kept"),
                F.count_if(~F.col("was_kept")).cast("int").alias("years_landed"),
                *(F.sum(column).alias(column) for column in metric_columns),
            )
        )
        planned_years = F.greatest(F.col("end_year") - F.col("start_year"), F.lit(0))
        return (
            self._data.table("load_plan")
            .join(domain_stats, "domain", "left")
            .fillna(0)
            .withColumn(
                "years_absent",
                planned_years - F.col("years_kept") - F.col("years_landed"),
            )
            .select(
                "domain", "years_kept", "years_landed", "years_absent", *metric_columns
            )
        )


def _run_with_retries(
    stage: Callable[[], None], retries: int, delay_seconds: float
) -> None:
    for _ in range(retries):
        try:
            return stage()
        except Exception:
            logger.exception(
                "Stage %s failed; retrying in %g s", stage.__name__, delay_seconds
            )
            time.sleep(delay_seconds)
    return stage()


def feed_to_reports(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land the feed, load it into the corpus with lemmatised tokens, and build per-domain reports.

    This exercises every pipeline layer. It overwrites ``slices`` and ``corpus`` and returns five
    reports in one DataFrame: team sizes, plus top terms and default trends for titles.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "feed_reports")
    store = SliceStore(spark, f"{folder}/slices")
    corpus = Corpus(spark, f"{folder}/corpus")
    store.overwrite(
        filter_by_load_plan(
            get_search_results(data.table("feed_entries")), data.load_plan
        )
    )
    corpus.overwrite(enrich(store.read(), data.lemma_cleaner, data.sentiment))

    metrics = ReportMetrics(corpus.read(), "domain")
    return metrics.as_one_table(
        [
            metrics.monthly(["avg_authors"]),
            metrics.top_terms(["top_words_title", "top_bigrams_title"]),
            *(metrics.trends(name, column="cleaned_title") for name in TREND_REPORTS),
        ]
    )
