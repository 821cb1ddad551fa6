"""Data access layer that jobs use to read a directory of input tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperpulse.operators.enrichment import LemmaCleaner, PlainCleaner, Sentiment
from paperpulse.operators.families import MAX_INLINE_FAMILIES
from paperpulse.operators.lookup import Lookup, lookup
from paperpulse.schema import TABLE_SCHEMAS
from paperpulse.sources.files import Location

# Spark's input splits are at least a few megabytes, and a row group is never split.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024


class Dataset:
    """A directory of tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.cores = spark.sparkContext.defaultParallelism

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stored_schema(self, name: str) -> StructType:
        """Return the merged schema of a table's Parquet files."""
        return (
            self.spark.read.option("mergeSchema", True).parquet(self.path(name)).schema
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning across all cores if needed."""
        df = self.table(name)
        return df.repartition(self.cores) if self.leaves_cores_idle(name) else df

    def leaves_cores_idle(self, name: str) -> bool:
        """Return whether a table is too small, or has too few row groups, to scan on all cores.

        Always false for large tables, so repartitioning never adds an expensive shuffle.
        """
        bytes_per_core = Location(self.spark, self.path(name)).size() / self.cores
        if bytes_per_core < _SMALLEST_SPLIT_BYTES:
            return True
        if bytes_per_core > _MAX_ROW_GROUP_BYTES:
            return False
        partition_sizes = self.table(name).groupBy(F.spark_partition_id()).count()
        return bool(
            partition_sizes.select(
                F.max("count") > 2 * F.sum("count") / self.cores
            ).first()[0]
        )

    @cached_property
    def papers(self) -> DataFrame:
        return self.table("papers")

    @cached_property
    def families(self) -> Lookup:
        return lookup(self.table("families"), "family", max_rows=MAX_INLINE_FAMILIES)

    @cached_property
    def offered_families(self) -> Lookup:
        """Lookup of the families that are allowed in a report request."""
        offered_df = self.table("families").filter("offered")
        return lookup(offered_df, "family", max_rows=MAX_INLINE_FAMILIES)

    @cached_property
    def load_plan(self) -> Lookup:
        """Lookup from domain to ``start_year`` and ``end_year`` (exclusive)."""
        return lookup(
            self.table("load_plan"), "domain", F.struct("start_year", "end_year")
        )

    @cached_property
    def watched_terms(self) -> Lookup:
        return lookup(self.table("watch_terms"), "term")

    @cached_property
    def cleaner(self) -> PlainCleaner:
        return PlainCleaner(self._stop_words("basic"))

    @cached_property
    def lemma_cleaner(self) -> LemmaCleaner:
        lemmas = lookup(self.table("lemmas"), "form", F.col("lemma"))
        return LemmaCleaner(self._stop_words("extended"), lemmas)

    @cached_property
    def sentiment(self) -> Sentiment:
        entry = F.struct("polarity", "intensity", "is_modifier")
        return Sentiment(lookup(self.table("sentiment_lexicon"), "word", entry))

    def _stop_words(self, list_name: str) -> Lookup:
        return lookup(
            self.table("stop_words").filter(F.col("list_name") == list_name), "word"
        )
