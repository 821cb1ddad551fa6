"""Partitioned Parquet stores for raw paper slices and the enriched corpus."""

from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperpulse.operators.selection import SliceSet
from paperpulse.schema import (
    ENRICHED_PAPER_SCHEMA,
    LANDED_PAPER_SCHEMA,
    SLICE_KEY,
    create_empty_df,
)
from paperpulse.sources.files import Location


class PartitionedStore:
    """A Parquet folder with a fixed schema, whose partitions can be overwritten independently."""

    schema: ClassVar[StructType]
    partition_by: ClassVar[list[str]]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been written yet.

        Filters on partition columns benefit from partition pruning.
        """
        if not Location(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        # Partition paths encode "" and null identically. The first partition column is never null,
        # so restore the empty string.
        first_col = self.partition_by[0]
        return df.withColumn(first_col, F.coalesce(first_col, F.lit(""))).select(
            *self.schema.names
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Spark writes to a staging folder and renames each completed partition into place, so an
        interrupted job leaves no partially written partition.
        """
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire store, dropping any partitions not present in ``df``."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        writer.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files, leaving existing files unchanged."""
        self._writer(df).mode("append").parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._arrange(df.select(*self.schema.names)).write.partitionBy(
            *self.partition_by
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df


class SliceStore(PartitionedStore):
    """Raw papers, partitioned into one slice per domain and year."""

    schema = LANDED_PAPER_SCHEMA
    partition_by = SLICE_KEY

    def add_missing(self, df: DataFrame) -> None:
        """Write only the slices of ``df`` that are not already in the store."""
        if Location(self.spark, self.path).exists():
            df = SliceSet(self.read()).outside(df)
        self.replace(df)

    def _arrange(self, df: DataFrame) -> DataFrame:
        # Rebalance so that small slices produce one file each and large ones split across tasks.
        return df.hint("rebalance", *SLICE_KEY)


class Corpus(PartitionedStore):
    """Enriched papers, partitioned by domain."""

    schema = ENRICHED_PAPER_SCHEMA
    partition_by = ["domain"]
