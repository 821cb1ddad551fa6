"""Read the input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from paperpulse.sources.files import Location

_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, repartitioning if it is too small to split across all cores."""
    path = f"{str(data_dir).rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = Location(spark, path).size() < parallelism * _SMALLEST_SPLIT_BYTES
    return df.repartition(parallelism) if is_small else df
