"""Manage storage for intermediate results and default job output folders.

Everything is stored under the shared folder set by ``spark.checkpoint.dir``, so it survives
executor loss.
"""

import tempfile
import uuid
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from paperpulse.operators.sizing import get_shuffle_partitions
from paperpulse.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _temporary_folder(spark, Path(tempfile.gettempdir()).as_uri())


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if provided, otherwise a unique path under the shared folder."""
    return (
        folder.rstrip("/")
        if folder
        else f"{get_shared_folder(spark)}/{unique_name(prefix)}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a temporary Parquet table and read it back.

    This truncates the lineage, lets multiple consumers reuse the result and gives the planner
    accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = f"{_temporary_folder(spark, get_shared_folder(spark))}/{unique_name('step')}"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = Location(spark, path)
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the tables ``materialize`` created for ``dfs``, which must not be read afterwards.

    Other DataFrames are ignored, so only folders created by this run are ever deleted.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_bucketed(df: DataFrame, key: str, min_buckets: int = 1) -> DataFrame:
    """Materialize ``df`` in buckets to avoid a shuffle when joining or grouping by ``key``."""
    spark = df.sparkSession
    name = unique_name("step")
    path = f"{_temporary_folder(spark, get_shared_folder(spark))}/{name}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(max(get_shuffle_partitions(spark), min_buckets), max_buckets)
    writer = df.write.bucketBy(num_buckets, key)
    writer.saveAsTable(name, format="parquet", path=Location(spark, path).absolute())
    # Bucketed writes require a catalog table. The DataFrame stays valid after the table is dropped.
    materialized_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return materialized_df


@cache
def _temporary_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/{unique_name('paperpulse')}"
    Location(spark, folder).make_temporary_folder()
    return folder
