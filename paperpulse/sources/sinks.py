"""Write papers to Parquet folders and to tables in the session catalog."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paperpulse.sources.files import Location

_FOLDER_DATABASE_PREFIX = "paperpulse_"


def overwrite_folder(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Overwrite a Parquet folder and return its new contents.

    ``single_file`` writes one unpartitioned file, for exports small enough for a single write task.
    The rows are still computed in parallel.
    """
    writer = (
        df.repartition(1).write if single_file else df.write.partitionBy(*partition_by)
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def get_folder_database(spark: SparkSession, folder: str) -> str:
    """Get or create the database stored under ``folder``. Its name is stable across runs."""
    location = Location(spark, f"{folder}/tables").absolute()
    name = (
        f"{_FOLDER_DATABASE_PREFIX}{hashlib.sha256(location.encode()).hexdigest()[:12]}"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{location}}", location=location
    )
    return name


def domain_table_name(database: str, domain: str) -> str:
    """Return a domain's qualified table name, sanitized because dashes and dots are not allowed."""
    return f"{database}.papers_{re.sub(r'[^A-Za-z0-9]', '_', domain)}"


def read_table(
    spark: SparkSession, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a catalog table, including one that another application wrote to a folder database."""
    _register_table(spark, table, file_format)
    return spark.table(table)


def save_table(
    df: DataFrame, table: str, *, append: bool = False, file_format: str = "parquet"
) -> None:
    """Overwrite or append to a catalog table. Parquet and ORC both preserve array columns."""
    writer = df.write.format(file_format).mode("append" if append else "overwrite")
    writer.options(**_register_table(df.sparkSession, table, file_format)).saveAsTable(
        table
    )


def bulk_load(
    spark: SparkSession, pattern: str, table: str, *, append: bool = False
) -> int:
    """Load all Parquet files matching ``pattern`` into ``table``, merging their schemas.

    Returns the table's row count after the load.
    """
    save_table(
        spark.read.option("mergeSchema", True).parquet(pattern), table, append=append
    )
    return spark.table(table).count()


def _register_table(
    spark: SparkSession, table: str, file_format: str
) -> dict[str, str]:
    """Register a folder database table from any existing files and return its writer options.

    The options pin the table's path. Registration is needed because, without a metastore, catalog
    entries are lost when the application exits.
    """
    database, _, name = table.rpartition(".")
    if not re.fullmatch(f"{_FOLDER_DATABASE_PREFIX}[0-9a-f]{{12}}", database):
        return {}
    path = f"{spark.catalog.getDatabase(database).locationUri}/{name.lower()}"
    if (
        not spark.catalog.tableExists(table)
        and Location(spark, f"{path}/part-*").matches()
    ):
        spark.catalog.createTable(table, path, file_format)
    return {"path": path}
