"""Read and write human-readable CSV files that round-trip losslessly.

Arrays are serialised as JSON. A null is written as an empty field, and an empty string as a pair
of quotes.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from paperpulse.sources.workspace import unique_name

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV, overwriting ``path``."""
    encoded_df = df.withColumns(
        {field.name: F.to_json(field.name) for field in _array_fields(df.schema)}
    )
    encoded_df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv`, restoring the column types in ``schema``."""
    array_fields = _array_fields(schema)
    csv_schema = StructType(
        [StructField(f.name, StringType()) if f in array_fields else f for f in schema]
    )
    parsed_arrays = {
        field.name: F.from_json(field.name, field.dataType) for field in array_fields
    }
    return _reader(spark).schema(csv_schema).csv(path).withColumns(parsed_arrays)


def infer_csv_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the column types that Spark infers from the CSV without an explicit schema."""
    return dict(_reader(spark).option("inferSchema", True).csv(path).dtypes)


def _array_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, ArrayType)]


def _reader(spark: SparkSession) -> DataFrameReader:
    # Use a unique sentinel for nullValue. The default, "", would read empty strings as null.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=unique_name("null")
    )
