"""Schema definitions and validation helpers for papers and related tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


PAPER_SCHEMA = StructType(
    _fields(
        id=StringType(),
        title=StringType(),
        summary=StringType(),
        submission_date=DateType(),
        author=ArrayType(StringType()),
        primary_category=StringType(),
        categories=ArrayType(StringType()),
    )
)
PAPER_COLUMNS = PAPER_SCHEMA.fieldNames()

SLICE_KEY = ["domain", "slice_year"]
LANDED_PAPER_SCHEMA = StructType(
    _fields(domain=StringType(), slice_year=IntegerType()) + PAPER_SCHEMA.fields
)

TEXT_COLUMNS = ("title", "summary")
DERIVED_SCHEMA = StructType(
    _fields(
        cleaned_title=ArrayType(StringType()),
        cleaned_summary=ArrayType(StringType()),
        sentiment_title=FloatType(),
        sentiment_summary=FloatType(),
    )
)
DERIVED_COLUMNS = DERIVED_SCHEMA.fieldNames()
ENRICHED_PAPER_SCHEMA = StructType(LANDED_PAPER_SCHEMA.fields + DERIVED_SCHEMA.fields)

TERM_YEAR_SCHEMA = StructType(
    _fields(
        family=StringType(),
        field=StringType(),
        term=StringType(),
        year=IntegerType(),
        papers=LongType(),
        occurrences=LongType(),
    )
)

TABLE_SCHEMAS: dict[str, StructType | str] = {
    "papers": LANDED_PAPER_SCHEMA,
    "feed_entries": """
        delivery_id bigint, entry_id string, published timestamp, updated timestamp,
        title string, summary string, authors array<struct<name: string>>,
        primary_category string, categories array<string>, fetched_at timestamp
    """,
    "feed_pages": """
        page_id bigint, fetch_id bigint, domain string, query_month string, start_index int,
        fetched_at timestamp, http_status int, body string
    """,
    "report_requests": "request_id bigint, received_at timestamp, body string",
    "families": "family string, offered boolean",
    "load_plan": "domain string, start_year int, end_year int",
    "watch_terms": "term string, watchlist string",
    "stop_words": "word string, list_name string",
    "lemmas": "form string, lemma string",
    "sentiment_lexicon": "word string, polarity double, intensity double, is_modifier boolean",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def find_schema_differences(actual: StructType, expected: StructType) -> list[str]:
    """Describe each expected column that is missing or has the wrong type, ignoring extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` if any expected column is missing or has the wrong type."""
    if differences := find_schema_differences(actual, expected):
        raise ValueError("Unexpected schema: " + "; ".join(differences))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any column is missing, without triggering a Spark job."""
    available_cols = df.columns
    if missing_cols := [column for column in columns if column not in available_cols]:
        raise ValueError(
            f"Unknown column {', '.join(missing_cols)}; there are {', '.join(available_cols)}"
        )


def require_column_types(
    df: DataFrame,
    columns: Iterable[str],
    types: type | tuple[type, ...],
    type_label: str,
) -> None:
    """Raise ``ValueError`` unless each column has one of the given ``types``.

    ``type_label`` describes the expected types in the error message.
    """
    for column in columns:
        require_columns(df, [column])
        if not isinstance(df.schema[column].dataType, types):
            raise ValueError(f"Column {column} does not hold {type_label}")
