"""Edge-case documents with nulls, duplicates and boundary values. All texts are synthetic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparing import create_df
from tests.llm.corpus import DOCUMENT_COLUMNS, make_prose

# Names that collide with output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "key row salt lines dropped n_lines copy copies first rate seed spans severity grade ids block "
    "shard Score lang_pred tier kept n_words licenses fingerprint component carried_text a.b c`d"
).split()

EDGE_CASE_ROWS = [
    (1, make_prose(1), "en", "web", None),
    (1, make_prose(1), "en", "web", None),
    (1, make_prose(2), "en", "web", 7),
    (2, make_prose(1), "de", "books", 7),
    (3, None, "en", "web", 0),
    (4, "", None, None, 0),
    (5, " \n\t\r\n", "fr", "", 5),
    (None, make_prose(3), "en", None, 7),
    (None, None, None, None, None),
    (-(2**63), make_prose(4) + " é İ ß 😀 \x00 ▁   \xa0 a@b.example", "de", "web", 7),
    (
        2**63 - 1,
        "\n".join(make_prose(n, 100) for n in range(10, 610)),
        "en",
        "books",
        7,
    ),
    (6, "7" * 50_000 + "x" * 50_000, "en", "web", 7),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return create_df(spark, DOCUMENT_COLUMNS, EDGE_CASE_ROWS).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column whose value is its name."""
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
