"""Small test corpora and assertion helpers. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paperpulse.llm.queries import checking_statement
from tests.comparing import assert_same_rows, create_df, to_tuples

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
_FUNCTION_WORDS = "the of and to in that".split()
_SYLLABLES = "ba ce di fo gu ha ji ko lu me na po ri sa tu".split()


def make_prose(seed: object, num_words: int = 80) -> str:
    """Generate one line of sentence-like text that shares no passage with other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if n % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for n in range(num_words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, using each text's index as ``doc_id``."""
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df) for node in ("Python", "Pandas", "InArrow")
    )


def assert_matches_sql(spark: SparkSession, query, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(checking_statement(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))
