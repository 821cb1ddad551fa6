"""Time series of paper counts, text lengths and author counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StringType

from paperpulse.functions.identity import nested_digest, text_digest
from paperpulse.functions.periods import month_start
from paperpulse.functions.text import word_count
from paperpulse.schema import require_column_types

# Maps each per-paper size metric to its source column.
SIZE_METRICS = {"title_words": "title", "summary_words": "summary", "authors": "author"}


def filter_dated_papers(papers: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and submission date, and add ``year`` and ``month``."""
    valid_papers = papers.filter("id IS NOT NULL AND submission_date IS NOT NULL")
    return valid_papers.withColumns(
        {"year": F.year("submission_date"), "month": month_start("submission_date")}
    )


def count_papers(
    df: DataFrame, by: Sequence[str], output_col: str = "papers"
) -> DataFrame:
    """Count the distinct ids in each group."""
    return df.groupBy(*by).agg(F.count_distinct("id").alias(output_col))


def total_paper_count(df: DataFrame) -> Column:
    """Return the number of distinct ids as a scalar subquery."""
    return df.select(F.count_distinct("id")).scalar()


def previous_year_value(column: str, *series_keys: str) -> Column:
    """Return ``column`` for the series' previous calendar ``year``, or null if it is missing."""
    window = Window.partitionBy(*series_keys).orderBy("year")
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )


def fill_missing_months(
    monthly: DataFrame, series_key: str, value_col: str
) -> DataFrame:
    """Zero-fill missing months between the first and last month of each series."""
    next_month = F.lead("month").over(Window.partitionBy(series_key).orderBy("month"))
    month_range = F.sequence("month", "gap_end", F.expr("INTERVAL 1 MONTH"))
    return (
        monthly.withColumn("gap_end", F.coalesce(F.add_months(next_month, -1), "month"))
        .select(
            series_key, value_col, F.posexplode(month_range).alias("offset", "month")
        )
        .withColumn(
            value_col, F.when(F.col("offset") == 0, F.col(value_col)).otherwise(0)
        )
        .select(series_key, "month", value_col)
    )


def size_of(papers: DataFrame, column: str) -> Column:
    """Return the size of an array or the word count of a string; null for null input."""
    require_column_types(papers, [column], (StringType, ArrayType), "text or lists")
    is_array = isinstance(papers.schema[column].dataType, ArrayType)
    return F.array_size(column) if is_array else word_count(F.col(column))


def compute_paper_metrics(
    papers: DataFrame,
    by: Sequence[str],
    metrics: Mapping[str, str],
    count_metrics: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated paper metrics as ``(*by, metric, day, value)`` rows.

    ``metrics`` maps names to columns. A string or array is measured once per distinct id, date and
    content. Metrics in ``count_metrics`` instead emit 1 per distinct value and month.
    Deduplication uses content digests to avoid shuffling text.
    """

    def build_metric_struct(name: str, column: str) -> Column:
        day = F.col("submission_date")
        paper_id = F.col("id")
        if name in count_metrics:
            require_column_types(papers, [column], AtomicType, "single values")
            day = month_start(day)
            paper_id = F.lit(None).cast("string")
            value = F.col(column).isNotNull().cast("int")
        else:
            value = size_of(papers, column)
        is_array = isinstance(papers.schema[column].dataType, ArrayType)
        digest = nested_digest(column) if is_array else text_digest(column)
        return F.struct(
            paper_id.alias("id"),
            F.lit(name).alias("metric"),
            day.alias("day"),
            value.alias("value"),
            digest.alias("digest"),
        )

    metric_structs = F.array(
        *(build_metric_struct(name, column) for name, column in metrics.items())
    )
    return papers.select(*by, F.inline(metric_structs)).distinct().drop("id", "digest")


def aggregate_monthly_by_paper(
    papers: DataFrame,
    by: Sequence[str],
    metrics: Mapping[str, str],
    count_metrics: Sequence[str],
) -> DataFrame:
    """Aggregate deduplicated paper metrics into ``(*by, metric, month, value)`` rows.

    The value is a distinct count for ``count_metrics`` and a mean over papers otherwise.
    Months without rows are omitted, and undated rows are grouped under a null month.
    """
    is_count = F.col("metric").isin(list(count_metrics))
    return (
        compute_paper_metrics(papers, by, metrics, count_metrics)
        .groupBy(*by, "metric", month_start("day").alias("month"))
        .agg(F.when(is_count, F.sum("value")).otherwise(F.avg("value")).alias("value"))
    )


def aggregate_monthly_by_row(papers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows and distinct papers, and average sizes over all rows, per group and ``month``."""
    return papers.groupBy(*by, month_start("submission_date").alias("month")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("papers"),
        *(
            F.avg(size_of(papers, column)).alias(name)
            for name, column in SIZE_METRICS.items()
        ),
    )
