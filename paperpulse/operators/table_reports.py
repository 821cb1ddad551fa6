"""Reports on papers that were loaded with their words: a domain's table, or rows of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType

from paperpulse.catalogue import TOP_TERMS
from paperpulse.functions.identity import nested_digest
from paperpulse.functions.periods import month_label, year_label
from paperpulse.functions.text import is_bigram, words_and_bigrams
from paperpulse.operators.enrichment import StoredTokens
from paperpulse.operators.lookup import listed
from paperpulse.operators.ranking import top_per_group
from paperpulse.operators.series import size_of
from paperpulse.operators.terms import explode_terms, find_term_mentions, count_terms
from paperpulse.schema import require_column_types

COUNTING_MODES = ("rows", "papers")


class TableReports:
    """Each report returns ``(counting, report, field, period, term, value)``, null where unused.

    Counting ``rows`` takes every stored row and occurrence, and counting ``papers`` takes each id
    once. Both come from the same pass. No text is cleaned again, and an unknown or unsuitable
    column raises ``ValueError`` before any job starts.
    """

    def __init__(self, table: DataFrame, countings: Sequence[str] = COUNTING_MODES):
        if not countings or set(countings) - set(COUNTING_MODES):
            raise ValueError(f"The countings are {' and '.join(COUNTING_MODES)}")
        self._table = table
        self._countings = list(dict.fromkeys(countings))

    def distinct(self, columns: Sequence[str]) -> DataFrame:
        """How many different values each column of single values has per month."""
        require_column_types(self._table, columns, AtomicType, "single values")
        values = self._by_field({name: F.col(name).cast("string") for name in columns})
        counts = values.groupBy(
            "field", month_label("submission_date").alias("period")
        ).agg(
            *(
                F.count_distinct("content").alias(counting)
                for counting in COUNTING_MODES
            )
        )
        return self._result(counts, F.lit("distinct"))

    def mean_length(self, columns: Sequence[str]) -> DataFrame:
        """The mean number of words in each text column, or of items in each list, per month."""

        def measured(name: str) -> Column:
            length = size_of(self._table, name)
            return F.struct(
                length.alias("length"), nested_digest(F.struct(name)).alias("digest")
            )

        length = F.col("content.length")
        copies = F.col("count")
        means = (
            self._by_field({name: measured(name) for name in columns})
            .groupBy("field", "id", "submission_date", "content")
            .count()
            .groupBy("field", month_label("submission_date").alias("period"))
            .agg(
                (
                    F.sum(length * copies) / F.sum(F.when(length.isNotNull(), copies))
                ).alias("rows"),
                F.avg(length).alias("papers"),
            )
        )
        return self._result(means, F.lit("mean_length"))

    def top_terms(self, columns: Sequence[str], top_n: int = TOP_TERMS) -> DataFrame:
        """The reports ``top_words`` and ``top_bigrams`` of each text column."""
        words = self._stored_words(columns)
        stored = StoredTokens()
        anonymous = explode_terms(
            words.filter("id IS NULL"), "content", stored, words_and_bigrams
        )
        counts = (
            count_terms(words, "content", stored, ["field"], words_and_bigrams)
            .unionByName(
                anonymous.selectExpr(
                    "field", "term", "0L AS papers", "1L AS occurrences"
                )
            )
            .groupBy("field", "term")
            .agg(F.sum("occurrences").alias("rows"), F.sum("papers").alias("papers"))
        )
        report = F.when(is_bigram(F.col("term")), "top_bigrams").otherwise("top_words")
        found = self._result(counts, report).filter("value > 0")
        lists = ["counting", "report", "field"]
        return top_per_group(found, lists, [F.desc("value")], "term", top_n).drop(
            "rank"
        )

    def trends(self, columns: Sequence[str], terms: Sequence[str]) -> DataFrame:
        """Each listed word or bigram per year, in each text column."""
        found = find_term_mentions(
            self._stored_words(columns), "content", StoredTokens(), listed(terms)
        )
        counts = found.groupBy(
            "field", year_label("submission_date").alias("period"), "term"
        ).agg(F.count("*").alias("rows"), F.count_distinct("id").alias("papers"))
        return self._result(counts, F.lit("trends"))

    def _stored_words(self, columns: Sequence[str]) -> DataFrame:
        require_column_types(
            self._table, [f"cleaned_{name}" for name in columns], ArrayType, "words"
        )
        return self._by_field({name: F.col(f"cleaned_{name}") for name in columns})

    def _by_field(self, contents: dict[str, Column]) -> DataFrame:
        if not contents:
            raise ValueError("A report needs a column")
        fields = (
            F.struct(F.lit(name).alias("field"), content.alias("content"))
            for name, content in contents.items()
        )
        return self._table.select("id", "submission_date", F.inline(F.array(*fields)))

    def _result(self, figures: DataFrame, report: Column) -> DataFrame:
        labels = ["field", "period", "term"]
        unused = dict.fromkeys(
            set(labels) - set(figures.columns), F.lit(None).cast("string")
        )
        stacked = figures.withColumns(unused).unpivot(
            labels, self._countings, "counting", "value"
        )
        value = F.col("value").cast("double")
        return stacked.select("counting", report.alias("report"), *labels, value)
