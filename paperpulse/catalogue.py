"""The ten named reports and their defaults."""

from collections.abc import Iterable
from dataclasses import dataclass

TOP_TERMS = 20

# Token columns that support trend reports, mapped to their source text columns.
TOKEN_COLUMNS = {"cleaned_title": "title", "cleaned_summary": "summary"}


@dataclass(frozen=True)
class TermReport:
    """A report on either the words or the bigrams of one token column."""

    column: str
    on_bigrams: bool

    @property
    def term_name(self) -> str:
        return "bigram" if self.on_bigrams else "word"


@dataclass(frozen=True)
class TrendReport(TermReport):
    """A report that tracks a list of terms by year."""

    terms: tuple[str, ...]

    def matchable(self, terms: Iterable[str] | None = None) -> list[str]:
        """Filter ``terms``, or the defaults, to this report's term type (word or bigram)."""
        if isinstance(terms, str):
            raise TypeError("Terms are given as a list, not as one string")
        candidates = self.terms if terms is None else terms
        return [term for term in candidates if (" " in term) == self.on_bigrams]


# Monthly reports, mapped to the column that each aggregates.
MONTHLY_REPORTS = {
    "papers_per_month": "id",
    "avg_title_length": "title",
    "avg_summary_length": "summary",
    "avg_authors": "author",
}
TOP_TERM_REPORTS = {
    "top_words_title": TermReport("cleaned_title", on_bigrams=False),
    "top_words_summary": TermReport("cleaned_summary", on_bigrams=False),
    "top_bigrams_title": TermReport("cleaned_title", on_bigrams=True),
    "top_bigrams_summary": TermReport("cleaned_summary", on_bigrams=True),
}
TREND_REPORTS = {
    "word_trends": TrendReport(
        "cleaned_title", on_bigrams=False, terms=("collision", "decay", "search")
    ),
    "bigram_trends": TrendReport(
        "cleaned_summary",
        on_bigrams=True,
        terms=("higgs boson", "machine learning", "dark matter"),
    ),
}
REPORT_NAMES = (*MONTHLY_REPORTS, *TOP_TERM_REPORTS, *TREND_REPORTS)
