"""Naive Python reference implementations of logic that cannot be expressed in SQL."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, date, datetime
from xml.etree import ElementTree

from tests.tables import read_table


def make_tokenizer(data_dir: str) -> Callable[[str | None], list[str]]:
    stop_words = {
        row["word"]
        for row in read_table(data_dir, "stop_words")
        if row["list_name"] == "basic"
    }

    def tokenize(text: str | None) -> list[str]:
        tokens = re.sub(r"[^a-z \t-\r]", "", (text or "").lower()).split()
        return [token for token in tokens if len(token) > 1 and token not in stop_words]

    return tokenize


def bigrams(tokens: list[str]) -> list[str]:
    return [f"{first} {second}" for first, second in zip(tokens, tokens[1:])]


def group_into_sets(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(set)
    for key, member in pairs:
        groups[key].add(member)
    return groups


def read_dated_papers(data_dir: str) -> list[dict]:
    return [
        {**row, "year": row["submission_date"].year}
        for row in read_table(data_dir, "papers")
        if row["id"] is not None and row["submission_date"] is not None
    ]


def iter_family_rows(data_dir: str, rows: list[dict]) -> Iterator[tuple[str, dict]]:
    for family in (row["family"] for row in read_table(data_dir, "families")):
        prefix = re.sub("[-.]", "_", family)
        yield from (
            (family, row)
            for row in rows
            if re.sub("[-.]", "_", row["domain"]).startswith(prefix)
        )


def read_authors_by_paper(data_dir: str) -> dict[str, set[str]]:
    return group_into_sets(
        (row["id"], name)
        for row in read_table(data_dir, "papers")
        for name in row["author"] or []
        if row["id"] is not None and name is not None
    )


def connected_components(groups: Iterable[Iterable]) -> dict:
    """Merge overlapping groups and map each node to the smallest node in its component."""
    component_by_node: dict = {}
    for group in groups:
        components = sorted(
            (component_by_node.setdefault(node, {node}) for node in group), key=len
        )
        for component in components[:-1]:
            if component is not components[-1]:
                components[-1].update(component)
                component_by_node.update(dict.fromkeys(component, components[-1]))
    min_nodes = {
        id(component): min(component)
        for component in {id(c): c for c in component_by_node.values()}.values()
    }
    return {
        node: min_nodes[id(component)] for node, component in component_by_node.items()
    }


def feed_root(page: dict) -> ElementTree.Element | None:
    """Return the XML root if the page is a well-formed feed with HTTP status 200, else None."""
    try:
        root = ElementTree.fromstring(page["body"] or "")
    except ElementTree.ParseError:
        return None
    return (
        root
        if page["http_status"] == 200 and root.tag.split("}")[-1] == "feed"
        else None
    )


def parse_page_rows(page: dict) -> list[tuple]:
    """Parse a feed page into landing-table rows, skipping entries without an ID."""
    root = feed_root(page)
    year_match = re.match(r"\d{4}", page["query_month"])
    rows = []
    for entry in [] if root is None else root.findall("{*}entry"):
        title = _trim(entry.findtext("{*}title"))
        primary_category = entry.find("{*}primary_category")
        rows.append(
            (
                page["domain"],
                year_match and int(year_match.group()),
                _trim(entry.findtext("{*}id")),
                title and re.sub(r"[ \t\r\n]+", " ", title),
                _trim(entry.findtext("{*}summary")),
                _parse_utc_date(_trim(entry.findtext("{*}published"))),
                [
                    _trim(author.findtext("{*}name"))
                    for author in entry.findall("{*}author")
                ],
                (
                    None
                    if primary_category is None
                    else _trim(primary_category.get("term"))
                ),
                [
                    _trim(category.get("term"))
                    for category in entry.findall("{*}category")
                ],
            )
        )
    return [row for row in rows if row[2] is not None]


def _trim(text: str | None) -> str | None:
    return (text or "").strip(" \t\r\n") or None


def _parse_utc_date(text: str | None) -> date | None:
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp.astimezone(UTC).date() if timestamp.tzinfo else None


_PLAIN_REPORTS = (
    "papers_per_month avg_title_length avg_summary_length avg_authors "
    "top_words_title top_words_summary top_bigrams_title top_bigrams_summary"
).split()
_TREND_DEFAULTS = {
    "word_trends": ("words", "cleaned_title", ["collision", "decay", "search"]),
    "bigram_trends": (
        "bigrams",
        "cleaned_summary",
        ["higgs boson", "machine learning", "dark matter"],
    ),
}


def validate_request(body: str | None, allowed_families: list[str]) -> tuple:
    """Validate a JSON request body and return ``(outcome, family, report, text_column, terms)``."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def make_rejection(reason: str) -> tuple:
        return reason, None, None, None, None

    try:
        payload = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return make_rejection("malformed")
    family = payload.get("domain")
    report = payload.get("plot_type")
    if family not in allowed_families:
        return make_rejection("invalid_domain")
    if report in _PLAIN_REPORTS:
        return "ok", family, report, None, None
    if report not in list(_TREND_DEFAULTS):
        return make_rejection("invalid_plot_type")
    terms_key, column, terms = _TREND_DEFAULTS[report]
    column, terms = payload.get("column", column), payload.get(terms_key, terms)
    if column not in ["cleaned_title", "cleaned_summary"]:
        return make_rejection("invalid_column")
    if not isinstance(terms, list) or not all(isinstance(term, str) for term in terms):
        return make_rejection("invalid_terms")
    return "ok", family, report, column, terms
