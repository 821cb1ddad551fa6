"""Validate JSON report requests and apply default values.

Request values are only compared with known values and are never used as SQL or column names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.catalogue import REPORT_NAMES, TOKEN_COLUMNS, TREND_REPORTS
from paperpulse.functions.arrays import let, evaluate_once
from paperpulse.operators.lookup import Lookup

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "'"


def validate_requests(requests_df: DataFrame, offered_families: Lookup) -> DataFrame:
    """Return one row per request, with ``outcome`` set to ``ok`` or the first validation error.

    Valid requests also have ``family`` and ``report``; trend requests add ``text_column`` and
    ``terms``. Missing JSON members use their defaults, while explicit nulls are invalid.
    """
    report = F.col("report")
    text_column = F.col("text_column")
    terms = F.col("terms")
    parsed_df = (
        requests_df.select("request_id", "body")
        .distinct()
        .select(
            "request_id",
            evaluate_once(_parse_json_members(F.col("body"))).alias("members"),
        )
        .withColumns(
            {
                "family": _as_string(_get_member("domain")),
                "report": _as_string(_get_member("plot_type")),
            }
        )
        .withColumns(_parse_trend_parameters(report))
    )
    outcome = (
        F.when(F.col("members").isNull(), "malformed")
        .when(F.col("is_offered").isNull(), "invalid_domain")
        .when(report.isNull() | ~report.isin(*REPORT_NAMES), "invalid_plot_type")
        .when(~report.isin(*TREND_REPORTS), "ok")
        .when(
            text_column.isNull() | ~text_column.isin(*TOKEN_COLUMNS), "invalid_column"
        )
        .when(terms.isNull(), "invalid_terms")
        .otherwise("ok")
    )
    flagged_df = offered_families.attach(parsed_df, "family", "is_offered")
    return flagged_df.withColumn("outcome", evaluate_once(outcome)).select(
        "request_id",
        "outcome",
        *(
            F.when(F.col("outcome") == "ok", F.col(name)).alias(name)
            for name in ("family", "report", "text_column", "terms")
        ),
    )


def _parse_trend_parameters(report: Column) -> dict[str, Column]:
    """Return a trend request's text column and terms, each null if it has the wrong type."""
    column_exprs, term_exprs = [], []
    for name, defaults in TREND_REPORTS.items():
        column = _get_member("column")
        terms = _get_member(f"{defaults.term_name}s")
        column = F.when(column.isNull(), defaults.column).otherwise(_as_string(column))
        terms = F.when(terms.isNull(), F.lit(list(defaults.terms))).otherwise(
            _as_string_array(terms)
        )
        column_exprs.append(F.when(report == name, column))
        term_exprs.append(F.when(report == name, terms))
    return {"text_column": F.coalesce(*column_exprs), "terms": F.coalesce(*term_exprs)}


def _parse_json_members(body: Column) -> Column:
    """Parse a JSON object into ``(key, value)`` pairs, returning null for any other input.

    Spark stops parsing after the first value and would accept trailing content. To detect this, the
    body is wrapped in an array with a sentinel that must parse as the second element. The sentinel
    is the body's own hash, so the body cannot forge it.

    Values stay as text so that only the ones in use need parsing. Each JSON string is prefixed with
    a marker to distinguish it from non-string values with the same text.
    """
    sentinel = F.md5(body)
    marked = F.regexp_replace(body, _JSON_STRING, f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"'), sentinel, F.lit('":0}]'))
    return let(
        F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS),
        lambda items: F.when(
            F.map_contains_key(F.get(items, 1), sentinel),
            F.map_entries(F.get(items, 0)),
        ),
    )


def _get_member(name: str) -> Column:
    """Return the last JSON member with the given name, or null if there is none."""
    matches = F.filter("members", lambda member: member["key"] == _STRING_MARKER + name)
    return F.try_element_at(matches, F.lit(-1))


def _as_string(member: Column) -> Column:
    return _strip_string_marker(member["value"])


def _as_string_array(member: Column) -> Column:
    items = F.try_variant_get(F.try_parse_json(member["value"]), "$", "array<string>")
    strings = F.transform(items, _strip_string_marker)
    return F.when(F.forall(strings, lambda item: item.isNotNull()), strings)


def _strip_string_marker(value: Column) -> Column:
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))
