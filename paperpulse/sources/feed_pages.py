"""Parse stored XML feed responses into paper rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import let, evaluate_once
from paperpulse.functions.periods import utc_date

ENTRY_SCHEMA = """struct<
    id: string, published: string, title: string, summary: string,
    author: array<struct<name: string>>,
    primary_category: struct<_term: string>,
    category: array<struct<_term: string>>
>"""
_PAGE_SCHEMA = f"""
    feed array<struct<totalResults: array<string>, entry: array<{ENTRY_SCHEMA}>>>,
    _unparsed string
"""
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

# Spark's parser ignores the root element's name and any trailing content. These patterns validate
# both ends of the document, and a wrapper element forces the parser to read everything in between.
_XML_SPACE = " \t\r\n"
_XML_MISC = rf"(?:[{_XML_SPACE}]++|<\?.*?\?>|<!--.*?-->)*+"
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_INTERNAL_SUBSET = rf"\[(?:<\?.*?\?>|<!--.*?-->|{_QUOTED}|[^\]])*+\]"
_DOCTYPE = rf"<!DOCTYPE(?:{_QUOTED}|{_INTERNAL_SUBSET}|[^>])*+>"
_PROLOG = rf"(?s)\A(\uFEFF?{_XML_MISC}(?:{_DOCTYPE}{_XML_MISC})?+)"
_FEED = r"(?:[^\s<>/:]++:)?feed"
_FEED_START = rf"{_PROLOG}<{_FEED}[\s/>]"
_FEED_END = rf"(?s)<(?:/{_FEED}\s*|{_FEED}(?:\s[^<>]*)?/)>{_XML_MISC}\z"
_WRAPPER_TAG = "paperpulse-envelope"

# Spark's parser also skips the DOCTYPE, so entities declared there are expanded before parsing.
_VERBATIM = r"<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)|<!\[CDATA\[.*?(?:\]\]>|\z)"
_ENTITY = rf"(?s)<!ENTITY\s++([^\s%]++)\s++({_QUOTED})|{_VERBATIM}|{_QUOTED}"
_REFERENCE_OR_TEXT = rf"(?s)&[^\s&<;]++;|{_VERBATIM}|.[^&<]*+"
MAX_ENTITY_DEPTH = 8
MAX_ENTITY_BYTES = 1024 * 1024

_ISO_TIMESTAMP = (
    r"\A(\d{4})(-?)(\d\d)\2(\d\d)"
    r"T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,]\d+)?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page, replacing ``body`` with ``problem``, ``announced`` and ``entries``.

    A page is valid (``problem`` is null) if it has HTTP status 200 and is well-formed XML with a
    ``feed`` root element; namespace prefixes are ignored. No data is extracted from invalid pages.
    ``announced`` is the total entry count that the page reports for its whole fetch.

    Internal entities are expanded. A page is malformed if its entities nest deeper than
    ``MAX_ENTITY_DEPTH``, add more than ``MAX_ENTITY_BYTES`` or reference an external source.
    External entities are never resolved.
    """
    body, document = F.col("body"), F.col("_document")
    expanded = F.when(body.contains("<!ENTITY"), _expand_entities(body)).otherwise(body)
    wrapped = F.concat(
        F.regexp_replace(expanded, _PROLOG, f"$1<{_WRAPPER_TAG}>"),
        F.lit(f"</{_WRAPPER_TAG}>"),
    )
    ends_with_feed_tag = body.endswith("</feed>\n") | body.endswith("</feed>")
    precheck_error = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(body.isNull() | (body == ""), "no_body")
        .when(~body.rlike(_FEED_START), "not_a_feed")
        .when(~(ends_with_feed_tag | body.rlike(_FEED_END)), "malformed_xml")
    )
    parsed = F.when(
        F.col("problem").isNull(), F.from_xml(wrapped, _PAGE_SCHEMA, _XML_OPTIONS)
    )
    is_valid = document["_unparsed"].isNull() & F.array_size(
        document["feed"]
    ).eqNullSafe(1)
    feed = F.when(is_valid, F.get(document["feed"], 0))
    return (
        pages_df.withColumn("problem", precheck_error)
        .withColumn("_document", evaluate_once(parsed))
        .select(
            *(column for column in pages_df.columns if column != "body"),
            F.coalesce("problem", F.when(~is_valid, "malformed_xml")).alias("problem"),
            F.array_max(F.transform(feed["totalResults"], _parse_unsigned_int)).alias(
                "announced"
            ),
            feed["entry"].alias("entries"),
        )
    )


def entry_id(entry: Column) -> Column:
    """Return a parsed entry's ID, or null if it is missing or blank."""
    return _trim_to_null(entry["id"])


def extract_page_papers(parsed_pages_df: DataFrame, *page_columns: str) -> DataFrame:
    """Return one paper row per entry with an ID, using the domain and year of the page's query."""
    entry = F.col("entry")
    year = F.regexp_extract("query_month", r"\A\s*(\d{4})(?!\d)", 1).try_cast("int")
    return (
        parsed_pages_df.withColumn("entry", F.explode("entries"))
        .filter(entry_id(entry).isNotNull())
        .select(
            "domain",
            year.alias("slice_year"),
            entry_id(entry).alias("id"),
            F.regexp_replace(
                _trim_to_null(entry["title"]), f"[{_XML_SPACE}]+", " "
            ).alias("title"),
            _trim_to_null(entry["summary"]).alias("summary"),
            utc_date(_parse_timestamp(_trim_to_null(entry["published"]))).alias(
                "submission_date"
            ),
            _texts(entry["author"]["name"]).alias("author"),
            _trim_to_null(entry["primary_category"]["_term"]).alias("primary_category"),
            _texts(entry["category"]["_term"]).alias("categories"),
            *page_columns,
        )
    )


def _expand_entities(body: Column) -> Column:
    """Expand entity references after the prolog, using each entity's first declaration."""
    prolog = F.regexp_extract(body, _PROLOG, 1)
    names, values = (
        F.regexp_extract_all(prolog, F.lit(_ENTITY), group) for group in (1, 2)
    )
    references = F.transform(names, lambda name: F.format_string("&%s;", name))
    declarations = F.struct(
        references.alias("old"), F.transform(values, _unquote_entity_value).alias("new")
    )

    def expand_once(text: Column, entities: Column) -> Column:
        def resolve_reference(token: Column) -> Column:
            index = F.array_position(entities["old"], token).cast("int") - 1
            return F.coalesce(
                F.when(token.startswith("&"), F.get(entities["new"], index)), token
            )

        def concat_within_limit(tokens: Column) -> Column:
            zero = F.lit(0).cast("long")
            total_bytes = F.aggregate(
                tokens, zero, lambda acc, token: acc + F.octet_length(token)
            )
            is_within_limit = total_bytes - F.octet_length(body) <= MAX_ENTITY_BYTES
            return F.when(is_within_limit, F.concat_ws("", tokens)).otherwise(text)

        raw_tokens = F.regexp_extract_all(text, F.lit(_REFERENCE_OR_TEXT), 0)
        return let(F.transform(raw_tokens, resolve_reference), concat_within_limit)

    def expand_content(entities: Column) -> Column:
        levels = F.array_repeat(F.lit(0), MAX_ENTITY_DEPTH)
        start = F.length(prolog) + 1
        return F.aggregate(
            levels, F.substr(body, start), lambda acc, _: expand_once(acc, entities)
        )

    return F.concat(prolog, let(declarations, expand_content))


def _unquote_entity_value(literal: Column) -> Column:
    """Return the unquoted entity value, or null if there is none.

    Quotes in plain-text values are escaped so that the value is safe inside an XML attribute.
    """
    value = F.when(literal != "", F.substr(literal, F.lit(2), F.length(literal) - 2))
    escaped = F.regexp_replace(F.regexp_replace(value, '"', "&quot;"), "'", "&apos;")
    return F.when(value.contains("<"), value).otherwise(escaped)


def _trim_to_null(raw: Column) -> Column:
    trimmed = F.btrim(raw, F.lit(_XML_SPACE))
    return F.when(trimmed != "", trimmed)


def _texts(raw: Column) -> Column:
    return F.coalesce(F.transform(raw, _trim_to_null), F.array())


def _parse_unsigned_int(raw: Column) -> Column:
    return F.when(
        _trim_to_null(raw).rlike(r"\A\d+\z"), _trim_to_null(raw).try_cast("bigint")
    )


def _parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a time zone, truncated to seconds.

    The input is normalized first because Spark's cast only accepts the full extended format.
    """
    extended = F.regexp_replace(text, _ISO_TIMESTAMP, "$1-$3-$4T$5:$7:$8$9")
    normalized = F.regexp_replace(extended, r":(?!\d)", ":00")
    return F.when(text.rlike(_ISO_TIMESTAMP), normalized.try_cast("timestamp"))
