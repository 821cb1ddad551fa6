"""Build small input tables for tests. All papers, names and requests are synthetic."""

from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_TEXTS = pa.list_(pa.string())
_INSTANT = pa.timestamp("us", "UTC")
SCHEMAS = {
    "papers": {
        "id": _TEXT,
        "title": _TEXT,
        "summary": _TEXT,
        "submission_date": pa.date32(),
        "author": _TEXTS,
        "primary_category": _TEXT,
        "categories": _TEXTS,
        "domain": _TEXT,
        "slice_year": pa.int32(),
    },
    "feed_entries": {
        "delivery_id": pa.int64(),
        "entry_id": _TEXT,
        "published": _INSTANT,
        "updated": _INSTANT,
        "title": _TEXT,
        "summary": _TEXT,
        "authors": pa.list_(pa.struct({"name": _TEXT})),
        "primary_category": _TEXT,
        "categories": _TEXTS,
        "fetched_at": _INSTANT,
    },
    "feed_pages": {
        "page_id": pa.int64(),
        "fetch_id": pa.int64(),
        "domain": _TEXT,
        "query_month": _TEXT,
        "start_index": pa.int32(),
        "fetched_at": _INSTANT,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "report_requests": {
        "request_id": pa.int64(),
        "received_at": _INSTANT,
        "body": _TEXT,
    },
    "families": {"family": _TEXT, "offered": pa.bool_()},
    "load_plan": {"domain": _TEXT, "start_year": pa.int32(), "end_year": pa.int32()},
    "watch_terms": {"term": _TEXT, "watchlist": _TEXT},
    "stop_words": {"word": _TEXT, "list_name": _TEXT},
    "lemmas": {"form": _TEXT, "lemma": _TEXT},
    "sentiment_lexicon": {
        "word": _TEXT,
        "polarity": pa.float64(),
        "intensity": pa.float64(),
        "is_modifier": pa.bool_(),
    },
}

DEFAULT_ROWS = {
    "families": [
        ("cs", True),
        ("hep-ex", True),
        ("math", False),
        ("cs_AI", False),
        ("q", False),
    ],
    "load_plan": [("hep-ex", 2010, 2025), ("cs.AI", 2010, 2025), ("q-bio", 2020, 2022)],
    "watch_terms": [("decay", "physics"), ("dark matter", "physics")],
    "stop_words": [
        *((word, "basic") for word in "a and at don't for not of the we".split()),
        *((word, "extended") for word in "a and at do for not of s the we".split()),
    ],
    "lemmas": [
        ("decays", "decay"),
        ("spectra", "spectrum"),
        ("axes", "axis"),
        ("axis", "axe"),
    ],
    "sentiment_lexicon": [
        ("good", 0.5, 1.0, False),
        ("best", 1.0, 1.0, False),
        ("bad", -0.75, 1.0, False),
        ("usual", 0.0, 1.0, False),
        ("naïve", -0.25, 1.0, False),
        ("ill-posed", -0.375, 1.0, False),
        ("very", 0.25, 1.5, True),
        ("barely", -0.125, 0.25, True),
    ],
}


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write each table from dicts or tuples. Omitted tables use their default rows or are empty."""
    for name in SCHEMAS:
        write_file(
            data_dir / f"{name}.parquet",
            name,
            tables.get(name, DEFAULT_ROWS.get(name, [])),
        )
    return str(data_dir)


def write_file(path: Path, table_name: str, rows: list) -> None:
    columns = SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def parse_utc_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if text else None


def paper(
    paper_id: str | None, day: str | None = "2012-07-04", domain="hep-ex", **columns
) -> dict:
    return {
        "id": paper_id,
        "title": "A title",
        "summary": "An abstract",
        "submission_date": date.fromisoformat(day) if day else None,
        "author": ["Ada"],
        "primary_category": domain,
        "categories": [domain],
        "domain": domain,
        "slice_year": int(day[:4]) if day else 2012,
        **columns,
    }


def entry(
    delivery_id: int, entry_id: str, published: str | None = "2021-05-05", **columns
) -> dict:
    return {
        "delivery_id": delivery_id,
        "entry_id": entry_id,
        "published": parse_utc_timestamp(published),
        "updated": parse_utc_timestamp(published),
        "title": "A title",
        "summary": "An abstract",
        "authors": [{"name": "Ada"}],
        "primary_category": "hep-ex",
        "categories": ["hep-ex"],
        "fetched_at": parse_utc_timestamp("2025-06-01"),
        **columns,
    }


def make_page(page_id: int, body: str | None, **columns) -> dict:
    return {
        "page_id": page_id,
        "fetch_id": page_id,
        "domain": "hep-ex",
        "query_month": "2012-07",
        "start_index": 0,
        "fetched_at": parse_utc_timestamp("2025-06-01"),
        "http_status": 200,
        "body": body,
        **columns,
    }


def make_feed_xml(*entries: str, total: object = 1) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<feed xmlns="urn:example:feed" xmlns:ext="urn:example:feed-ext">\n'
        f"  <id>listing</id><title>Listing</title><ext:totalResults>{total}</ext:totalResults>\n"
        + "".join(f"  <entry>{content}</entry>\n" for content in entries)
        + "</feed>\n"
    )


def make_request(request_id: int, body: str | None) -> dict:
    return {
        "request_id": request_id,
        "received_at": parse_utc_timestamp("2025-06-01"),
        "body": body,
    }


def make_synthetic_words(count: int) -> list[str]:
    """Return distinct words that no text cleaner filters out."""
    return [
        "x" + "".join(chr(ord("a") + int(digit)) for digit in f"{n:04}")
        for n in range(count)
    ]
