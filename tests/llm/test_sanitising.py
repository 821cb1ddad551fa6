"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from paperpulse.llm import sanitising
from paperpulse.llm.identifiers import KINDS, IdentifierFinder
from paperpulse.llm.queries import personal_data
from paperpulse.llm.sanitising import sanitise
from tests.llm.corpus import collect_by_doc_id, make_documents, make_prose, read_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, value.split("."))) <= 255)
            or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+-_ ()é0",
                "a@b.c",
                "1.2.",
                "255",
                "256",
                "4111 1111 ",
                "11111111",
                "+1 555 0100",
            ]
        )
    ).map("".join)
)
def test_identifiers_match_reference_patterns(text):
    expected = reference_spans(text)
    assert [identifier[:3] for identifier in IdentifierFinder().find(text)] == expected
    assert not expected or re.search(IdentifierFinder().telltale, text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = "a" * 500_000 + " @ " + "1" * 500_000 + ".1.1.1 " + "0" * 5000 + ".0.0.0"
    assert [identifier.value for identifier in IdentifierFinder().find(text)] == [
        "0.0.0.0"
    ]


def test_masks_identifiers_using_code_point_offsets(spark):
    texts = [
        "😀é ann@mail.example, 10.0.0.1",
        "+378282246310005 or 4111-1111-1111-1112",
        None,
        "",
    ]
    result = sanitise(make_documents(spark, texts))
    assert collect_by_doc_id(result, "text") == [
        "😀é [email], [ip]",
        "[phone] or 4111-1111-1111-1112",
        None,
        "",
    ]
    spans = [
        [tuple(span.values())[:3] for span in doc_spans]
        for doc_spans in collect_by_doc_id(result, "spans")
    ]
    assert spans[0] == [("email", 3, 19), ("ip", 21, 29)]
    assert spans[1:] == [[("phone", 0, 16), ("card", 1, 16)], [], []]


def test_removes_or_generalises_terms_by_disclosure_risk(spark, monkeypatch):
    pii_texts = [
        f"{make_prose(n, 9)} “Zöllner” of Elmford Ann@mail.example" for n in range(20)
    ]
    clean_texts = [make_prose(n, 30) for n in range(100, 700)]
    town_texts = [f"Elmford {make_prose(n, 9)}" for n in range(40, 52)]
    texts = [*pii_texts, "ask ZÖLLNER now", *town_texts, *clean_texts]
    expected = [
        *(f"{make_prose(n, 9)} “” of [email-related] [email]" for n in range(20)),
        "ask  now",
        *texts[21:],
    ]
    assert collect_by_doc_id(sanitise(make_documents(spark, texts)), "text") == expected
    monkeypatch.setattr(sanitising, "_SIEVE_BITS", 64)
    assert collect_by_doc_id(sanitise(make_documents(spark, texts)), "text") == expected


def test_redacts_protected_phrase_and_correlated_terms(spark):
    sensitive_texts = [f"{make_prose(n, 9)} Grey Pox needs zorvanil" for n in range(20)]
    texts = [
        *sensitive_texts,
        "zorvanil for grey poxes",
        *(f"{make_prose(n, 9)} needs" for n in range(20, 620)),
    ]
    actual = collect_by_doc_id(
        sanitise(make_documents(spark, texts), protected=["grey pox", "c++", ""]),
        "text",
    )
    assert actual[0] == f"{make_prose(0, 9)} [protected] needs "
    assert actual[20:] == [" for grey poxes", *texts[21:]]


def test_duplicate_passages_do_not_inflate_disclosure_risk(spark):
    texts = ["write to Zöllner at ann@mail.example"] * 30 + [
        make_prose(n) for n in range(100)
    ]
    assert (
        collect_by_doc_id(sanitise(make_documents(spark, texts)), "text")[0]
        == "write to Zöllner at [email]"
    )


def test_adding_duplicates_does_not_unmask_terms(spark):
    pii_texts = [f"{make_prose(n, 9)} Zöllner ann@mail.example" for n in range(20)]
    texts = [
        *pii_texts,
        "ask Zöllner now",
        *(make_prose(n, 30) for n in range(100, 700)),
    ]
    expected = [
        *(f"{make_prose(n, 9)}  [email]" for n in range(20)),
        "ask  now",
        *texts[21:],
    ]
    indices = [*range(len(texts)), *[0, 20, 21] * 300]
    actual = collect_by_doc_id(
        sanitise(make_documents(spark, [texts[i] for i in indices])), "text"
    )
    assert actual == [expected[i] for i in indices]


def test_removes_name_separated_from_email_by_boilerplate(spark):
    signature = make_prose("signature", 30)
    pii_texts = [
        f"Zöllner {make_prose(n, 9)} {signature} ann@mail.example" for n in range(20)
    ]
    clean_texts = [f"{make_prose(n, 30)} {signature}" for n in range(100, 700)]
    expected = [
        *(f" {make_prose(n, 9)} {signature} [email]" for n in range(20)),
        *clean_texts,
    ]
    assert (
        collect_by_doc_id(
            sanitise(make_documents(spark, [*pii_texts, *clean_texts])), "text"
        )
        == expected
    )


def test_sample_matches_brute_force_without_flagging_clean_documents(spark, sample_dir):
    rows = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    documents = read_rows(sample_dir, "documents")
    assert len(rows) == len(documents) and any(row.spans for row in rows.values())
    for document in documents:
        spans, row = reference_spans(document["text"] or ""), rows[document["doc_id"]]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)
