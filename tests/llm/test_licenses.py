import random
import re

import pyarrow as pa
import pytest

from paperpulse.llm.automaton import Automaton
from paperpulse.llm.batches import Words
from paperpulse.llm.license_templates import TEMPLATES
from paperpulse.llm.licenses import scan_licenses
from paperpulse.llm.queries import license_labels
from tests.llm.corpus import collect_by_doc_id, make_documents, read_rows

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def test_automaton_matches_equivalent_regex():
    wildcard = '<<var;name="x";match=".+">>'
    alternation = '<<var;name="y";match="a b|c">>'
    patterns = {
        "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> d": "a(bc?)?d",
        f"b {wildcard} c c": "b.{0,2}cc",
        f"<<beginOptional>>d<<endOptional>> {alternation} a": "d?(ab|c)a",
        "d": "d",
    }
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdx", k=n % 25)) for n in range(400)]
    words = Words.of(
        pa.array([", ".join(text.upper()) for text in texts]), ascii_rules=True
    )
    matches = list(Automaton(list(patterns), 2).matches(words))
    assert {
        (text_index, match.template, match.first_word) for text_index, match in matches
    } == {
        (text_index, template_index, regex_match.start())
        for text_index, text in enumerate(texts)
        for template_index, pattern in enumerate(patterns.values())
        for regex_match in re.finditer(f"(?={pattern})", text)
    }
    for text_index, (template_index, start, length, _) in matches:
        assert re.fullmatch(
            list(patterns.values())[template_index],
            texts[text_index][start : start + length],
        )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton([markup], 2)


def test_mandatory_wording_must_match_exactly(spark):
    mit_grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this tool "
        'and its manual (the "Tool"), to deal in the Tool without restriction, including '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies"
    )
    expected = {
        mit_grant: {"mit"},
        mit_grant.replace("free of charge", "for a fee"): set(),
        "# LICENSED under the\n# Apache License, Version 2.0": {"apache", "apache-2.0"},
        "Licensed under the Apache License, Version 1.1": {"apache"},
        "released under the terms of the GNU General Public Licence v3": {"gpl-3.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc-4.0"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "mit licenseé, the apache": set(),
        "license, mit\xa0license": set(),
        None: set(),
    }
    actual = collect_by_doc_id(
        scan_licenses(make_documents(spark, list(expected)).coalesce(1)), "licenses"
    )
    assert [{match["label"] for match in matches} for matches in actual] == list(
        expected.values()
    )


def test_notice_is_reported_once_with_substituted_words(spark):
    row = scan_licenses(
        make_documents(spark, ["x Copyright 2020 Acme Ltd. All rights reserved"])
    ).first()
    assert (row.n_words, row.licenses) == (8, [("all-rights-reserved", False, 1, 7, 4)])


def test_matches_copyright_holder_name_of_any_length(spark):
    # The copyright holders are synthetic.
    markup = next(
        template.markup for template in TEMPLATES if template.label == "bsd-3-clause"
    )
    texts = [
        re.sub("<<.*?>>", "", re.sub("<<var.*?>>", "Acme " * n, markup))
        for n in (21, 5000)
    ]
    actual = collect_by_doc_id(scan_licenses(make_documents(spark, texts)), "licenses")
    assert [[match["label"] for match in matches] for matches in actual] == [
        ["bsd-3-clause"]
    ] * 2


def test_notice_match_starts_at_nearest_repeated_prefix(spark):
    # The notice is synthetic.
    text = "copyright law " * 20_000 + "Copyright Acme. All rights reserved"
    row = scan_licenses(make_documents(spark, [text])).first()
    assert row.licenses == [("all-rights-reserved", False, 40_000, 5, 4)]


def test_sample_matches_brute_force(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in license_labels(spark, sample_dir).collect()
    }
    assert any(row.labels != row.base_labels for row in rows_by_id.values())
    for document in read_rows(sample_dir, "documents"):
        lowercased = (document["text"] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_offset = {
            offset: LICENSE_NAMES[phrase]
            for offset in range(len(words))
            for length in (2, 4)
            if (phrase := " ".join(words[offset : offset + length])) in LICENSE_NAMES
        }
        row = rows_by_id[document["doc_id"]]
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted({*labels_by_offset.values()})),
        )
        assert {*labels_by_offset.values()} <= {*row.labels.split(",")}
        assert 0.5 <= row.score <= 1 if row.labels else row.score == 0
