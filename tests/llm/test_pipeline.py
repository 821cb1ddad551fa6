from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.llm.corpus import DOCUMENT_COLUMNS, make_prose, read_rows
from tests.llm.odd import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    with_conflicting_columns,
)

SMALLEST, LARGEST = -(2**63), 2**63 - 1
ALL_EDGE_CASE_IDS = [1, 1, 1, 2, 3, 4, 5, 6, None, None, SMALLEST, LARGEST]
RETAINED_EDGE_CASE_IDS = {
    "quality_rules": [1, 1, 1, 2, None, SMALLEST, LARGEST],
    "line_dedup": ALL_EDGE_CASE_IDS,
    "simhash_near_dedup": [1, 1, 3, 6, None, SMALLEST, LARGEST],
    "sentencepiece": ALL_EDGE_CASE_IDS,
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, name, stage):
    docs = with_conflicting_columns(make_edge_case_documents(spark))
    result = stage(spark, docs, "")
    rows = result.toArrow()
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
    if name in RETAINED_EDGE_CASE_IDS:
        assert Counter(rows["doc_id"].to_pylist()) == Counter(
            RETAINED_EDGE_CASE_IDS[name]
        )
    else:
        assert set(to_tuples(rows)) <= set(to_tuples(docs))
    extra_columns = [column for column in CONFLICTING_COLUMNS if column != "ids"]
    assert set(to_tuples(rows.select(extra_columns))) == {tuple(extra_columns)}


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENT_COLUMNS, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).collect() == []


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, processor):
    footer = "Subscribe to the newsletter"
    long_line = make_prose("long", 2000)
    clean_texts = [make_prose(n) for n in range(60)]
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts),
        long_line,
        f"{long_line} more",
        "too short",
    ]
    rows = [(n, text, "en", f"s{n % 2}", len(text)) for n, text in enumerate(texts)]
    docs = create_df(spark, DOCUMENT_COLUMNS, rows)
    outputs = []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(to_tuples(docs))

    filtered, line_deduped, near_deduped, mixed, encoded = outputs
    assert_same_rows(filtered, rows[:-1])
    expected_texts = enumerate([texts[0], *clean_texts[1:], *texts[60:62]])
    assert_same_rows(
        line_deduped,
        [(n, text, "en", f"s{n % 2}", len(text)) for n, text in expected_texts],
    )
    assert_same_rows(near_deduped, [row for row in line_deduped if row[0] != 61])
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    token_ids = {row[0]: processor.encode(row[1]) for row in mixed}
    assert_same_rows(
        encoded,
        [(n, *rest, token_ids[n], len(token_ids[n]), True) for n, _, *rest in mixed],
    )
    assert_same_rows(run(spark, str(tmp_path)), encoded)


def test_sample_output_excludes_documents_labelled_low_quality(spark, sample_dir):
    low_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"] == 0
    }
    lossless_by_id = dict(
        to_tuples(run(spark, sample_dir).select("doc_id", "is_lossless"))
    )
    assert (
        len(lossless_by_id) > 400
        and all(lossless_by_id.values())
        and not low_quality_ids & set(lossless_by_id)
    )
