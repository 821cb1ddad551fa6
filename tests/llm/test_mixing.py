import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperpulse.llm import mixing
from paperpulse.llm.mixing import mix_sources, poisson_quantile
from paperpulse.llm.queries import source_mixture
from tests.comparing import create_df, to_tuples
from tests.llm.corpus import assert_no_python_udfs, read_rows


def make_source_documents(spark, source_counts):
    sources = [
        source for source, num_docs in source_counts.items() for _ in range(num_docs)
    ]
    rows = [(n, "ten bytes.", source) for n, source in enumerate(sources)]
    return create_df(spark, "doc_id long, text string, source string", rows)


def test_poisson_quantile_matches_reference_across_means(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)

    cases = [
        (p, m)
        for p in (1e-9, 0.1, 0.5, 0.77, 0.99999)
        for m in (1e-4, 1.0, 7.5, 5000.0)
    ]
    df = create_df(spark, "p double, mean double", [*cases, (0.9, 0.0)])
    df = df.select(poisson_quantile(F.col("p"), F.col("mean")))
    assert [row[0] for row in to_tuples(df)] == [
        *(reference_quantile(*case) for case in cases),
        0,
    ]


def test_poisson_sampling_matches_source_weights(spark):
    docs = make_source_documents(
        spark, {"web": 6000, "books": 1000, None: 500, "unlisted": 500}
    )
    mixed_df = mix_sources(docs, {"web": 3, "books": 6, None: 1, "absent": 5}, epochs=2)
    assert_no_python_udfs(mixed_df)
    rows = mixed_df.toArrow().to_pylist()
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == pytest.approx(
        {"web": 4800, "books": 9600, None: 1600}, rel=0.08
    )
    copy_counts = Counter(row["doc_id"] for row in rows if row["source"] == "books")
    assert np.var(list(copy_counts.values())) == pytest.approx(9.6, rel=0.15)
    assert len({(row["doc_id"], row["copy"]) for row in rows}) == len(rows)


def test_temperature_flattens_source_weights(spark):
    mixed_df = mix_sources(
        make_source_documents(spark, {"web": 900, "books": 100}), temperature=2
    )
    assert dict(to_tuples(mixed_df.select("source", "target_weight"))) == pytest.approx(
        {"web": 0.75, "books": 0.25}
    )


def test_order_is_global_and_depends_only_on_the_seed(spark, configure, monkeypatch):
    docs = make_source_documents(spark, {"web": 600, "books": 200})
    baseline = to_tuples(mix_sources(docs))
    sort_keys = [row[-1] for row in baseline]
    assert sort_keys == sorted(sort_keys)
    assert abs(np.corrcoef(sort_keys, [row[0] for row in baseline])[0, 1]) < 0.15
    assert to_tuples(mix_sources(docs, seed=1)) != baseline
    configure("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 1)
    assert to_tuples(mix_sources(docs.repartition(5))) == baseline


def test_small_source_with_large_weight_is_fully_upsampled(spark):
    mixed_df = mix_sources(
        make_source_documents(spark, {"web": 4000, "gem": 1}), {"web": 1, "gem": 1}
    )
    copy_indices = sorted(
        row[0] for row in to_tuples(mixed_df.filter("source = 'gem'").select("copy"))
    )
    assert copy_indices == list(range(len(copy_indices))) and len(
        copy_indices
    ) == pytest.approx(2000, rel=0.1)


def test_source_without_text_is_excluded_unless_sized_by_row_count(spark):
    rows = [(n, None if n % 2 else "text", f"s{n % 2}") for n in range(100)]
    docs = create_df(spark, "doc_id long, text string, source string", rows)
    assert {row.source for row in mix_sources(docs).collect()} == {"s0"}
    assert {row.source for row in mix_sources(docs, size=F.lit(1)).collect()} == {
        "s0",
        "s1",
    }


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(make_source_documents(spark, {"web": 1}), {"web": -1})


def test_sample_mixture_preserves_document_text(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    rows = to_tuples(source_mixture(spark, sample_dir).select("doc_id", "text"))
    assert all(texts[doc_id] == text for doc_id, text in rows)
    assert len(rows) == pytest.approx(len(texts), rel=0.15)
