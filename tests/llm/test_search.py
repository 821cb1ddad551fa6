import math
import random

import pytest
from pyspark.sql import functions as F

from paperpulse.llm.queries import nearest_vectors
from paperpulse.llm.search import quantise, top_k
from tests.comparing import assert_same_rows, create_df, to_tuples
from tests.llm.corpus import assert_matches_sql

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("largest", [0, 1, 300, 2**28])
def test_multi_block_top_k_matches_brute_force_across_score_ranges(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n - 20, [rng.randint(-largest, largest) for _ in range(4)]) for n in range(120)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 260)]
    queries = create_df(spark, VECTOR_SCHEMA, rows[::9])
    candidates = create_df(spark, VECTOR_SCHEMA, rows)
    result = top_k(queries, candidates, 7, query_block=8, candidate_block=50)
    assert_same_rows(result, reference_top_k(rows[::9], rows, 7))


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (2, [-3]), (3, []), (4, [1] * 5000)]
    vectors = create_df(
        spark, VECTOR_SCHEMA, [*valid_rows, (5, None), (6, [9, None]), (None, [9, 9])]
    )
    vectors = vectors.withColumns(
        dict.fromkeys(["row", "i", "low", "score", "rank"], F.lit("x"))
    )
    assert_same_rows(
        top_k(vectors, vectors),
        reference_top_k(dict(valid_rows).items(), valid_rows, 20),
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(1, [5])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert [
        top_k(*inputs).count()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_raises_on_potential_score_overflow(spark):
    vectors = create_df(spark, VECTOR_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(OverflowError):
        top_k(vectors, vectors)


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001, 0.999], [math.nan], [1.0, -math.inf], [1.0, None], None]
    result = create_df(spark, "x array<float>", zip(vectors)).select(
        quantise(F.col("x"))
    )
    assert to_tuples(result) == [([32, -1, 63],), *[(None,)] * 4]


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, nearest_vectors, sample_dir)
