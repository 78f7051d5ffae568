import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.llm.corpora import add_conflicting_columns
from topupflow.llm.topk import SortedLists, quantize, top_inner_products
from topupflow.operators.reuse import create_local_dataframe


def create_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, vector array<bigint>")


def brute_force_top_k(queries, candidates, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


def search(spark, queries, candidates, k, **block_sizes):
    queries_df, candidates_df = (
        add_conflicting_columns(
            create_vectors_df(spark, rows), "score", "rank", "column"
        )
        for rows in (queries, candidates)
    )
    return sorted(
        map(
            tuple,
            top_inner_products(queries_df, candidates_df, k, **block_sizes).collect(),
        )
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 400),
    st.integers(1, 6),
    st.sampled_from([1, 3, 100]),
    st.integers(1, 7),
)
def test_early_termination_preserves_top_k(seed, num_candidates, dim, max_abs_value, k):
    rng = np.random.default_rng(seed)
    candidates, queries = (
        rng.integers(-max_abs_value, max_abs_value + 1, (n, dim)).astype(float)
        for n in (num_candidates, 5)
    )
    excluded_ranges = np.sort(rng.integers(0, num_candidates + 1, (5, 2)))
    top_k, _ = SortedLists(candidates).search(queries, excluded_ranges, k)
    for query_index, scores in enumerate(queries @ candidates.T):
        expected = [
            i
            for i in np.argsort(-scores, kind="stable")
            if i not in range(*excluded_ranges[query_index])
        ][:k]
        assert top_k[top_k[:, 0] == query_index, 1].tolist() == sorted(expected)


def test_search_terminates_early_when_top_k_scores_are_well_separated():
    candidates = np.random.default_rng(0).integers(0, 50, (8000, 16)).astype(float)
    candidates[100:105] += 200
    top_k, depths = SortedLists(candidates).search(
        np.ones((1, 16)), np.zeros((1, 2), int), 5
    )
    assert top_k[:, 1].tolist() == [100, 101, 102, 103, 104] and depths[0] <= 64


def test_most_queries_terminate_before_full_scan_on_dense_vectors():
    vectors = np.random.default_rng(0).normal(0, 32, (8100, 64)).round()
    _, depths = SortedLists(vectors[100:]).search(
        vectors[:100], np.zeros((100, 2), int), 5
    )
    assert (depths < 4000).mean() > 0.8


@pytest.mark.parametrize("blocks", [{}, {"query_block": 7, "candidate_block": 99}])
def test_results_match_brute_force_with_many_ties(spark, blocks):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (400, 4)).tolist()))
    assert search(spark, rows[::20], rows, 5, **blocks) == brute_force_top_k(
        rows[::20], rows, 5
    )


def test_handles_duplicate_ids_mixed_dimensions_and_large_values(spark):
    large_value = 2_000_000_001
    rows = [
        (0, [1, 2]),
        (1, []),
        (2, [0, 0, 5]),
        (3, [4]),
        (3, [4]),
        (4, [large_value, large_value]),
        (5, [large_value, large_value - 1]),
        (6, [1] * 5000),
    ]
    distinct_rows = [*rows[:4], *rows[5:]]
    assert search(spark, [*rows, (0, [9, 9])], rows, 9) == brute_force_top_k(
        distinct_rows, rows, 9
    )


@pytest.mark.parametrize(
    "queries, candidates",
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_empty_input_or_only_self_matches_returns_no_rows(spark, queries, candidates):
    assert search(spark, queries, candidates, 5) == []


def test_quantize_drops_invalid_embeddings(spark):
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [math.inf]]
    rows = [
        (1, [0.5, -0.001, 0.0039]),
        (2, []),
        (None, [1.0]),
        *((3, vector) for vector in invalid_vectors),
    ]
    embeddings_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>"),
        "vector",
    )
    assert sorted(map(tuple, quantize(embeddings_df).collect())) == [
        (1, [128, -1, 0]),
        (2, []),
    ]


def test_search_includes_finite_embeddings_of_any_magnitude(spark):
    rows = [
        (0, [0.5, 0.25]),
        (1, [2.0**25, 0.0]),
        (2, [0.25, 0.5]),
        (3, [0.0, 0.5, 2.0**100]),
        (4, [-(2.0**100)]),
    ]
    quantized_df = quantize(
        create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    )
    top_k_df = top_inner_products(
        quantized_df.filter("vec_id < 4"), quantized_df, 3, candidate_block=2
    )
    quantized_rows = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    assert sorted(map(tuple, top_k_df.collect())) == brute_force_top_k(
        quantized_rows[:4], quantized_rows, 3
    )


def test_top_k_score_overflowing_int64_raises(spark):
    quantized_df = quantize(
        create_local_dataframe(
            spark, [(1, [1e30]), (2, [0.5])], "vec_id bigint, embedding array<float>"
        )
    )
    with pytest.raises(SparkRuntimeException, match="does not fit 64 bits"):
        top_inner_products(quantized_df, quantized_df, 1).collect()
