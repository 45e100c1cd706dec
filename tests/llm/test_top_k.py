import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from postloom.llm.top_k import SortedLists, quantize_vector, top_k_inner_products
from tests.builders import make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            n: sum(map(int.__mul__, vectors[query_id], vectors[n]))
            for n in candidate_ids
        }
        top_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        rows += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(rows)


@given(arrays(float, (17, 4), elements=st.integers(-3, 3)), st.integers(1, 12))
def test_pruning_preserves_top_k_with_many_ties(vectors, k):
    queries, candidates = vectors[:5], vectors[5:]
    expected = np.argsort(-queries @ candidates.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(
        np.sort(SortedLists(candidates).best(queries, k)), np.sort(expected)
    )


def test_scan_stops_early_once_top_k_is_final():
    candidates = np.random.default_rng(1).integers(-3, 4, (1000, 8)).astype(float)
    candidates[[10, 20, 30]] = 500
    sorted_lists = SortedLists(candidates)
    assert sorted_lists.best(np.ones((1, 8)), 3).tolist() == [[10, 20, 30]]
    assert sorted_lists.entries_read <= candidates.size / 2


@pytest.mark.parametrize("largest", [4, 1_000_000_000])
def test_blockwise_top_k_matches_brute_force(spark, largest):
    rng = random.Random(2)
    vectors = {
        n: [rng.randint(-largest, largest) for _ in range(6)] for n in range(-20, 280)
    }
    vectors |= {n: vectors[0] for n in range(0, 280, 3)}
    df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    result = top_k_inner_products(df.filter("vec_id % 5 = 0"), df, k=10, block_rows=25)
    assert collect_sorted_rows(result) == brute_force_top_k(
        vectors, list(range(-20, 280, 5)), 10
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, 1, 1 << 40]}
    rows = [
        *valid_vectors.items(),
        (1, [1, 2]),
        (2, [9]),
        (5, None),
        (6, [1, None]),
        (None, [7, 7]),
    ]
    df = make_df(
        spark, [(*row, "x") for row in rows], f"{VECTORS_SCHEMA}, score string"
    )
    result = top_k_inner_products(df, df)
    assert collect_sorted_rows(result) == brute_force_top_k(
        valid_vectors, [*valid_vectors], 10
    )
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert top_k_inner_products(df, empty_df).collect() == []
    assert top_k_inner_products(empty_df, df).collect() == []


def test_quantize_vector_floors_values_and_returns_null_for_invalid_input(spark):
    invalid_exprs = [
        "NULL",
        "array(1, NULL)",
        "array(double('nan'))",
        "array(1, double('-inf'))",
    ]
    df = spark.sql(
        f"SELECT explode(array(array(0.5, -0.0001, 0.9999), {', '.join(invalid_exprs)})) AS v"
    )
    vectors = [vector for (vector,) in df.select(quantize_vector("v", 1024)).collect()]
    assert vectors == [[512, -1, 1023], None, None, None, None]
