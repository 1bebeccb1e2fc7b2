from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starkeep.llm.search import quantize, segment_statistics, top_inner_products
from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_tuples


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_search(
    vectors_by_id: dict[int, list[int]], query_ids, k: int
) -> list[tuple]:
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(
                a * b for a, b in zip(vectors_by_id[query_id], vectors_by_id[vec_id])
            )
            for vec_id in vectors_by_id
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("dimensions", "largest", "block_rows"),
    [(64, 100, 8192), (5, 1, 8192), (7, 10**9, 20)],
)
def test_results_match_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, dimensions, largest, block_rows
):
    matrix = np.random.default_rng(1).integers(-largest, largest + 1, (600, dimensions))
    matrix[::3] = matrix[0]
    vectors_by_id = dict(zip(range(-100, 500), matrix.tolist()))
    candidates_df = add_conflicting_columns(vectors(spark, vectors_by_id.items()))
    result_df = top_inner_products(
        candidates_df.where("vec_id % 10 = 0"), candidates_df, 5, block_rows=block_rows
    )
    assert collect_tuples(result_df) == brute_force_search(
        vectors_by_id, range(-100, 500, 10), 5
    )


def test_finer_segments_give_tighter_distance_lower_bound():
    matrix = np.random.default_rng(2).integers(-99, 100, (200, 61))
    levels = [*(segment_statistics(matrix, length) for length in (32, 8, 2)), matrix]
    distances = np.array([np.square(level - level[0]).sum(axis=1) for level in levels])
    assert np.all(np.diff(distances, axis=0) > -1e-6)


def test_invalid_vectors_are_skipped_and_short_vectors_are_zero_padded(spark):
    valid_vectors = {1: [1, 2, 3], 2: [-5], 3: [], 4: [2, 2, 2, 2]}
    edge_case_rows = [
        (4, [1]),
        (5, None),
        (6, [9, None]),
        (None, [9, 9]),
        (7, [2**40]),
        (1, [1, 2, 3]),
    ]
    vectors_df = vectors(spark, [*valid_vectors.items(), *edge_case_rows])
    assert collect_tuples(
        top_inner_products(vectors_df, vectors_df, 5)
    ) == brute_force_search(valid_vectors, valid_vectors, 5)
    self_match_df = top_inner_products(
        vectors_df.where("vec_id = 2"), vectors_df, 1, exclude_own=False
    )
    assert collect_tuples(self_match_df) == [(2, 1, 2, 25)]


def test_handles_empty_queries_or_candidates(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 5).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_or_overflowing_values(
    spark,
):
    values = lit([0.5, -0.001, 0.999, float("nan"), float("-inf"), 1e30]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(values, 256)).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        None,
    ]
