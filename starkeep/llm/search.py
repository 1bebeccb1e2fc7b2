"""Exact top-k inner product search, pruned with segment statistics at several resolutions.

Split two vectors into segments of length l. Their squared distance is at least the sum over
segments of l * (difference of means)**2 + l * (difference of standard deviations)**2; see Hwang,
Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012). Since
x . y = (|x|**2 + |y|**2 - |x - y|**2) / 2, a lower bound on the distance gives an upper bound on
the inner product.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from starkeep.session import checkpointed

# Inner products of vectors below this squared norm cannot overflow int64.
_MAX_SQUARED_NORM = 9.2e18
# Tolerance relative to the squared norms, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-11
_FIRST_STRIDE = 32
_PAIRS_AT_ONCE = 2**19
_COMPONENTS_AT_ONCE = 2**18
_NO_SCORE = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x), or to null if it is non-finite or would overflow."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < float(2**63), floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    segment_lengths: Sequence[int] = (32, 8, 2),
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` best candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties go to the smaller `vec_id`. With
    `exclude_own`, the candidate with the same id as the query is skipped.

    Rows are dropped if the id, vector or any component is null, or if their scores could overflow.
    Duplicate ids keep the lexicographically greatest vector. Shorter and empty vectors are
    zero-padded, and empty input gives an empty result.

    Both sides are hash-partitioned into blocks of about `block_rows` rows, and each task searches
    one candidate block for one query block. `block_rows` and `segment_lengths` do not affect the
    result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpointed(_filter_valid_vectors(queries))
    candidates = checkpointed(_filter_valid_vectors(candidates))
    block_counts = {
        "query_block": max(math.ceil(queries.count() / block_rows), 1),
        "candidate_block": max(math.ceil(candidates.count() / block_rows), 1),
    }

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(
            query_table,
            candidate_table.sort_by("vec_id"),
            k,
            exclude_own,
            segment_lengths,
        )

    block_pairs = _replicate_to_blocks(queries, "query_block", block_counts).cogroup(
        _replicate_to_blocks(candidates, "candidate_block", block_counts)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        block_pairs.applyInArrow(
            search_block_pair, "query_id long, vec_id long, score long"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return scaled per-segment means and standard deviations for each vector.

    The distance between two output rows is a lower bound on the distance between their vectors.
    """
    padded = np.pad(
        vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(
        len(vectors), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .where(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _replicate_to_blocks(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> GroupedData:
    """Hash each row into one `block_col` block and replicate it to every block of the other side."""
    (other_block_col,) = block_counts.keys() - {block_col}
    return df.select(
        pmod(xxhash64("vec_id"), lit(block_counts[block_col]))
        .cast("int")
        .alias(block_col),
        explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))).alias(
            other_block_col
        ),
        "vec_id",
        "vector",
    ).groupBy(*block_counts)


class _VectorBlock:
    """A block of vectors with their ids, squared norms and coarse-to-fine segment statistics."""

    def __init__(
        self, table: pa.Table, dimensions: int, segment_lengths: Sequence[int]
    ) -> None:
        list_array = table["vector"].combine_chunks()
        self.ids = table["vec_id"].to_numpy()
        self.vectors = np.zeros((len(list_array), dimensions), np.int64)
        self.vectors[np.arange(dimensions) < _vector_lengths(table)[:, None]] = (
            list_array.flatten().to_numpy()
        )
        self.squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _search_block(
    query_table: pa.Table,
    candidate_table: pa.Table,
    k: int,
    exclude_own: bool,
    segment_lengths: Sequence[int],
) -> pa.Table:
    """Scan candidates by id in growing batches, keeping those that beat the current k-th score."""
    dimensions = max(
        _vector_lengths(table).max(initial=1)
        for table in (query_table, candidate_table)
    )
    queries, candidates = (
        _VectorBlock(table, dimensions, segment_lengths)
        for table in (query_table, candidate_table)
    )
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(query_table), _NO_SCORE)

    start = 0
    while start < len(candidate_table) and len(query_table):
        stop = min(
            start + max(min(start, _PAIRS_AT_ONCE // len(query_table)), _FIRST_STRIDE),
            len(candidate_table),
        )
        query_idx, candidate_idx = _prune_candidate_pairs(
            queries, candidates, np.arange(start, stop), thresholds
        )
        scores = _inner_products(
            queries.vectors, query_idx, candidates.vectors, candidate_idx
        )
        is_self_match = exclude_own & (
            queries.ids[query_idx] == candidates.ids[candidate_idx]
        )
        new_matches = np.array([query_idx, candidate_idx, scores])[
            :, (scores > thresholds[query_idx]) & ~is_self_match
        ]

        top_k = np.hstack([top_k, new_matches])
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k, start = top_k[:, rank <= k], stop
    return pa.table(
        {
            "query_id": queries.ids[top_k[0]],
            "vec_id": candidates.ids[top_k[1]],
            "score": top_k[2],
        }
    )


def _prune_candidate_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    candidate_idx: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass the bound at every level.

    Each level only evaluates queries and candidates that still have an unpruned pair.
    """
    query_idx = np.arange(len(thresholds))
    pair_mask = np.ones((len(query_idx), len(candidate_idx)), bool)
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        sq_norm_sums = (
            queries.squared_norms[query_idx, None]
            + candidates.squared_norms[candidate_idx]
        )
        # Segment statistics have the same norm as the original vector.
        min_sq_distance = (
            sq_norm_sums - 2 * query_stats[query_idx] @ candidate_stats[candidate_idx].T
        )
        max_sq_distance = sq_norm_sums * (1 + _ROUNDING_TOLERANCE) - 2 * (
            thresholds[query_idx, None] + 1.0
        )
        pair_mask &= min_sq_distance <= max_sq_distance
        query_mask = pair_mask.any(axis=1)
        candidate_mask = pair_mask.any(axis=0)
        query_idx = query_idx[query_mask]
        candidate_idx = candidate_idx[candidate_mask]
        pair_mask = pair_mask[query_mask][:, candidate_mask]
    rows, columns = np.nonzero(pair_mask)
    return query_idx[rows], candidate_idx[columns]


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx), np.int64)
    batch_size = max(_COMPONENTS_AT_ONCE // left.shape[1], 1)
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


def _vector_lengths(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().value_lengths().to_numpy()
