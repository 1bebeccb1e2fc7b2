"""Hamming-distance similarity join on 64-bit fingerprints, using a covering code for join keys.

Implements the anchor-points join of Afrati et al., "Fuzzy Joins Using MapReduce" (2012). Each word
has a home anchor within the code's covering radius. Replicating a word to every anchor within that
radius plus the threshold guarantees that it reaches the home anchor of every word close to it.

A code over all 64 bits would replicate each fingerprint thousands of times. However, if two
fingerprints differ in at most d bits and are split into d // 2 + 1 blocks, at least one block
differs in at most one bit. Each block is therefore covered separately, with threshold 1, by a
Hamming code, whose covering radius is 1. For d = 3 this gives two codes of length 31 with 2**26
anchors each, and a fingerprint is assigned to at most 32 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, count_if

from starkeep.llm.tasks import Batches, map_batches
from starkeep.operators.relational import broadcast_if_small, lookup_join
from starkeep.session import checkpointed

MAX_DISTANCE = 15

_COMPARISON_BATCH_SIZE = 2**20


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, rows_per_tile: int
) -> DataFrame:
    """Return edges with the same connected components as all close pairs of distinct `fingerprint`s.

    Each task reduces its pairs within `max_distance` to a spanning forest, so dense clusters
    produce few rows. To limit skew, an anchor with more than `rows_per_tile` rows is split across
    tasks in tiles of about that size.
    """

    def find_edges(batches: Batches) -> Batches:
        for table in _align_batches_to_tiles(batches):
            src, dst = _build_spanning_forest(
                *(column.to_numpy() for column in table.columns), max_distance
            )
            yield pa.record_batch({"one": src, "other": dst})

    tiles = _assign_tiles(assign_anchors(fingerprints, max_distance), rows_per_tile)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(sorted_tiles, find_edges, "one long, other long")


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each `fingerprint` with every `anchor` within two bits of one of its `block`s.

    A block's code uses bit positions 1 and up. The syndrome, the XOR of the positions of the set
    bits, is 0 for anchors. Flipping bits p and p XOR syndrome zeroes it, and p = 0 gives the home
    anchor, which is flagged by `is_home`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    num_blocks = max_distance // 2 + 1
    syndrome_bits = 6 - (num_blocks - 1).bit_length()
    block_width = 2**syndrome_bits

    def mask_literal(position_mask: int) -> str:
        mask = sum(1 << bit for bit in range(block_width) if bit & position_mask)
        return f"{mask - (mask >> 63 << 64)}L"

    code_mask = mask_literal(block_width - 1)
    syndrome = " + ".join(
        f"bit_count(word & {mask_literal(2**i)}) % 2 * {2**i}"
        for i in range(syndrome_bits)
    )
    return (
        fingerprints.selectExpr(
            "fingerprint", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
        .selectExpr(
            "*", f"shiftrightunsigned(fingerprint, block * {block_width}) AS word"
        )
        .selectExpr("*", f"{syndrome} AS syndrome")
        .selectExpr("*", f"explode(sequence(0, {block_width - 1})) AS p")
        .where("p = 0 OR p < (p ^ syndrome)")
        .selectExpr(
            "block",
            f"(word ^ shiftleft(1L, p) ^ shiftleft(1L, p ^ syndrome)) & {code_mask} AS anchor",
            "fingerprint",
            "p = 0 AS is_home",
        )
    )


def _assign_tiles(assignments: DataFrame, rows_per_tile: int) -> DataFrame:
    """Partition anchor assignments into one tile per anchor, or a grid of tiles for a skewed anchor.

    Grid rows split the home fingerprints and grid columns split all fingerprints. Each fingerprint
    is replicated to every tile in its column, and a home fingerprint also to every tile in its row.
    """
    skewed_anchors = (
        assignments.groupBy("block", "anchor")
        .agg(
            ceil(count_if("is_home") / rows_per_tile).alias("height"),
            ceil(count("*") / rows_per_tile).alias("width"),
        )
        .where("width > 1 AND height > 0")
    )
    column_cells = (
        "sequence(pmod(xxhash64(fingerprint), width), height * width - 1, width)"
    )
    row_cells = "sequence(own_row * width, own_row * width + width - 1)"
    cells = f"""CASE
        WHEN width IS NULL THEN array(0L)
        WHEN is_home THEN array_union({column_cells}, {row_cells})
        ELSE {column_cells}
    END"""
    return (
        lookup_join(
            assignments,
            broadcast_if_small(checkpointed(skewed_anchors)),
            ["block", "anchor"],
        )
        .selectExpr("*", "pmod(hash(fingerprint), height) AS own_row")
        .selectExpr("*", f"explode({cells}) AS cell")
        .selectExpr(
            "xxhash64(block, anchor, cell) AS tile",
            "fingerprint",
            "is_home AND (cell div width <=> own_row) AS is_home",
        )
    )


def _align_batches_to_tiles(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile, so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        tiles = table["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = table.slice(last_tile_start).to_batches()
        yield table.slice(0, last_tile_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, is_home: np.ndarray, max_distance: int
) -> np.ndarray:
    """Build a spanning forest by comparing each home row with its whole tile, in bounded batches."""
    home_indices = np.flatnonzero(is_home)
    tile_starts = np.searchsorted(tiles, tiles[home_indices], "left")
    tile_sizes = np.searchsorted(tiles, tiles[home_indices], "right") - tile_starts
    pair_offsets = np.cumsum(tile_sizes) - tile_sizes
    batch_starts = np.flatnonzero(
        np.diff(pair_offsets // _COMPARISON_BATCH_SIZE, prepend=-1)
    )

    forest = np.empty((2, 0), np.int64)
    for start, stop in pairwise([*batch_starts, len(home_indices)]):
        batch = slice(start, stop)
        src = np.repeat(fingerprints[home_indices[batch]], tile_sizes[batch])
        index_shifts = np.repeat(
            tile_starts[batch] - pair_offsets[batch] + pair_offsets[start],
            tile_sizes[batch],
        )
        dst = fingerprints[index_shifts + np.arange(len(src))]
        is_close = (src < dst) & (
            np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        )
        forest = _to_star_edges(np.hstack([forest, [src[is_close], dst[is_close]]]))
    return forest


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
