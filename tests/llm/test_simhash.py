from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from starkeep.llm.anchors import assign_anchors, find_spanning_edges
from starkeep.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    make_documents_from_texts,
    prose,
    split_words,
)
from tests.support import table


def plain_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_fingerprint_table(spark, fingerprints: Iterable[int]):
    return table(
        spark,
        {"fingerprint": "bigint"},
        [(fingerprint,) for fingerprint in fingerprints],
    )


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(0, 99), (1, 99), (3, 999), (3, 7), (6, 50)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_rows
):
    rng, fingerprints = random.Random(max_distance), {0, 2**63, 2**64 - 1}

    def flip_bits(value: int, bits: Iterable[int]) -> int:
        return value ^ sum(1 << bit for bit in bits)

    for _ in range(400):
        value = rng.getrandbits(64)
        fingerprints |= {
            value,
            flip_bits(value, rng.sample(range(64), max_distance + rng.randint(0, 1))),
        }
    fingerprints |= {flip_bits(value, rng.sample(range(24, 64), 4)) for _ in range(300)}
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]

    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    )
    edges = find_spanning_edges(
        make_fingerprint_table(spark, fingerprints), max_distance, tile_rows
    ).collect()
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, similar_pairs)


def test_fingerprint_is_assigned_to_anchors_within_radius_plus_threshold(spark):
    fingerprint = 0x1234_5678_0FED_CBA9
    assignments = assign_anchors(
        make_fingerprint_table(spark, [fingerprint]), 3
    ).collect()
    for block in (0, 1):
        block_bits = fingerprint >> 32 * block & 0xFFFF_FFFE
        is_home_by_anchor = {
            row["anchor"]: row["is_home"]
            for row in assignments
            if row["block"] == block
        }
        actual = sorted(
            (hamming_distance(block_bits, anchor), is_home)
            for anchor, is_home in is_home_by_anchor.items()
        )
        assert actual == [(1, True), *[(2, False)] * 15]


def test_groups_match_brute_force_on_edge_case_texts_and_near_duplicates(
    spark, strained
):
    original_words = prose(1, 600).split()
    edited_texts = [
        " ".join([*["changed"] * 2 * i, *original_words[2 * i :]]) for i in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        *edited_texts,
        prose(3).upper(),
        *[prose(4)] * 40,
    ]
    texts += ["ÉCOLE", "école", prose(2, 30_000)]
    fingerprints = list(map(plain_fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = (
        pair
        for pair in pairs
        if hamming_distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= 3
    )
    expected = compute_reference_components(range(len(texts)), similar_pairs)

    results = collect_sorted_by_id(
        find_near_duplicate_groups(
            add_conflicting_columns(make_documents_from_texts(spark, texts))
        )
    )
    assert [row["fingerprint"] % 2**64 for row in results] == fingerprints
    assert {row["doc_id"]: row["component_id"] for row in results} == expected
    assert len(set(expected.values())) < len(set(fingerprints))
    assert max(row["group_size"] for row in results) == 41


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, prose(1)),
        (2, prose(1).upper()),
        (None, prose(1)),
        (4, prose(2)),
        (4, prose(2)),
    ]
    rows += [(4, prose(3)), (None, prose(4)), (None, prose(4)), (6, None), (7, " ")]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row["doc_id"], row["text"]) for row in deduplicated_df.collect()]
    assert sorted(actual, key=rows.index) == [rows[i] for i in (1, 3, 5, 6, 8)]


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_groups(make_documents_from_texts(spark, [])).collect() == []
    )
