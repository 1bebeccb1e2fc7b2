"""Validate sample corpus reports against SQL, brute force, reference libraries or held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from starkeep.llm import queries
from starkeep.plans.definitions import read_sql_definition
from tests.llm.corpus import collect_sorted_by_id, split_words
from tests.llm.test_pii import BASELINE_RULES, base_spans
from tests.llm.test_quality import base_counts
from tests.llm.test_simhash import (
    hamming_distance,
    plain_fingerprint,
    compute_reference_components,
)
from tests.llm.test_token_store import (
    BYTE_LEVEL_TOKENIZER_FILE,
    get_reference_token_ids,
)
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="module")
def quality(folder) -> dict[int, int]:
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return {
        row["doc_id"]: row["quality"] for row in labels if row["quality"] is not None
    }


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def fold(doc: dict, n_folds: int) -> int:
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


def test_quality_rules_agree_with_held_out_labels(spark, folder, docs, quality):
    results = collect_sorted_by_id(queries.quality_verdicts(spark, folder))
    assert [row[1:6] for row in results] == [base_counts(doc["text"]) for doc in docs]
    labeled_rows = [
        row for row in results if row.doc_id in quality and not row.base_failed
    ]
    assert np.mean([row.kept for row in labeled_rows if quality[row.doc_id]]) >= 0.99
    assert np.mean([row.kept for row in labeled_rows if not quality[row.doc_id]]) <= 0.1


def test_source_mix_is_150_percent_of_corpus_size(spark, folder, docs):
    results = collect_sorted_by_id(queries.source_mix(spark, folder))
    sizes = [len(split_words(doc["text"])) for doc in docs]
    assert [row["size"] for row in results] == sizes
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in results)
    targets = {row.source: row.target for row in results}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes))
    assert sum(row.taken for row in results) == pytest.approx(
        1.5 * sum(sizes), rel=0.03
    )


def test_both_tokenizers_match_reference_token_ids(spark, folder, docs):
    expected_ids = [
        np.array(ids, "<u4")
        for ids in get_reference_token_ids(
            BYTE_LEVEL_TOKENIZER_FILE, [doc["text"] for doc in docs], 2
        )
    ]
    offsets = accumulate(map(len, expected_ids), initial=0)
    stored_rows = [
        row[1:] for row in collect_sorted_by_id(queries.stored_tokens(spark, folder))
    ]
    assert stored_rows == [
        (offset, len(ids), zlib.crc32(ids))
        for ids, offset in zip(expected_ids, offsets)
    ]

    assert [
        row[1:] for row in collect_sorted_by_id(queries.bpe_round_trip(spark, folder))
    ] == [
        (len(ids) - 1, sha256(ids[:-1]), sha256((doc["text"] or "").encode()))
        for ids, doc in zip(expected_ids, docs)
    ]


def test_near_duplicate_groups_match_brute_force(spark, folder, docs):
    fingerprints = {doc["doc_id"]: plain_fingerprint(doc["text"]) for doc in docs}
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= 3
    )
    components = compute_reference_components(fingerprints, similar_pairs)
    actual = [
        row[:3] for row in collect_sorted_by_id(queries.simhash_groups(spark, folder))
    ]
    assert actual == [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_pii_report_includes_all_baseline_spans_and_none_in_plain_prose(
    spark, folder, docs
):
    for row, doc in zip(
        collect_sorted_by_id(queries.personal_data(spark, folder)), docs, strict=True
    ):
        expected_spans = base_spans(doc["text"])
        assert row[1:6] == (
            *(expected_spans.count(f"{kind}:") for kind in BASELINE_RULES),
            sha256(expected_spans.encode()),
        )
        assert set(expected_spans.split(",")) <= {"", *row.spans.split(",")}
        assert not row.spans or any(char.isdigit() for char in doc["text"])


def test_predicts_quality_for_held_out_documents(spark, folder, docs, quality):
    results = collect_sorted_by_id(queries.quality_scores(spark, folder))
    assert [row.held_out for row in results] == [fold(doc, 3) == 1 for doc in docs]
    for label in (0, 1):
        held_out_rows = [
            row for row in results if row.held_out and quality.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_nearest_embeddings_match_sql_definition(spark, folder):
    report = queries.nearest_embeddings
    assert_matches_sql(report(spark, folder), read_sql_definition(report), folder)


def test_detects_every_license_notice(spark, folder, docs):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    lines_per_doc = ((doc["text"] or "").split("\n") for doc in docs)
    expected = [
        ",".join(sorted({notices[line] for line in lines if line in notices}))
        for lines in lines_per_doc
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_id(queries.document_licenses(spark, folder))
    ] == expected
    assert len(Counter(expected)) > len(notices)


def test_predicts_language_for_held_out_documents(spark, folder, docs):
    results = collect_sorted_by_id(queries.document_languages(spark, folder))
    assert [row.held_out for row in results] == [fold(doc, 5) == 0 for doc in docs]
    held_out_pairs = [
        (row, doc)
        for row, doc in zip(results, docs)
        if row.held_out and doc["lang"] and doc["text"]
    ]
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in held_out_pairs]) >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in results)
