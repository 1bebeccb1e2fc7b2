from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starkeep.llm import elias_fano
from starkeep.llm.token_store import (
    ShardReader,
    read_manifest,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    make_documents_from_texts,
    prose,
    get_tokenizer_path,
)

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def get_reference_token_ids(
    tokenizer_file: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40),
    st.integers(1, 30),
)
def test_elias_fano_round_trip(values, repeats):
    values = sorted(values * repeats)
    sequence = elias_fano.EliasFanoSequence(
        elias_fano.encode(np.array(values, np.uint64))
    )
    assert sequence.select(0, len(sequence)).tolist() == values
    for start in (1, 255, 256, 257, len(values) - 1):
        assert (
            sequence.select(abs(start), abs(start) + 3).tolist()
            == values[abs(start) :][:3]
        )


def test_elias_fano_uses_about_log2_mean_gap_plus_two_bits_per_value():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert 8 * len(elias_fano.encode(offsets)) / len(offsets) < math.log2(1000) + 2.2
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode(offsets[::-1])


@pytest.mark.parametrize(
    ("name", "end_id"), [(BYTE_LEVEL_TOKENIZER_FILE, 2), ("word_bpe_49k.json", 70_000)]
)
def test_shards_contain_reference_token_ids_in_doc_id_order(
    spark, tmp_path, name, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(i, 8, "de") for i in range(3000)),
        prose(1, 60_000),
    ]
    store_dir = tmp_path / "a store"
    docs = add_conflicting_columns(make_documents_from_texts(spark, texts)).repartition(
        5
    )
    write_token_store(docs, str(store_dir), get_tokenizer_path(name), end_id)

    expected = get_reference_token_ids(name, texts, end_id)
    offsets = accumulate(map(len, expected), initial=0)
    actual = sorted(map(tuple, read_token_store(spark, str(store_dir)).collect()))
    assert actual == [
        (i, offset, len(ids), ids)
        for i, (ids, offset) in enumerate(zip(expected, offsets))
    ]

    # Simulate an orphaned shard file left behind by a failed task attempt.
    (store_dir / "shards" / "000000-lost.tokens").write_bytes(b"\xff" * 8)
    manifest = sorted(read_manifest(spark, str(store_dir)).collect())
    assert len(manifest) > 1
    shard_tokens = [
        np.fromfile(
            store_dir / "shards" / f"{shard.name}.tokens", f"<u{shard.id_bytes}"
        )
        for shard in manifest
    ]
    assert np.concatenate(shard_tokens).tolist() == [
        token_id for ids in expected for token_id in ids
    ]

    (third_doc,) = (
        ShardReader(str(store_dir), manifest[1].asDict()).documents(2, 3).to_pylist()
    )
    assert tuple(third_doc.values()) == actual[manifest[0].n_docs + 2]


def test_stores_extreme_duplicate_and_null_doc_ids(spark, tmp_path):
    doc_ids = [-(2**63), -1, 5, 5, 5, 2**63 - 1, None, None]
    docs = documents(spark, [(doc_id, "hello") for doc_id in reversed(doc_ids)])
    write_token_store(
        docs, str(tmp_path), get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), 2
    )
    results = (
        read_token_store(spark, str(tmp_path), packed=True).orderBy("start").collect()
    )
    packed_ids = np.array(
        get_reference_token_ids(BYTE_LEVEL_TOKENIZER_FILE, ["hello"], 2), "<u4"
    ).tobytes()
    assert list(map(tuple, results)) == [
        (doc_id, 2 * i, 2, packed_ids) for i, doc_id in enumerate(doc_ids)
    ]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    write_token_store(
        make_documents_from_texts(spark, []),
        str(tmp_path),
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        2,
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_from_texts(spark, ["x"]),
            str(tmp_path),
            get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
            2,
        )
