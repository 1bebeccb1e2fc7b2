from __future__ import annotations

import random
import string
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm import bpe
from starkeep.llm.chunks import SPLIT_PATTERN, split_into_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    make_documents_from_texts,
    get_executed_plan,
    prose,
    get_tokenizer_path,
)

EDGE_CASE_CHARS = "ast'l  \n\t\r\x0b\x1c1.-é \u0085 　—漢😀\U0001e6c0"


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_rank_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def assert_round_trip(
    spark, vocabulary: bpe.Vocabulary, texts: list, **options
) -> None:
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = bpe.encode(
        add_conflicting_columns(make_documents_from_texts(spark, texts)).coalesce(2),
        vocabulary,
        **options,
    )
    for row, text in zip(
        collect_sorted_by_id(bpe.decode(encoded_df, vocabulary)), texts, strict=True
    ):
        assert row["token_ids"] == reference_encoding.encode_ordinary(text or "")
        assert row["decoded"] == (text or "").encode()


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(EDGE_CASE_CHARS, k=40)) for _ in range(150)]


@settings(max_examples=500)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=4))
def test_chunking_preserves_split_pattern_matches(texts):
    chunks = split_into_chunks(pa.array(["sliced away", *texts])[1:])
    distinct_chunks = chunks.distinct.to_pylist()
    for text, (start, stop) in zip(texts, pairwise(chunks.first), strict=True):
        chunk_matches = (
            regex.findall(SPLIT_PATTERN, distinct_chunks[i])
            for i in chunks.sequence[start:stop]
        )
        assert [
            match for matches in chunk_matches for match in matches
        ] == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("max_common_words", [0, 20, 500_000])
def test_token_ids_match_tiktoken_for_any_max_common_words(
    spark, vocabulary, max_common_words
):
    repeated_chars = " ".join(
        char * count for char in "a0.=é" for count in range(1, 20)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        repeated_chars,
        *generate_edge_case_texts(),
        *(prose(1, 300, lang) for lang in ("en", "de", "ru")),
    ]
    assert_round_trip(spark, vocabulary, texts, max_common_words=max_common_words)


def test_encodes_very_long_texts_and_words_without_truncation(spark, vocabulary):
    long_word = "".join(random.Random(1).choices(string.ascii_lowercase, k=2000))
    assert_round_trip(
        spark, vocabulary, [prose(1, 50_000), "a" * 100_001, " " * 9000, long_word]
    )


def test_round_trip_with_multilingual_vocabulary(spark):
    multilingual_vocabulary = bpe.Vocabulary.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    assert_round_trip(
        spark,
        multilingual_vocabulary,
        [*EDGE_CASE_TEXTS, *generate_edge_case_texts(), prose(1, 300, "ru")],
    )


def test_encode_handles_duplicates_null_ids_and_empty_input_without_shuffle(
    spark, vocabulary
):
    encoded_df = bpe.encode(
        documents(spark, [(1, "a"), (1, "a"), (None, "a")]), vocabulary
    )
    assert list(map(tuple, collect_sorted_by_id(encoded_df))) == [
        (1, [64]),
        (1, [64]),
        (None, [64]),
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert bpe.encode(make_documents_from_texts(spark, []), vocabulary).collect() == []


def test_rank_map_is_not_printed_in_plan_or_projected_into_rows(spark, vocabulary):
    encoded_df = bpe.encode(make_documents_from_texts(spark, ["a"]), vocabulary)
    assert len(get_executed_plan(encoded_df)) < 20_000
    assert " AS ranks#" not in get_executed_plan(
        bpe.decode(encoded_df, vocabulary).where("size(token_ids) > 0")
    )


def test_decode_maps_unknown_ids_to_replacement_character(spark, vocabulary):
    encoded_df = spark.sql(
        "VALUES (1, array(64, 99999, -1, NULL)), (2, NULL) AS t(doc_id, token_ids)"
    )
    actual = [
        row["decoded"]
        for row in collect_sorted_by_id(bpe.decode(encoded_df, vocabulary))
    ]
    assert actual == ["a���".encode(), None]


def test_vocabulary_rejects_invalid_bpe_ranks():
    with pytest.raises(ValueError, match="not BPE ranks"):
        bpe.Vocabulary([*(bytes([byte]) for byte in range(256)), b"abc", b"ab"])
