from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    documents,
    prose,
    get_tokenizer_path,
)


@pytest.fixture(autouse=True)
def needs_a_tokenizer():
    get_tokenizer_path("byte_bpe_50k.tiktoken")


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, prose(i, 80), "en", f"source{i % 3}") for i in range(30)]
    # The email address is synthetic test data.
    pii_row = (30, f"{prose(30, 80)} jo@example.com", None, "source0")
    dropped_rows = [
        (31, "1234 !!!", "en", "source0"),
        (32, None, "en", None),
        (33, clean_rows[3][1].upper(), "en", None),
    ]
    docs = documents(spark, [*clean_rows, pii_row, *dropped_rows]).withColumn(
        "n_chars", length("text")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    results = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(row["doc_id"] for row in results)
    assert max(copy_counts) == 30 and {copy_counts[i] for i in range(0, 31, 3)} == {2}
    assert 7 <= sum(copy_counts[i] for i in range(1, 30, 3)) <= 9

    expected_texts = [*(text for _, text, *_ in clean_rows), f"{prose(30, 80)} [EMAIL]"]
    for row in results:
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(expected_texts[row["doc_id"]].encode()).hexdigest()
        )
        assert row["n_tokens"] == len(row["token_ids"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    rows = [
        (i, text, "en" if i % 2 else None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (20, prose(1), "en", "a"),
        (20, prose(1), "en", "a"),
        (None, prose(2, 20_000), "en", "a"),
    ]
    docs = add_conflicting_columns(documents(spark, rows)).coalesce(2)
    result_df = stage(spark, docs, "unused")
    assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert {20, None} <= {row["doc_id"] for row in result_df.collect()}
    assert stage(spark, documents(spark, []), "unused").collect() == []
