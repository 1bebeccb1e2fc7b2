"""Report queries that run each operator on a corpus directory with its production settings.

A corpus directory contains `documents.parquet`, `labels.parquet` and `embeddings.parquet`.
Tokenizer files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
variable.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
)

from starkeep.llm import (
    bpe,
    language,
    licenses,
    mixing,
    pii,
    search,
    simhash,
    token_store,
)
from starkeep.llm.pii_finders import BASE_PII_KINDS
from starkeep.llm.quality_classifier import classify_quality
from starkeep.llm.quality_rules import evaluate_quality
from starkeep.session import new_scratch_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2.0)
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=3)
END_OF_DOCUMENT_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the weakly supervised filter."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability"),
        array_join("objections", ",").alias("objections"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to shared scratch space, then read it back and summarize each document."""
    store_path = new_scratch_path(spark, "tokens")
    tokenizer_path = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_store.write_token_store(
        read_corpus_table(spark, data_dir),
        store_path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    stored_df = token_store.read_token_store(spark, store_path, packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a digest of those spans, and all spans."""
    docs = read_corpus_table(spark, data_dir)
    pii_df = pii.find_personal_data(docs, pii.fit_span_classifier(docs))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS),
        sha2(pii.format_spans_by_kind(base_spans), 256).alias("base_sha256"),
        pii.format_spans_by_kind(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels for evaluation."""
    is_held_out = _assign_fold(3) == 1
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scored_df = classify_quality(read_corpus_table(spark, data_dir), train_labels)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 50th vector's top five neighbors by inner product, using 8 fractional bits."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding"), 256).alias("vector")
    )
    return search.top_inner_products(
        vectors.where(col("vec_id") % 50 == 0), vectors, k=5
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares and the restriction level of the strictest."""
    licenses_df = licenses.scan_licenses(
        read_corpus_table(spark, data_dir), licenses.build_license_catalog(spark)
    )
    return licenses_df.withColumn("licenses", array_join("licenses", ","))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return encode_with_digests(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `token_ids` for each row, with SHA-256 digests for verification."""
    ranks_path = _resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    vocabulary = bpe.Vocabulary.from_rank_file(ranks_path)
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_ids_sha256, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _ids_sha256(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 digest of each list, serialized as little-endian 32-bit integers."""
    packed_ids = (ids.values.to_numpy().astype("<u4") for ids in lists)
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in packed_ids], pa.string()
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
