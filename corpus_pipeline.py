"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes `(spark, docs, sf_dir)` and fits any model it needs on `docs`. All but the last
preserve the schema of `docs`. Stage outputs are checkpointed as Parquet to the shared directory,
so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.llm import language, mixing, pii, queries, simhash
from starkeep.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language found in `lang`.

    Documents with a null `lang` are still classified by their text.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags, keeping all rows and updating `n_chars` where the text changes."""
    return pii.redact_personal_data(
        docs, pii.fit_span_classifier(docs), length_column="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document that contains words zero, one or two times. Copies share the same id."""
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` per row (none for null text), with digests of the ids and decoded text."""
    return queries.encode_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`. An empty table gives an empty result."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
