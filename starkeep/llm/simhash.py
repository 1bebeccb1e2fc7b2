"""Near-duplicate detection with SimHash: similar texts have fingerprints that differ in few bits."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from starkeep.llm.anchors import find_spanning_edges
from starkeep.llm.expressions import document_text, let, words
from starkeep.llm.rows import replicate_documents, text_hash
from starkeep.llm.tasks import Batches, map_batches
from starkeep.operators.identity import connected_components
from starkeep.operators.relational import lookup_join
from starkeep.session import checkpointed

_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    Documents match if the Hamming distance between their fingerprints is at most `max_distance`.
    `tile_rows` limits how many fingerprints a task compares at a time and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 2048


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components. No matching pair is missed.

    Returns, for each row of `docs`: `doc_id`, `fingerprint` (a signed long), `component_id` (the
    smallest id in its group) and `group_size`. Null texts and texts without words have fingerprint
    0 and are matched like any other. Rows with duplicate or null ids are grouped by their text;
    `component_id` is null if every id in the group is null. Empty input gives an empty result.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    fingerprints_df = checkpointed(compute_fingerprints(docs, config.shingle_words))
    members = _group_distinct_fingerprints(fingerprints_df, config)
    groups = members.groupBy("group").agg(
        F.min("first.doc_id").alias("component_id"), F.sum("rows").alias("group_size")
    )
    group_lookup = lookup_join(
        members.select("fingerprint", "group"), groups, ["group"], "inner"
    )
    return lookup_join(fingerprints_df, group_lookup, ["fingerprint"], "inner").select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept (nulls last), with ties broken by text hash.
    """
    fingerprints_df = checkpointed(compute_fingerprints(docs, config.shingle_words))
    members = _group_distinct_fingerprints(fingerprints_df, config)
    representatives = members.groupBy("group").agg(F.min("first").alias("first"))
    copy_counts = representatives.selectExpr(
        "first.doc_id", "first.text_hash", "0 AS rows", "1 AS copies"
    )
    return replicate_documents(
        docs,
        copy_counts.union(fingerprints_df.selectExpr("doc_id", "text_hash", "1", "0")),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id`, `text_hash` and `fingerprint` for each row of `docs`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes (seed 42) of the
    text's shingles. A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by
    spaces. Repeated shingles count each time, and a text with fewer words is a single shingle.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle(word: Column, i: Column) -> Column:
            next_words = (get(tokens, i + offset) for offset in range(1, shingle_words))
            return xxhash64(concat_ws(" ", word, *next_words))

        n_shingles = greatest(size(tokens) - shingle_words + 1, lit(1))
        return transform(F.slice(tokens, 1, n_shingles), hash_shingle)

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    lowercase_text = translate(
        document_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    hashes = let(words(lowercase_text), hash_shingles).alias("hashes")
    hashed_df = docs.select(col("doc_id").cast("long"), text_hash(), hashes)
    return map_batches(
        hashed_df, add_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each text's hashes, using a histogram per byte position."""
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    fingerprints = np.empty(len(hashes), np.int64)
    for start in range(0, len(hashes), _TEXT_BATCH_SIZE):
        batch = hashes[start : start + _TEXT_BATCH_SIZE]
        hash_counts = batch.value_lengths().fill_null(0).to_numpy()
        bin_offsets = np.repeat(np.arange(len(batch)) * 256, hash_counts)
        byte_columns = (
            batch.flatten().to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8).T
        )
        histograms = (
            np.bincount(bin_offsets + values, None, len(batch) * 256)
            for values in byte_columns
        )
        bit_counts = [
            histogram.reshape(-1, 256) @ byte_to_bits for histogram in histograms
        ]
        majority = np.packbits(
            2 * np.hstack(bit_counts) > hash_counts[:, None], bitorder="little"
        )
        fingerprints[start : start + len(batch)] = majority.view("<i8")
    return pa.array(fingerprints)


def _group_distinct_fingerprints(
    fingerprints_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return each distinct `fingerprint` with its row count (`rows`), `first` row and `group`."""
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    distinct_df = checkpointed(distinct_df)
    edges = find_spanning_edges(distinct_df, config.max_distance, config.tile_rows)
    components = connected_components(edges).toDF("fingerprint", "group")
    return distinct_df.join(components, "fingerprint", "left").withColumn(
        "group", coalesce("group", "fingerprint")
    )
