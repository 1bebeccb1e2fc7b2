"""Digest-based license detection: canonicalize texts, hash them and join to a license catalog.

Canonicalization follows the SPDX matching guidelines. Only entire texts match, never substrings.
Because a notice is usually embedded in a longer document, each paragraph and each line is also
looked up separately.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from starkeep.llm import known_licenses
from starkeep.llm.expressions import nested_literal, document_text
from starkeep.operators.relational import broadcast_if_small, lookup_join
from starkeep.session import checkpointed

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    " & ": " and ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}\n]"
_COPYRIGHT_MARKER_PATTERN = (
    r"(?:copyright:? *+(?:\(c\)|[©<\[]|[0-9]{4})|(?:\(c\)|©) *+[0-9]{4})"
)
# "All rights reserved" is a notice in itself, so it is preserved even on a copyright line.
_COPYRIGHT_LINE_PATTERN = rf"{_COPYRIGHT_MARKER_PATTERN}.*?(?=all rights reserved|$)"
_LIST_MARKER_PATTERN = r"\(?(?:[0-9]{1,2}|[a-h]|i{1,3})[.)](?= )"
_LINE_PREFIX_PATTERN = rf"(?md)^[{_NON_ALPHANUMERIC_PATTERN}&&[^(©]]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})"


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 of the canonical text, ignoring formatting and spelling variants."""
    return sha2(_join_lines(_canonicalize_lines(text)), 256)


def build_license_catalog(
    spark: SparkSession, extra_df: DataFrame | None = None
) -> DataFrame:
    """Build a lookup table of `digest`, `license` and `category` for the known licenses.

    `extra_df` adds rows of `license`, `category` and `text`, such as the full SPDX list.
    """
    licenses, texts = zip(*known_licenses.iter_license_texts(), strict=True)
    texts_df = spark.createDataFrame(pa.table({"license": licenses, "text": texts}))
    digest_map = nested_literal(known_licenses.LONG_TEXT_DIGESTS, "map<string,string>")
    precomputed_df = spark.range(1).select(
        explode(digest_map).alias("license", "digest")
    )
    category_by_license = {
        license_id: category
        for category, ids in known_licenses.CATEGORIES.items()
        for license_id in ids
    }

    digest = canonical_digest(col("text")).alias("digest")
    catalog = texts_df.select("license", digest).unionByName(precomputed_df)
    catalog = catalog.withColumn(
        "category",
        nested_literal(category_by_license, "map<string,string>")[col("license")],
    )
    if extra_df is not None:
        catalog = catalog.unionByName(extra_df.select("license", digest, "category"))
    return checkpointed(catalog.where(col("digest") != sha2(lit(""), 256)).distinct())


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each document, paragraph and line against a catalog from `build_license_catalog`.

    - `digest`: the canonical digest of the entire text
    - `is_license`: whether the entire text is a known license or notice
    - `licenses`: that license, or else all licenses matched by paragraphs and lines, sorted
    - `category`: their most restrictive category (unlisted categories rank highest); null if none

    Returns one row per `doc_id` and `digest`, so duplicate rows are reported once; null ids are
    kept. Null and empty texts have no license, and an empty table produces an empty result. The
    catalog is broadcast if its measured size is small; then only one narrow row per document is
    shuffled.
    """
    canonical_df = docs.select(
        "doc_id", _canonicalize_lines(document_text()).alias("lines")
    )
    full_text = _join_lines(col("lines"))
    segments = array_union(
        split("lines", "\n"), transform(split("lines", "\n\n"), _join_lines)
    )
    # The first probe is a null placeholder for the full text.
    probes = concat(array(lit(None).cast("string")), segments)
    probes_df = (
        canonical_df.select(
            "doc_id", sha2(full_text, 256).alias("digest"), probes.alias("probes")
        )
        .select("doc_id", "digest", explode_outer("probes").alias("part"))
        .select(
            "doc_id", "digest", coalesce(sha2("part", 256), "digest").alias("probe")
        )
    )
    lookup_df = broadcast_if_small(
        catalog.select(col("digest").alias("probe"), "license", "category")
    )
    is_full_text = col("probe") == col("digest")
    is_match = col("license").isNotNull()
    match = struct("license", "category")
    matches_df = (
        lookup_join(probes_df, lookup_df, ["probe"])
        .where(is_full_text | is_match)
        .groupBy("doc_id", "digest")
        .agg(
            collect_set(when(is_match & is_full_text, match)).alias("as_a_whole"),
            collect_set(when(is_match, match)).alias("in_part"),
        )
    )
    is_license = size("as_a_whole") > 0
    matches = when(is_license, col("as_a_whole")).otherwise(col("in_part"))
    category_order = lit(list(known_licenses.CATEGORIES))
    categories = sort_array(matches["category"])
    ranked_categories = array_union(
        array_intersect(category_order, categories), categories
    )
    return matches_df.select(
        "doc_id",
        "digest",
        is_license.alias("is_license"),
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        try_element_at(ranked_categories, lit(-1)).alias("category"),
    )


def _canonicalize_lines(text: Column) -> Column:
    """Normalize lines to lowercase alphanumerics, removing copyright lines and list markers."""
    text = regexp_replace(lower(text), _LINE_PREFIX_PATTERN, "")
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(spelling), lit(canonical))
    # Most removed characters are spaces, which a literal replace strips much faster than a regex.
    return regexp_replace(replace(text, lit(" ")), f"{_NON_ALPHANUMERIC_PATTERN}+", "")


def _join_lines(lines: Column) -> Column:
    return replace(lines, lit("\n"))
