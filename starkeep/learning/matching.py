"""Probabilistic record linkage for known people who appear under a new id.

Implements the model of Fellegi and Sunter, "A Theory for Record Linkage" (1969), which needs no
labelled pairs. Staged rows with known ids estimate how often each field agrees with a person's own
history, and the number of people who share a value estimates the probability of chance agreement.

A block is the set of people with a version that agrees with a record on a given set of fields. All
members of a block are equally likely matches, so records are joined to blocks and their sizes,
never to individual members. No block is dropped, however common its name or email address is;
large blocks simply provide weak evidence.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_set,
    exists,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from starkeep.functions.compare import all_not_null
from starkeep.functions.text import normalize_for_matching
from starkeep.operators.identity import find_one_edit_pairs
from starkeep.operators.relational import lookup_join, union_all
from starkeep.session import checkpointed, run_concurrently

AGREEMENT_LEVELS = ("different", "similar", "same")
AGREEMENT_COLUMNS = ("name_agreement", "city_agreement", "email_agreement")

# Every combination of fields on which a record and a version may agree.
_BLOCKING_RULES = [
    [*name, *city, *email]
    for name, city, email in product(
        [["name"], []], [["city"], []], [["email"], ["mailbox"], []]
    )
    if name or city or email
]
# Per agreement column, the fields whose block sizes give value frequency at `similar` and `same`.
_AGREEMENT_FIELDS = dict(
    zip(
        AGREEMENT_COLUMNS,
        [("name",) * 2, ("city",) * 2, ("mailbox", "email")],
        strict=True,
    )
)


def match_new_records(records: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Find the most likely known person, if any, for each record whose `key` is not in `versions`.

    Both tables have `full_name`, `city` and `email`; `records` has one row per key. Returns `key`,
    `matched_<key>`, each field's agreement level with that person's closest version, `lookalikes`
    (the number of equally good candidates) and `match_score` (the match probability, given even
    prior odds that the person is known). Ids are only used to break ties: the lowest is chosen.

    Names are compared with their words sorted alphabetically, and are similar at edit distance 1.
    Email addresses are similar if their local parts (before the `@`) are equal.
    """
    known_keys = versions.select(key).distinct().withColumn("is_known", lit(True))
    records, versions = run_concurrently(
        records.sparkSession,
        lambda: checkpointed(
            _build_profiles(records, key).join(known_keys, key, "left")
        ),
        lambda: checkpointed(_build_profiles(versions, key).distinct()),
    )
    matches = checkpointed(_find_block_matches(records, versions, key))
    num_examples = records.where("is_known").count()
    num_people = versions.select(key).distinct().count()
    odds = _fit_match_odds(
        matches.where("is_known"), key, num_examples, max(num_people, 1)
    )

    is_new = isnull("is_known")
    score = odds / (1 + odds * col("lookalikes"))
    match_result = struct(
        col("candidate").alias(f"matched_{key}"),
        *(
            lit(list(AGREEMENT_LEVELS))[col(field)].alias(field)
            for field in AGREEMENT_COLUMNS
        ),
        "lookalikes",
        score.alias("match_score"),
    )
    sort_key = struct(
        -score, *(-col(field) for field in AGREEMENT_COLUMNS), "candidate"
    )
    best_matches = (
        _drop_dominated_matches(matches.where(is_new), key)
        .groupBy(key)
        .agg(min_by(match_result, sort_key))
    )
    return (
        records.where(is_new)
        .join(best_matches.toDF(key, "_best"), key, "left")
        .select(key, "_best.*")
        .fillna({"match_score": 0.0})
    )


def _build_profiles(df: DataFrame, key: str) -> DataFrame:
    words = array_remove(split(normalize_for_matching("full_name"), "[ ,]"), "")
    name = normalize_for_matching(array_join(sort_array(words), " "))
    mailbox = normalize_for_matching(substring_index("email", "@", 1))
    fields = [
        name,
        normalize_for_matching("city"),
        normalize_for_matching("email"),
        mailbox,
    ]
    return df.select(key, *fields).toDF(key, "name", "city", "email", "mailbox")


def _find_block_matches(records: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Join each record to every block that it matches.

    Each row has a lower bound on each field's agreement (an index into `AGREEMENT_LEVELS`), the
    block's size as `lookalikes`, its lowest id as `candidate`, and `own`: 1 if the block contains
    the record's own id. `<field>_holders` is the size of the record's block on that field alone.
    """
    members = _assign_blocks(versions).select("block", key).distinct()
    blocks = members.groupBy("block").agg(
        F.min(key).alias("candidate"), F.count("*").alias("lookalikes")
    )

    def is_blocked_on(field: str) -> Column:
        return col("blocking").isin(
            [i for i, rule in enumerate(_BLOCKING_RULES) if field in rule]
        )

    def agreement_level(is_same: Column, is_similar: Column) -> Column:
        return when(is_same, 2).when(is_similar, 1).otherwise(0)

    def value_frequency(field: str) -> Column:
        block_size = when(
            col("blocking") == _BLOCKING_RULES.index([field]), col("lookalikes")
        )
        partition_cols = [key, "respelling"] if field == "name" else [key]
        return (
            F.max(block_size)
            .over(Window.partitionBy(*partition_cols))
            .alias(f"{field}_holders")
        )

    probes = _assign_blocks(_expand_name_variants(records, versions))
    # A record's variants differ only in name, so shuffle the name's hash instead of the strings.
    variant_hash = when(col("respelled"), xxhash64("name")).alias("respelling")
    probes = probes.where(is_blocked_on("name") | ~col("respelled"))
    probes = probes.select(key, "is_known", "blocking", "block", variant_hash)
    # Spark's size estimate ignores the explode into blocks, so hint a merge join to avoid a broadcast.
    matches = lookup_join(probes, blocks.hint("merge"), ["block"], "inner")
    matches = lookup_join(
        matches, members.withColumn("own", lit(1)).hint("merge"), ["block", key]
    )
    return matches.repartition(key).select(
        *(key, "is_known", "candidate", "lookalikes"),
        *map(value_frequency, ("name", "city", "email", "mailbox")),
        zeroifnull("own").alias("own"),
        agreement_level(
            is_blocked_on("name") & isnull("respelling"), is_blocked_on("name")
        ).alias("name_agreement"),
        agreement_level(is_blocked_on("city"), lit(False)).alias("city_agreement"),
        agreement_level(is_blocked_on("email"), is_blocked_on("mailbox")).alias(
            "email_agreement"
        ),
    )


def _drop_dominated_matches(matches: DataFrame, key: str) -> DataFrame:
    """Keep each record's Pareto-optimal matches, whose agreement levels are therefore exact.

    Matches on city alone are dropped, as they are too weak to identify a candidate.
    """
    agreement = struct(*AGREEMENT_COLUMNS)

    def dominates(other: Column) -> Column:
        return least(*(other[field] >= col(field) for field in AGREEMENT_COLUMNS)) & (
            other != agreement
        )

    candidates = matches.where("name_agreement + email_agreement > 0")
    all_agreements = collect_set(agreement).over(Window.partitionBy(key))
    return candidates.withColumn("_rivals", all_agreements).where(
        ~exists("_rivals", dominates)
    )


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per profile and blocking rule whose fields are all non-null.

    `blocking` is the index of the rule, and `block` is the hash of that index and the field values.
    """
    hashes = (
        when(all_not_null(fields), xxhash64(lit(rule_index), *fields))
        for rule_index, fields in enumerate(_BLOCKING_RULES)
    )
    exploded = profiles.select(
        "*", posexplode(array(*hashes)).alias("blocking", "block")
    )
    return exploded.where(isnotnull("block"))


def _expand_name_variants(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each record plus a `respelled` copy for every observed name at edit distance 1."""
    names = union_all([records, versions]).select("name").dropna().distinct()
    names = checkpointed(names.withColumn("spelling", monotonically_increasing_id()))
    pairs = find_one_edit_pairs(names, "spelling", "name")
    symmetric_pairs = array(array("name", "other_name"), array("other_name", "name"))
    similar_names = pairs.select(explode(symmetric_pairs)).selectExpr(
        "col[0] AS name", "col[1] AS similar"
    )
    variants = lookup_join(records, similar_names, ["name"], "inner")
    variants = variants.withColumns({"name": col("similar"), "respelled": lit(True)})
    return records.withColumn("respelled", lit(False)).unionByName(
        variants.drop("similar")
    )


def _fit_match_odds(
    matches: DataFrame, key: str, num_examples: int, num_people: int
) -> Column:
    """Estimate the odds that a candidate is a true match, from `num_examples` known ids' matches."""
    class_conditions = {
        "own": col("own") == 1,
        "stranger": col("lookalikes") > col("own"),
    }
    max_levels = matches.groupBy(key).agg(
        *(
            F.max(when(condition, col(field)).otherwise(0)).alias(
                f"{match_class}_{field}"
            )
            for (match_class, condition), field in product(
                class_conditions.items(), AGREEMENT_COLUMNS
            )
        )
    )
    pattern_counts = max_levels.groupBy(max_levels.columns[1:]).count().collect()

    def smoothed_rate(match_class: str, field: str, level: int) -> float:
        """Return the rate of an agreement level, with add-one smoothing so that it is never zero."""
        level_counts = [
            (row[f"{match_class}_{field}"], row["count"]) for row in pattern_counts
        ]
        level_counts.append((0, num_examples - sum(count for _, count in level_counts)))
        return (
            1 + sum(count for observed, count in level_counts if observed == level)
        ) / (num_examples + len(AGREEMENT_LEVELS))

    odds = lit(1 / num_people)
    for field in AGREEMENT_COLUMNS:
        likelihood_ratios = [lit(smoothed_rate("own", field, 0))]
        for level, source_field in enumerate(_AGREEMENT_FIELDS[field], start=1):
            # Even a value that is unique so far has a small probability of agreeing by chance.
            chance_matches = (
                col(f"{source_field}_holders")
                - 1
                + smoothed_rate("stranger", field, level)
            )
            likelihood_ratios.append(
                smoothed_rate("own", field, level) * num_people / chance_matches
            )
        odds *= array(*likelihood_ratios)[col(field)]
    return odds
