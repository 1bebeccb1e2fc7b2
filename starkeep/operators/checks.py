"""Data quality checks that return violations of constraints Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from starkeep.functions.compare import (
    any_null,
    fingerprint,
    all_not_null,
    exceeds_max_length,
)
from starkeep.functions.money import MONEY_SUM_TYPE, total
from starkeep.functions.text import normalize_text
from starkeep.operators.relational import (
    broadcast_if_small,
    reduce_in_balanced_partitions,
    lookup_join,
    union_all,
)
from starkeep.operators.staging import filter_by_load_times, get_load_times
from starkeep.session import checkpointed
from starkeep.spec import LOADED_AT, Fact


def find_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which any of `columns` is null."""
    return df.where(any_null(columns))


def count_nulls(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each batch and column."""
    null_counts = (count_if(col(name).isNull()).alias(name) for name in columns)
    return (
        staged.groupBy(LOADED_AT)
        .agg(count("*").alias("staged_rows"), *null_counts)
        .unpivot([LOADED_AT, "staged_rows"], list(columns), "column_name", "null_rows")
        .select("column_name", LOADED_AT, "staged_rows", "null_rows")
        .withColumn("passed", col("null_rows") == 0)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys, flagged as `conflicting` if their rows differ."""

    def count_duplicates(keyed_df: DataFrame) -> DataFrame:
        return (
            keyed_df.groupBy(*df.columns)
            .agg(count("*").alias("_copies"))
            .groupBy(*keys)
            .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
            .where(col("row_count") > 1)
        )

    duplicates = reduce_in_balanced_partitions(
        df.where(all_not_null(keys)), keys, count_duplicates
    )
    return duplicates.withColumn("conflicting", col("distinct_rows") > 1)


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], id_columns: Iterable[Column | str]
) -> DataFrame:
    """Return one row per string that exceeds its column's maximum length in code points."""
    length_structs = (
        struct(
            lit(name).alias("column_name"),
            lit(max_length).alias("declared_width"),
            length(name).alias("actual_length"),
        )
        for name, max_length in max_lengths.items()
    )
    return (
        df.where(exceeds_max_length(max_lengths))
        .select(*id_columns, inline(array(*length_structs)))
        .where(col("actual_length") > col("declared_width"))
    )


def find_orphans(
    df: DataFrame, parent: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `parent` on `join_keys`. Null keys are not violations."""
    return df.where(all_not_null(join_keys)).join(
        parent.select(*join_keys), list(join_keys), "left_anti"
    )


def find_foreign_key_violations(
    facts: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact and foreign key that matches no current or historical dimension row."""
    return union_all(
        find_orphans(facts, dimensions[role], list(spec.primary_key)).unpivot(
            fact.surrogate_key, list(spec.primary_key), "column_name", "missing_key"
        )
        for role, spec in fact.dimensions.items()
    )


def count_duplicate_facts_per_day(facts: DataFrame, fact: Fact) -> DataFrame:
    """Return the count, total amount and id range of surplus facts for each date with duplicates.

    Facts are duplicates if only their id differs; all but the lowest id in a group are surplus.
    Only the rare groups of three or more need a join back to the facts, for their second-lowest id.
    """
    surrogate_key = fact.surrogate_key
    surplus_count = col("_extra")
    dedup_columns = [*fact.foreign_keys, fact.date, fact.quantity, fact.amount]
    duplicate_groups = checkpointed(
        facts.groupBy(*dedup_columns)
        .agg(
            (count("*") - 1).alias("_extra"),
            F.min(surrogate_key).alias("_original"),
            F.max(surrogate_key).alias(surrogate_key),
        )
        .where(surplus_count > 0)
    )
    large_groups = broadcast_if_small(
        duplicate_groups.where(surplus_count > 1).select(*dedup_columns, "_original")
    )
    large_group_facts = lookup_join(
        facts, large_groups, dedup_columns, "inner", nulls_match=True
    )
    surplus_ids = large_group_facts.where(col(surrogate_key) > col("_original")).select(
        fact.date, surrogate_key
    )
    daily_surplus = (
        union_all([duplicate_groups, surplus_ids])
        .groupBy(fact.date)
        .agg(
            total(surplus_count).alias("surplus_rows"),
            total(col(fact.amount) * surplus_count, MONEY_SUM_TYPE).alias(
                "surplus_amount"
            ),
            F.min(surrogate_key).alias("first_surplus_id"),
            F.max(surrogate_key).alias("last_surplus_id"),
        )
    )
    daily_counts = facts.groupBy(fact.date).agg(count("*").alias("fact_rows"))
    return lookup_join(
        daily_counts, daily_surplus, [fact.date], "inner", nulls_match=True
    )


def find_duplicate_loads(facts: DataFrame, fact: Fact) -> DataFrame:
    """Find loads with the same facts and multiplicities as an earlier load, ignoring ids.

    Returns `loaded_at`, `repeat_of` (the earliest match), `removed_rows` and `removed_amount`.
    All loads are fingerprinted in one pass. Only loads with matching fingerprints are rescanned for
    an exact row-level comparison. Facts with a null load time are ignored.
    """
    dedup_columns = [*fact.foreign_keys, fact.date, fact.quantity, fact.amount]
    fingerprint_window = Window.partitionBy("fingerprint")
    candidates = checkpointed(
        facts.where(isnotnull(LOADED_AT))
        .groupBy(LOADED_AT)
        .agg(
            fingerprint(dedup_columns).alias("fingerprint"),
            count("*").alias("removed_rows"),
            total(fact.amount, MONEY_SUM_TYPE).alias("removed_amount"),
        )
        .withColumns(
            {
                "repeat_of": F.min(LOADED_AT).over(fingerprint_window),
                "loads": count("*").over(fingerprint_window),
            }
        )
        .where("loads > 1")
    )
    row_counts = (
        filter_by_load_times(facts, *get_load_times(candidates))
        .groupBy(LOADED_AT, *dedup_columns)
        .count()
    )
    later_loads = candidates.where(col(LOADED_AT) > col("repeat_of"))
    original_counts = row_counts.withColumnRenamed(LOADED_AT, "repeat_of")
    later_counts = lookup_join(
        row_counts, later_loads.select(LOADED_AT, "repeat_of"), [LOADED_AT], "inner"
    )
    mismatches = lookup_join(
        later_counts,
        original_counts,
        original_counts.columns,
        "left_anti",
        nulls_match=True,
    )
    duplicate_loads = later_loads.join(
        mismatches.select(LOADED_AT).distinct(), LOADED_AT, "left_anti"
    )
    return duplicate_loads.select(
        LOADED_AT, "repeat_of", "removed_rows", "removed_amount"
    )


def profile_text_columns(staged: DataFrame) -> DataFrame:
    """Return null, blank, padded and distinct counts and max length per batch and string column."""
    string_columns = [
        name for name, data_type in staged.dtypes if data_type == "string"
    ]
    value, row_count = col("value"), col("count")
    is_blank = trim(value) == ""
    return (
        staged.unpivot(LOADED_AT, string_columns, "column_name", "value")
        .groupBy(LOADED_AT, "column_name", "value")
        .count()
        .groupBy(LOADED_AT, "column_name")
        .agg(
            total(row_count).alias("staged_rows"),
            total(when(value.isNull(), row_count)).alias("null_rows"),
            total(when(is_blank, row_count)).alias("blank_rows"),
            total(when(~is_blank & (trim(value) != value), row_count)).alias(
                "padded_rows"
            ),
            count(value).alias("distinct_raw"),
            count_distinct(normalize_text("value")).alias("distinct_compared"),
            F.max(length(value)).alias("max_length"),
        )
    )
