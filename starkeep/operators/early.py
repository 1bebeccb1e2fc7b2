"""Handle early-arriving facts, which are staged before a dimension member they reference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from starkeep.functions.compare import all_not_null, overrides_from_struct
from starkeep.functions.dates import day_of, open_end_date
from starkeep.operators.keys import KeyedRows, assign_keys
from starkeep.operators.relational import lookup_join, union_all
from starkeep.operators.staging import deduplicate_per_batch
from starkeep.spec import (
    END_DATE,
    IS_CURRENT,
    LOADED_AT,
    START_DATE,
    TIMESTAMP,
    Columns,
    Dimension,
    Fact,
    Type2Dimension,
    quoted,
)

ARRIVED_AT = "arrived_at"
INFERRED_AT = "inferred_at"
COMPLETED_AT = "completed_at"
EARLY_ROWS = "early_rows"
READY = "ready"


def get_first_arrivals(staged: DataFrame, spec: Dimension) -> DataFrame:
    """Return each member's row from the earliest batch in which its rows do not conflict."""
    members = deduplicate_per_batch(staged, spec.keys).where(~col("conflicting"))
    row_struct = struct(*staged.drop(*spec.keys).columns)
    earliest = members.groupBy(*spec.keys).agg(
        min_by(row_struct, LOADED_AT).alias("_row")
    )
    return earliest.select(*spec.keys, "_row.*").withColumnRenamed(
        LOADED_AT, ARRIVED_AT
    )


def mark_ready(
    staged: DataFrame, fact: Fact, known_members: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `ready` flag, true if every member the row references is in `known_members`.

    Each DataFrame in `known_members` must have one row per member.
    """
    df = staged.withColumn(READY, lit(True))
    for role, spec in fact.dimensions.items():
        df = lookup_join(
            df,
            known_members[role].select(*spec.keys, lit(True).alias("_known")),
            spec.keys,
        )
        df = df.withColumn(READY, col(READY) & col("_known").isNotNull()).drop("_known")
    return df


def get_member_arrival_times(
    members: DataFrame, arrivals: DataFrame, spec: Dimension
) -> DataFrame:
    """Return the distinct keys of both inputs, with `arrived_at` null for those in `members`."""
    all_keys = union_all(
        [members.select(*spec.keys), arrivals.select(*spec.keys, ARRIVED_AT)]
    )
    arrival_time = when(bool_and(isnotnull(ARRIVED_AT)), F.min(ARRIVED_AT))
    return all_keys.groupBy(*spec.keys).agg(arrival_time.alias(ARRIVED_AT))


def early_rows(
    staged: DataFrame, arrival_times: DataFrame, spec: Dimension
) -> DataFrame:
    """Return the staged facts whose member is unknown or arrived after their batch.

    `arrival_times` is the output of `get_member_arrival_times`.
    """
    arrival_times = arrival_times.withColumn("_known", lit(True))
    joined = lookup_join(
        staged.where(all_not_null(spec.keys)), arrival_times, spec.keys
    )
    is_early = isnull("_known") | (col(ARRIVED_AT) > col(LOADED_AT))
    return joined.where(is_early).select(*staged.columns)


def placeholder_columns(spec: Type2Dimension) -> Columns:
    audit_columns = {
        INFERRED_AT: TIMESTAMP,
        EARLY_ROWS: "bigint",
        COMPLETED_AT: TIMESTAMP,
    }
    return {
        **spec.business_key,
        **spec.primary_key,
        **audit_columns,
        **spec.member_columns,
    }


def build_placeholders(
    early_facts: DataFrame,
    pending: DataFrame,
    arrivals: DataFrame,
    spec: Type2Dimension,
    max_key: int,
) -> KeyedRows:
    """Build one placeholder per member in `early_facts` or still `pending` from an earlier load.

    Pending placeholders keep their surrogate keys. Placeholders that match a member in `arrivals`
    are completed with its attributes.
    """
    surrogate_key = spec.surrogate_key
    early_references = early_facts.select(*spec.keys, col(LOADED_AT).alias(INFERRED_AT))
    placeholders = (
        union_all([pending, early_references.withColumn(EARLY_ROWS, lit(1))])
        .groupBy(*spec.keys)
        .agg(
            F.max(surrogate_key).alias(surrogate_key),
            F.min(INFERRED_AT).alias(INFERRED_AT),
            F.sum(EARLY_ROWS).alias(EARLY_ROWS),
        )
        .join(arrivals.withColumnRenamed(ARRIVED_AT, COMPLETED_AT), spec.keys, "left")
    )
    is_new = f"{quoted(surrogate_key)} IS NULL"
    placeholders, new_max_key = assign_keys(
        placeholders, surrogate_key, [INFERRED_AT, *spec.keys], max_key, is_new
    )
    return KeyedRows(placeholders.select(*placeholder_columns(spec)), new_max_key)


def upsert_placeholders(
    dimension: DataFrame, placeholders: DataFrame, spec: Type2Dimension, max_key: int
) -> DataFrame:
    """Update existing placeholders in place and insert those with keys above `max_key`."""
    surrogate_key = spec.surrogate_key
    attribute_names = spec.attribute_names
    is_new = col(surrogate_key) > max_key
    updates = placeholders.where(~is_new).select(
        surrogate_key, struct(*attribute_names).alias("_values")
    )
    updated = dimension.join(updates, surrogate_key, "left").withColumns(
        overrides_from_struct("_values", attribute_names)
    )
    inserts = placeholders.where(is_new).withColumns(
        {
            START_DATE: day_of(INFERRED_AT),
            END_DATE: open_end_date(),
            IS_CURRENT: lit(True),
        }
    )
    return union_all(
        [updated.select(*dimension.columns), inserts.select(*spec.columns)]
    )
