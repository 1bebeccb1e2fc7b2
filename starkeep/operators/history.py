"""Audit and repair a stored SCD Type 2 history, without assuming it is consistent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    max_by,
    struct,
    when,
)

from starkeep.functions.compare import any_null, any_of, overrides_from_struct, state
from starkeep.functions.dates import (
    version_end_columns,
    exclusive_end_date,
    is_current,
    open_end_date,
)
from starkeep.operators.relational import lookup_join
from starkeep.operators.sequences import Sequences
from starkeep.spec import END_DATE, IS_CURRENT, START_DATE, Type2Dimension

SURVIVING_KEY = "kept_key"


def audit(dimension: DataFrame, spec: Type2Dimension) -> DataFrame:
    """Return the members with an invalid history, with a count for each type of violation.

    A valid history has exactly one current version, no null dates or flags, current flags that
    agree with the end dates, and no gaps or overlaps between consecutive versions.
    """
    versions = dimension.select(
        *spec.keys,
        *spec.version_order,
        END_DATE,
        IS_CURRENT,
        (~any_null([START_DATE, END_DATE])).alias("_dated"),
    )
    # Versions with null dates sort first, so a dated version is never followed by an undated one.
    ordered = Sequences.of(versions, spec.keys, ["_dated", *spec.version_order])
    gap_days = when(
        col("_dated"), datediff("_next_start", exclusive_end_date(spec.end_date))
    )
    violations = {
        "incomplete_versions": any_null([START_DATE, END_DATE, IS_CURRENT]),
        "flag_conflicts": col(IS_CURRENT) != (col(END_DATE) == open_end_date()),
        "overlap_count": gap_days < 0,
        "gap_count": gap_days > 0,
    }
    return (
        ordered.with_next("_next_start", col(START_DATE))
        .rows.groupBy(*spec.keys)
        .agg(
            count("*").alias("versions"),
            count_if(IS_CURRENT).alias("current_versions"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .where(
            (col("current_versions") != 1)
            | any_of(col(name) > 0 for name in violations)
        )
    )


def repair(dimension: DataFrame, spec: Type2Dimension) -> DataFrame:
    """Recompute end dates and current flags from the start dates; `repaired` marks changed rows.

    Each member's latest version becomes its only current one. A version with a null start date
    keeps its end date and is not current. All rows and keys are kept, so fact references stay valid.
    """
    ordered = Sequences.of(dimension, spec.keys, spec.version_order)
    expected = version_end_columns(col("_next_start"), spec.end_date)
    has_start_date = col(START_DATE).isNotNull()
    repaired_columns = {
        END_DATE: when(has_start_date, expected[END_DATE]).otherwise(col(END_DATE)),
        IS_CURRENT: has_start_date & expected[IS_CURRENT],
    }
    is_repaired = any_of(
        ~value.eqNullSafe(col(name)) for name, value in repaired_columns.items()
    )
    versions = ordered.with_next("_next_start", col(START_DATE)).rows
    return versions.withColumns({**repaired_columns, "repaired": is_repaired}).drop(
        "_next_start"
    )


def mark_duplicate_versions(dimension: DataFrame, spec: Type2Dimension) -> DataFrame:
    """Add `kept_key`, the first surrogate key in each contiguous run of identical versions."""
    attribute_values = state(spec.attributes)
    version_struct = struct(
        attribute_values.alias("state"), exclusive_end_date(spec.end_date).alias("stop")
    )
    is_duplicate = (col(START_DATE) <= col("_before.stop")) & (
        attribute_values == col("_before.state")
    )
    return (
        Sequences.of(dimension, spec.keys, spec.version_order)
        .with_previous("_before", version_struct)
        .with_carried(
            SURVIVING_KEY, when(~is_duplicate.eqNullSafe(True), col(spec.surrogate_key))
        )
        .rows.drop("_before")
    )


def merge_duplicate_versions(
    marked_versions: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Merge each run found by `mark_duplicate_versions` into its first version.

    The merged version takes the end date and current flag of the run's last version.
    """
    surrogate_key = spec.surrogate_key
    is_first = col(surrogate_key) == col(SURVIVING_KEY)
    last_end_values = max_by(
        struct(END_DATE, IS_CURRENT), struct(*spec.version_order)
    ).alias("_last")
    run_ends = (
        marked_versions.where(~is_first).groupBy(SURVIVING_KEY).agg(last_end_values)
    )
    runs = marked_versions.where(is_first).join(run_ends, SURVIVING_KEY, "left")
    return runs.withColumns(
        overrides_from_struct("_last", [END_DATE, IS_CURRENT])
    ).drop(SURVIVING_KEY, "_last")


def rollback_to_date(
    dimension: DataFrame, spec: Type2Dimension, day: date
) -> DataFrame:
    """Return the history as of the end of `day`; `reopened` marks versions made current again."""
    surrogate_key = spec.surrogate_key
    has_started = col(START_DATE) <= lit(day)
    latest_versions = (
        dimension.where(has_started)
        .groupBy(*spec.keys)
        .agg(F.max(struct(*spec.version_order, END_DATE)).alias("_last"))
        .select("_last.*")
    )
    is_closed_later = (exclusive_end_date(spec.end_date) > lit(day)) & (
        col(END_DATE) != open_end_date()
    )
    keys_to_reopen = latest_versions.where(is_closed_later).select(
        surrogate_key, lit(True).alias("reopened")
    )
    is_reopened = col("reopened").isNotNull()
    return (
        dimension.where(has_started | col(START_DATE).isNull())
        .join(keys_to_reopen, surrogate_key, "left")
        .withColumns(
            {
                END_DATE: when(is_reopened, open_end_date()).otherwise(col(END_DATE)),
                IS_CURRENT: is_reopened | col(IS_CURRENT),
            }
        )
        .select(*dimension.columns, is_reopened.alias("reopened"))
    )


def erase_member_columns(
    dimension: DataFrame,
    members: DataFrame,
    spec: Type2Dimension,
    columns: Sequence[str],
) -> DataFrame:
    """Set `columns` to null in every version of `members`; `erased` marks those versions."""
    keys_to_erase = (
        members.select(*spec.keys).distinct().withColumn("erased", lit(True))
    )
    is_retained = col("erased").isNull()
    masked_columns = {name: when(is_retained, col(name)) for name in columns}
    return lookup_join(dimension, keys_to_erase, spec.keys).withColumns(
        {**masked_columns, "erased": ~is_retained}
    )


def find_archivable_versions(
    dimension: DataFrame, facts: DataFrame, spec: Type2Dimension, ended_before: date
) -> DataFrame:
    """Return closed versions that ended before the given date and that no fact references."""
    expired = dimension.where(~col(IS_CURRENT) & (col(END_DATE) < lit(ended_before)))
    referenced_keys = facts.select(spec.surrogate_key).distinct()
    return expired.join(referenced_keys, spec.surrogate_key, "left_anti").select(
        *dimension.columns
    )


def add_attributes(
    dimension: DataFrame, attribute_values: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Add the non-key columns of `attribute_values`, populated for current versions only.

    `attribute_values` must have one row per member. Backfilling attributes before they are tracked
    avoids creating an unnecessary new version of every member.
    """
    new_columns = [name for name in attribute_values.columns if name not in spec.keys]
    current_values = {name: when(is_current(), col(name)) for name in new_columns}
    return lookup_join(dimension, attribute_values, spec.keys).withColumns(
        current_values
    )
