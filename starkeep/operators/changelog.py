"""Build dimensions from a change log (CDC) with late, duplicate or out-of-order records.

Each record has the member's business key and full state, plus `change_id`, `changed_at` and
`is_deleted`. The latest `changed_at` takes precedence, with ties broken by the highest `change_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from starkeep.functions.compare import all_not_null, state
from starkeep.functions.dates import day_of, version_end_columns
from starkeep.operators.keys import KeyedRows, assign_keys
from starkeep.operators.relational import get_max_row_per_key, lookup_join, union_all
from starkeep.operators.sequences import Sequences
from starkeep.operators.views import get_current_members
from starkeep.session import checkpointed
from starkeep.spec import START_DATE, Attribute, Dimension, Type2Dimension

CHANGE_ID = "change_id"
CHANGED_AT = "changed_at"
IS_DELETED = "is_deleted"
LOG_ORDER = (CHANGED_AT, CHANGE_ID)


def find_deleted_members(changelog: DataFrame, spec: Dimension) -> DataFrame:
    """Return the business keys of members whose latest record is a delete."""
    latest = get_max_row_per_key(
        changelog.select(*spec.keys, *LOG_ORDER, IS_DELETED), spec.keys, LOG_ORDER
    )
    return latest.where(IS_DELETED).select(*spec.keys)


def get_current_state(
    dimension: DataFrame, changelog: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Return each non-deleted member's current version with its latest change record applied.

    A record dated before the current version's start date is stale and ignored. `change_id`
    identifies the applied record, if any.
    """
    attribute_names = spec.attribute_names
    current = get_current_members(dimension, spec, *attribute_names, START_DATE)
    latest = get_max_row_per_key(_records(changelog, spec), spec.keys, LOG_ORDER)
    latest = latest.select(
        *spec.keys, *LOG_ORDER, IS_DELETED, struct(*attribute_names).alias("_logged")
    )
    is_stale = (day_of(CHANGED_AT) < col(START_DATE)).eqNullSafe(True)
    should_apply = col(CHANGE_ID).isNotNull() & ~is_stale
    values = (
        when(should_apply, col(f"_logged.{name}")).otherwise(col(name))
        for name in attribute_names
    )
    return (
        current.join(latest, spec.keys, "full")
        .where(~(should_apply & col(IS_DELETED)))
        .select(*spec.keys, *values, when(should_apply, col(CHANGE_ID)))
        .toDF(*spec.keys, *attribute_names, CHANGE_ID)
    )


def build_daily_versions(
    records: DataFrame,
    spec: Type2Dimension,
    order_by: Sequence[str] = LOG_ORDER,
    deleted: Column | None = None,
) -> DataFrame:
    """A whole history, without surrogate keys, from the last record of each member and day.

    `order` ranks the records and begins with their time; records without a key or a time are
    skipped. Each version keeps all columns of the record that opened it.
    """
    daily = _get_latest_per_day(
        records.where(all_not_null([*spec.keys, order_by[0]])), spec, order_by
    )
    ordered = Sequences.bounded(daily, spec.keys, [START_DATE])
    versions = _collapse_unchanged_records(ordered, spec.tracked, START_DATE, deleted)
    return versions.withColumns(version_end_columns(col("_until"), spec.end_date)).drop(
        "_until"
    )


def build_history_from_log(
    changelog: DataFrame, spec: Type2Dimension, max_key: int = 0
) -> KeyedRows:
    """Build a full Type 2 dimension, tagging each version with the `change_id` that opened it."""
    versions = build_daily_versions(
        _records(changelog, spec), spec, deleted=col(IS_DELETED)
    )
    versions = versions.drop(CHANGED_AT, IS_DELETED)
    versions, new_max_key = assign_keys(
        versions, spec.surrogate_key, [*spec.keys, START_DATE], max_key
    )
    return KeyedRows(versions.select(*spec.columns, CHANGE_ID), new_max_key)


def build_validity_intervals(
    changelog: DataFrame, keys: Sequence[str], attributes: Sequence[Attribute]
) -> DataFrame:
    """Return the `valid_from` to `valid_to` intervals in which a member's `attributes` are constant.

    `valid_to` is null for an open interval. Unlike days, the number of timestamps per member is
    unbounded, so hot keys are split to handle skew.
    """
    attribute_names = [attribute.name for attribute in attributes]
    records = changelog.select(*keys, *LOG_ORDER, IS_DELETED, *attribute_names)
    deduplicated = get_max_row_per_key(records, [*keys, CHANGED_AT], [CHANGE_ID])
    ordered = Sequences.of(deduplicated, keys, [CHANGED_AT])
    intervals = _collapse_unchanged_records(
        ordered, attributes, CHANGED_AT, col(IS_DELETED)
    )
    intervals = intervals.withColumnsRenamed(
        {CHANGED_AT: "valid_from", "_until": "valid_to"}
    )
    return intervals.select(
        *keys, "valid_from", "valid_to", *attribute_names, CHANGE_ID
    )


def insert_backdated_changes(
    dimension: DataFrame, changelog: DataFrame, spec: Type2Dimension, max_key: int
) -> KeyedRows:
    """Insert change records into an existing history at their effective dates, ignoring deletes.

    A change sorts after versions that start on the same day, and is dropped if its tracked values
    match the previous row. End dates and current flags are then recomputed for affected members.
    Existing versions keep their surrogate keys, so fact references stay valid. New versions get
    keys above `max_key` and carry their `change_id`.
    """
    surrogate_key = spec.surrogate_key
    records = _records(changelog, spec).where(~col(IS_DELETED))
    changes = _get_latest_per_day(records, spec, LOG_ORDER).drop(CHANGED_AT, IS_DELETED)
    changed_keys = (
        records.select(*spec.keys).distinct().withColumn("_changed", lit(True))
    )
    versions = lookup_join(dimension, changed_keys, spec.keys)
    is_affected = col("_changed").isNotNull() & col(START_DATE).isNotNull()

    is_change = col("_is_change")
    tracked_values = state(spec.tracked)
    combined = union_all([versions.where(is_affected).drop("_changed"), changes])
    columns = combined.columns
    combined = checkpointed(combined.withColumn("_is_change", isnull(surrogate_key)))
    merged = (
        Sequences.of(combined, spec.keys, [START_DATE, "_is_change", surrogate_key])
        .with_previous("_before", tracked_values)
        .where(~(is_change & tracked_values.eqNullSafe(col("_before"))))
        .with_next("_next_start", col(START_DATE))
        .rows.withColumns(version_end_columns(col("_next_start"), spec.end_date))
        .select(*columns, "_is_change")
    )
    merged, new_max_key = assign_keys(
        merged, surrogate_key, [*spec.keys, START_DATE], max_key, "_is_change"
    )
    return KeyedRows(
        union_all([versions.where(~is_affected), merged]).select(*columns), new_max_key
    )


def _records(changelog: DataFrame, spec: Dimension) -> DataFrame:
    return changelog.select(*spec.member_columns, *LOG_ORDER, IS_DELETED)


def _get_latest_per_day(
    records: DataFrame, spec: Dimension, order_by: Sequence[str]
) -> DataFrame:
    dated_records = records.withColumn(START_DATE, day_of(order_by[0]))
    return get_max_row_per_key(dated_records, [*spec.keys, START_DATE], order_by)


def _collapse_unchanged_records(
    records: Sequences,
    attributes: Sequence[Attribute],
    time_column: str,
    deleted: Column | None,
) -> DataFrame:
    """Keep records that change the state; `_until` is when each was superseded, or null."""
    is_active = lit(True) if deleted is None else ~deleted
    values = when(is_active, state(attributes))
    return (
        records.with_previous("_before", values)
        .where(~values.eqNullSafe(col("_before")))
        .with_next("_until", col(time_column))
        .rows.where(is_active)
        .drop("_before")
    )
