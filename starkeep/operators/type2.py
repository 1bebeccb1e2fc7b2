"""SCD Type 2 merge: expire the current versions that changed and insert new versions.

As in a Type 1 merge, changes are detected first and then applied, and `accepted` may contain many
batches. Only rows flagged current are compared or expired, so history is preserved and re-merging
a batch is idempotent. A member may have several current versions, or none.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from starkeep.functions.compare import overrides_from_struct, state
from starkeep.functions.dates import day_of, version_end_columns, is_current
from starkeep.operators.keys import KeyedRows, assign_keys, get_max_key
from starkeep.operators.relational import lookup_join, split_by_bloom_filter, union_all
from starkeep.session import checkpointed
from starkeep.sources.scratch import Materializer
from starkeep.spec import (
    ACTION,
    INSERT,
    IS_CURRENT,
    LOADED_AT,
    START_DATE,
    UPDATE,
    Type2Dimension,
)

# A staged row matching one of its member's current versions expires the others and inserts nothing.
EXPIRE = "EXPIRE"

_IS_NEW_VERSION_EXPR = f"{ACTION} != '{EXPIRE}'"


def merge(dimension: DataFrame, accepted: DataFrame, spec: Type2Dimension) -> DataFrame:
    """Merge all batches of `accepted` into the dimension. If it is empty, run the initial load."""
    max_key = get_max_key(dimension, spec.surrogate_key)
    changes = key_changes(
        find_changes(dimension, accepted, spec), spec, max_key, checkpointed
    ).rows
    return overwrite_untracked(apply_changes(dimension, changes, spec), accepted, spec)


def find_changes(
    dimension: DataFrame, accepted: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Return the accepted rows that insert or expire a version.

    `action_taken` is INSERT for a member without a current version, UPDATE for a replacement
    version, or EXPIRE. `is_first` flags a member's first change, and `superseded_at` is the load
    time of its next change.
    """
    tracked_state = state(spec.tracked)
    staged = accepted.withColumn("_state", tracked_state)
    current, _ = split_by_bloom_filter(dimension.where(IS_CURRENT), accepted, spec.keys)
    current = current.select(*spec.keys, tracked_state.alias("_stored"))
    # Only a member's first staged row is compared with the stored versions. For each later row,
    # all of the member's current versions equal the previous staged row.
    match_times = (
        lookup_join(current, staged, spec.keys, "inner")
        .groupBy(*spec.keys)
        .agg(
            expr(f"min({LOADED_AT}) FILTER (WHERE _state = _stored) AS _first_match"),
            expr(
                f"min({LOADED_AT}) FILTER (WHERE _state != _stored) AS _first_mismatch"
            ),
        )
    )
    action_expr = f"""CASE
        WHEN _before IS NOT NULL THEN IF(_before = _state, NULL, '{UPDATE}')
        WHEN _first_match = {LOADED_AT} THEN IF(_first_mismatch = {LOADED_AT}, '{EXPIRE}', NULL)
        WHEN _first_mismatch = {LOADED_AT} THEN '{UPDATE}'
        ELSE '{INSERT}'
    END"""
    member_window = Window.partitionBy(*spec.keys).orderBy(LOADED_AT)
    return (
        # The windows shuffle by business key anyway, so a broadcast join would only add work.
        accepted.join(match_times.hint("merge"), spec.keys, "left")
        .withColumn("_state", tracked_state)
        .withColumn("_before", lag("_state").over(member_window))
        .select(*spec.staging_columns, expr(f"{action_expr} AS {ACTION}"))
        .where(isnotnull(ACTION))
        .withColumns(
            {
                "is_first": isnull(lag(LOADED_AT).over(member_window)),
                "superseded_at": lead(LOADED_AT).over(member_window),
            }
        )
    )


def key_changes(
    changes: DataFrame, spec: Type2Dimension, after: int, keep: Materializer
) -> KeyedRows:
    """Give new versions surrogate keys: by batch, new members before successors, then by key."""
    order_by = [LOADED_AT, expr(f"{ACTION} = '{UPDATE}'"), *spec.keys]
    return assign_keys(
        changes, spec.surrogate_key, order_by, after, _IS_NEW_VERSION_EXPR, keep
    )


def apply_changes(
    dimension: DataFrame, changes: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Apply keyed `changes` to the dimension. Undeclared columns are kept, and null in new rows."""
    tracked_state = state(spec.tracked)
    change_struct = struct(
        tracked_state.alias("state"), LOADED_AT, "superseded_at"
    ).alias("_first")
    first_changes = changes.where("is_first").select(*spec.keys, change_struct)
    expiry_if_matched = when(
        tracked_state == col("_first.state"), day_of("_first.superseded_at")
    )
    expiry_date = expiry_if_matched.otherwise(day_of(f"_first.{LOADED_AT}"))
    existing_versions = _expire_versions(
        lookup_join(dimension, first_changes, spec.keys), expiry_date, spec
    ).drop("_first")

    new_versions = changes.where(_IS_NEW_VERSION_EXPR).withColumns(
        {
            START_DATE: day_of(LOADED_AT),
            **version_end_columns(day_of("superseded_at"), spec.end_date),
        }
    )
    return union_all([existing_versions, new_versions.select(*spec.columns)])


def overwrite_untracked(
    dimension: DataFrame, accepted: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Give every version of a staged member the newest staged values of untracked attributes."""
    if not spec.overwritten:
        return dimension
    latest_values = max_by(struct(*spec.overwritten), LOADED_AT).alias("_newest")
    versions = lookup_join(
        dimension, accepted.groupBy(*spec.keys).agg(latest_values), spec.keys
    )
    return versions.withColumns(
        overrides_from_struct("_newest", spec.overwritten)
    ).drop("_newest")


def retire_absent(
    dimension: DataFrame, snapshot: DataFrame, spec: Type2Dimension, day: date
) -> DataFrame:
    """Expire, as of `day`, the current versions of members missing from a full snapshot."""
    snapshot_keys = (
        snapshot.select(*spec.keys).distinct().withColumn("_present", lit(True))
    )
    expiry_date = when(col("_present").isNull(), lit(day))
    return _expire_versions(
        lookup_join(dimension, snapshot_keys, spec.keys), expiry_date, spec
    ).drop("_present")


def label_versions(
    before: DataFrame, after: DataFrame, staged: DataFrame, spec: Type2Dimension
) -> DataFrame:
    """Label each version in `after` with one load's action: inserted, expired, retired or kept."""
    previous_flags = before.select(
        spec.surrogate_key, is_current().alias("_was_current")
    )
    staged_keys = staged.select(*spec.keys).distinct().withColumn("_present", lit(True))
    was_closed = col("_was_current") & ~is_current()
    action = (
        when(col("_was_current").isNull(), "inserted")
        .when(was_closed & col("_present"), "expired")
        .when(was_closed, "retired")
        .otherwise("kept")
    )
    joined = lookup_join(
        after.join(previous_flags, spec.surrogate_key, "left"), staged_keys, spec.keys
    )
    return joined.select(*after.columns, action.alias(ACTION))


def _expire_versions(
    versions: DataFrame, day: Column, spec: Type2Dimension
) -> DataFrame:
    """Expire current versions where `day`, the first day they are no longer valid, is not null."""
    end_columns = version_end_columns(col("_closed_on"), spec.end_date)
    is_unchanged = isnull("_closed_on")
    return (
        versions.withColumn("_closed_on", when(is_current(), day))
        .withColumns(
            {
                name: when(is_unchanged, col(name)).otherwise(end_columns[name])
                for name in end_columns
            }
        )
        .drop("_closed_on")
    )
