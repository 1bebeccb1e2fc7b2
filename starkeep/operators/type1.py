"""SCD Type 1 merge (upsert): overwrite changed members, insert new ones, and keep the rest unchanged.

A merge first computes the small set of changes and then applies it, so a small batch never forces
a shuffle of a large dimension. `accepted_df` has one row per member and batch (see
`staging.get_accepted_rows`). It may contain multiple batches; the result is the same as applying
them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from starkeep.functions.compare import overrides_from_struct, state
from starkeep.operators.keys import KeyedRows, assign_keys, get_max_key
from starkeep.operators.relational import union_all
from starkeep.session import checkpointed
from starkeep.sources.scratch import Materializer
from starkeep.spec import (
    ACTION,
    CREATED_AT,
    INSERT,
    LOADED_AT,
    MODIFIED_AT,
    UPDATE,
    Type1Dimension,
)


def merge(
    dimension: DataFrame, accepted_df: DataFrame, spec: Type1Dimension
) -> DataFrame:
    """Upsert all batches of `accepted_df` into the dimension, which may be empty for an initial load."""
    changes_df = find_changes(dimension, accepted_df, spec)
    if spec.surrogate_key:
        max_key = get_max_key(dimension, spec.surrogate_key)
        changes_df = key_changes(changes_df, spec, max_key, checkpointed).rows
    return apply_changes(dimension, changes_df, spec)


def find_changes(
    dimension: DataFrame, accepted_df: DataFrame, spec: Type1Dimension
) -> DataFrame:
    """Return the accepted rows that insert or update a member.

    Adds `action_taken`, the previous values as `old_<attribute>`, `is_last` (true if no later batch
    changes the member), and `inserted_at` (set only if the member is not yet in the dimension).
    """
    values = struct(*spec.attribute_names)
    existing_df = dimension.join(accepted_df, spec.keys, "left_semi").withColumn(
        "_stored", values
    )
    joined_df = accepted_df.join(
        existing_df.select(*spec.keys, "_stored"), spec.keys, "left"
    )

    batch_window = Window.partitionBy(*spec.keys).orderBy(LOADED_AT)
    previous_values = coalesce(lag(values).over(batch_window), "_stored")
    is_insert = isnull("_before")
    if spec.change_test:
        # An unchanged row equals the stored row, so the next row can be compared with either one.
        is_changed = state(spec.attributes) != state(spec.attributes, "_before")
        joined_df = joined_df.withColumn("_before", previous_values).where(
            is_insert | is_changed
        )
    changes_df = joined_df.withColumns(
        {
            "_before": previous_values,
            "is_last": isnull(lead(LOADED_AT).over(batch_window)),
            "inserted_at": when(isnull("_stored"), first(LOADED_AT).over(batch_window)),
        }
    )
    old_value_cols = {
        f"old_{name}": col(f"_before.{name}") for name in spec.attribute_names
    }
    action = when(is_insert, INSERT).otherwise(UPDATE)
    return changes_df.withColumns({ACTION: action, **old_value_cols}).drop(
        "_before", "_stored"
    )


def key_changes(
    changes_df: DataFrame, spec: Type1Dimension, after: int, keep: Materializer
) -> KeyedRows:
    """Give new members surrogate keys, by batch and then by business key."""
    order_by = ["inserted_at", *spec.keys]
    is_new = "is_last AND inserted_at IS NOT NULL"
    return assign_keys(changes_df, spec.surrogate_key, order_by, after, is_new, keep)


def apply_changes(
    dimension: DataFrame, changes_df: DataFrame, spec: Type1Dimension
) -> DataFrame:
    """Apply keyed changes to the dimension. Undeclared columns are preserved, and are null in new rows."""
    latest_changes_df = changes_df.where("is_last").withColumnsRenamed(
        {"inserted_at": CREATED_AT, LOADED_AT: MODIFIED_AT}
    )
    update_cols = [*spec.attribute_names, *([MODIFIED_AT] if spec.audit else [])]
    updates_df = latest_changes_df.where(isnull(CREATED_AT)).withColumn(
        "_update", struct(*update_cols)
    )
    merged_df = dimension.join(
        updates_df.select(*spec.keys, "_update"), spec.keys, "left"
    )
    merged_df = merged_df.withColumns(
        overrides_from_struct("_update", update_cols)
    ).select(*dimension.columns)
    return union_all(
        [
            merged_df,
            latest_changes_df.where(isnotnull(CREATED_AT)).select(*spec.columns),
        ]
    )


def summarize_actions(changes_df: DataFrame) -> DataFrame:
    """Count inserted and updated members per batch. Batches without changes are omitted."""
    return changes_df.groupBy(LOADED_AT, ACTION).agg(count("*").alias("rows_affected"))
