"""Prepare staged rows for loading: schema enforcement, cleaning, batching and validation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from starkeep.functions.compare import (
    any_null,
    fingerprint,
    all_not_null,
    exceeds_max_length,
)
from starkeep.functions.dates import timestamp
from starkeep.functions.money import DECIMAL_OVERFLOW, total
from starkeep.functions.text import cleaned
from starkeep.operators.relational import lookup_join, union_all
from starkeep.sources.scratch import Materializer
from starkeep.spec import LOADED_AT, REASON, Columns, Dimension, quoted

NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"
OVER_LONG_TEXT = "over_long_text"

# This column is present in staging only if the source has wider decimals than the declared schema.
OVERSIZED = "oversized_values"


class ValidatedRows(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def conform_to_schema(
    df: DataFrame, columns: Columns, loaded_at: datetime | None = None
) -> DataFrame:
    """Select the declared columns by name and cast them, setting the load time to `loaded_at` if given.

    A value that cannot be cast to its type raises an error, regardless of ANSI mode.
    """
    if loaded_at is not None:
        df = df.withColumn(LOADED_AT, timestamp(loaded_at))
    source_types = dict(df.dtypes)

    def build_cast_sql(name: str, data_type: str) -> str:
        column = quoted(name)
        error_sql = (
            f"raise_error(concat(string({column}), ' does not fit {data_type}'))"
        )
        strict_cast_sql = f"coalesce(TRY_CAST({column} AS {data_type}), IF({column} IS NULL, NULL, {error_sql}))"
        return f"{column if source_types.get(name) == data_type else strict_cast_sql} AS {column}"

    return df.selectExpr(
        *(build_cast_sql(name, data_type) for name, data_type in columns.items())
    )


def conform_dimension_rows(
    df: DataFrame,
    spec: Dimension,
    loaded_at: datetime | None = None,
    extra_columns: Columns | None = None,
) -> DataFrame:
    """Apply `conform_to_schema` to dimension rows, recording decimal overflows instead of raising.

    An overflowing value is set to null and saved as text in `oversized_values`, so the load can
    report it as a validation error. `extra_columns` are kept in addition to the staging columns.
    """
    source_types = dict(df.dtypes)
    columns = {**spec.staging_columns, **(extra_columns or {})}
    decimal_casts = {
        attribute.name: col(attribute.name).try_cast(attribute.data_type)
        for attribute in spec.attributes
        if attribute.data_type.startswith("decimal")
        and source_types.get(attribute.name) != attribute.data_type
    }
    if decimal_casts:
        overflow_values = (
            when(value.isNull(), concat(lit(f"{name}="), col(name).cast("string")))
            for name, value in decimal_casts.items()
        )
        df = df.withColumns(
            {
                **decimal_casts,
                OVERSIZED: nullif(concat_ws(",", *overflow_values), lit("")),
            }
        )
    overflow_schema = (
        {OVERSIZED: "string"} if decimal_casts or OVERSIZED in source_types else {}
    )
    return conform_to_schema(df, {**columns, **overflow_schema}, loaded_at)


def clean_text(df: DataFrame) -> DataFrame:
    """Trim every string column and convert blank values to null."""
    return df.withColumns(
        {name: cleaned(name) for name, data_type in df.dtypes if data_type == "string"}
    )


def get_load_times(*staged_dfs: DataFrame) -> list[datetime]:
    """Return the distinct batch load times across the staged tables, oldest first."""
    load_times_df = union_all(df.select(LOADED_AT) for df in staged_dfs).distinct()
    return sorted(row[LOADED_AT] for row in load_times_df.collect())


def compute_batch_fingerprints(staged_df: DataFrame, *group_cols: str) -> list[tuple]:
    """Return a (load time, *group values, fingerprint) tuple per batch and group, oldest first."""
    content_fingerprint = fingerprint(
        name for name in staged_df.columns if name not in group_cols
    )
    return sorted(
        map(
            tuple,
            staged_df.groupBy(LOADED_AT, *group_cols)
            .agg(content_fingerprint)
            .collect(),
        )
    )


def is_loaded_at(*load_times: datetime) -> Column:
    return col(LOADED_AT).isin([timestamp(loaded_at) for loaded_at in load_times])


def filter_by_load_times(staged_df: DataFrame, *load_times: datetime) -> DataFrame:
    """Return the rows of the batches with the given load times."""
    return staged_df.where(is_loaded_at(*load_times))


def get_oldest_batch(staged_df: DataFrame) -> DataFrame:
    return filter_by_load_times(staged_df, *get_load_times(staged_df)[:1])


def batches(staged_df: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the load time and rows of each batch, oldest first."""
    for loaded_at in get_load_times(staged_df):
        yield loaded_at, filter_by_load_times(staged_df, loaded_at)


def deduplicate_per_batch(staged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per non-null key and batch, keeping the maximum row in column order.

    `staged_rows` is the row count before deduplication. `conflicting` is true if those rows are
    not all identical, which is detected by comparing the minimum and maximum rows. This needs only
    one aggregation, reduced map-side, no matter how many duplicates a member has.
    """
    value_cols_sql = ", ".join(
        quoted(name) for name in staged_df.columns if name not in (*keys, LOADED_AT)
    )
    return (
        staged_df.where(all_not_null(keys))
        .groupBy(*keys, LOADED_AT)
        .agg(
            expr(f"max(struct({value_cols_sql})) AS _greatest"),
            expr(
                f"min(struct({value_cols_sql})) != max(struct({value_cols_sql})) AS conflicting"
            ),
            expr("count(*) AS staged_rows"),
        )
        .select(*keys, "_greatest.*", LOADED_AT, "staged_rows", "conflicting")
    )


def get_latest_members(staged_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest `deduplicate_per_batch` row, with `staged_rows` summed over all batches."""
    members_df = deduplicate_per_batch(staged_df, keys)
    row_struct = struct(*members_df.drop(*keys, "staged_rows").columns)
    return (
        members_df.groupBy(*keys)
        .agg(
            max_by(row_struct, LOADED_AT).alias("_row"),
            F.sum("staged_rows").alias("staged_rows"),
        )
        .select(*keys, "_row.*", "staged_rows")
        .select(*members_df.columns)
    )


def validate_staged_rows(
    staged_df: DataFrame, spec: Dimension, materialize: Materializer = lambda df: df
) -> ValidatedRows:
    """Split staged rows into accepted and quarantined rows.

    `accepted` has one row per valid member and batch, with exact duplicates removed. `quarantined`
    has every other staged row with its `reason`: rows with a null key, and all rows of a member
    that has conflicting rows or an oversized value within a batch, since none of them can be
    chosen safely. Both derive from one aggregation, which runs once if `materialize` persists it.
    """
    staged_df = staged_df.select(
        *spec.staging_columns, *({OVERSIZED} & set(staged_df.columns))
    )
    members_df = materialize(deduplicate_per_batch(staged_df, spec.keys))
    join_keys = [*spec.keys, LOADED_AT]
    reason = coalesce(
        when(any_null(spec.keys), NULL_KEY),
        when(col("conflicting"), CONFLICTING_ROWS),
        when(exceeds_max_length(spec.widths), OVER_LONG_TEXT),
        when(_has_oversized(staged_df), DECIMAL_OVERFLOW),
    )
    flagged_df = lookup_join(
        staged_df,
        members_df.where("conflicting").select(*join_keys, "conflicting"),
        join_keys,
    )
    return ValidatedRows(
        members_df.where(reason.isNull()).select(*spec.staging_columns),
        flagged_df.withColumn(REASON, reason)
        .where(isnotnull(REASON))
        .drop("conflicting"),
    )


def get_accepted_rows(staged_df: DataFrame, spec: Dimension) -> DataFrame:
    return validate_staged_rows(staged_df, spec).accepted


def get_quarantined_rows(staged_df: DataFrame, spec: Dimension) -> DataFrame:
    return validate_staged_rows(staged_df, spec).quarantined


def summarize_batch_errors(staged_df: DataFrame, spec: Dimension) -> DataFrame:
    """Count rows and validation errors per batch; `sound` is true if a strict load would accept it."""
    has_null_key = any_null(spec.keys)
    row_count = col("rows")
    error_count_sql = (
        "null_id_rows + repeated_ids + over_long_rows + decimal_overflow_rows"
    )
    return (
        staged_df.groupBy(LOADED_AT, *spec.keys)
        .agg(
            count("*").alias("rows"),
            count_if(exceeds_max_length(spec.widths)).alias("over_long"),
            count_if(_has_oversized(staged_df)).alias("oversized"),
        )
        .groupBy(LOADED_AT)
        .agg(
            total(row_count).alias("staged_rows"),
            total(when(has_null_key, row_count)).alias("null_id_rows"),
            count_if(~has_null_key & (row_count > 1)).alias("repeated_ids"),
            total("over_long").alias("over_long_rows"),
            total("oversized").alias("decimal_overflow_rows"),
        )
        .withColumn("sound", expr(f"{error_count_sql} = 0"))
    )


def filter_valid_batches(staged_df: DataFrame, spec: Dimension) -> DataFrame:
    """Return the rows of the batches that a strict load would accept."""
    valid_load_times = get_load_times(
        summarize_batch_errors(staged_df, spec).where("sound")
    )
    return filter_by_load_times(
        staged_df.select(*spec.staging_columns), *valid_load_times
    )


def _has_oversized(staged_df: DataFrame) -> Column:
    return isnotnull(OVERSIZED) if OVERSIZED in staged_df.columns else lit(False)
