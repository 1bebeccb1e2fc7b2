"""Point-in-time (as-of) lookups on SCD Type 2 dimensions.

Validity depends only on the effective dates: flags are ignored, and a version with a null date is
never valid. When versions overlap, the latest start date takes precedence, then the highest
surrogate key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_sub,
    datediff,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from starkeep.functions.dates import exclusive_end_date
from starkeep.operators.relational import (
    broadcast_if_small,
    get_max_row_per_key,
    lookup_join,
    compute_partition_count,
)
from starkeep.spec import START_DATE, Type2Dimension

VALID_FROM = "valid_from"
VALID_UNTIL = "valid_until"

_LONG_HISTORY_VERSIONS = 32
_VERSIONS_PER_TIME_BUCKET = 8


def get_versions_as_of(
    dimension: DataFrame, spec: Type2Dimension, day: date
) -> DataFrame:
    """Return the version in effect on `day` for each member that has one."""
    is_valid = (col(START_DATE) <= lit(day)) & (
        exclusive_end_date(spec.end_date) > lit(day)
    )
    return get_max_row_per_key(dimension.where(is_valid), spec.keys, spec.version_order)


def build_timeline(
    dimension: DataFrame, spec: Type2Dimension, columns: Sequence[str] = ()
) -> DataFrame:
    """Return each member's history as non-overlapping periods with the effective version's `columns`.

    A period runs from `valid_from` (inclusive) to `valid_until` (exclusive). A version that is
    overlapped by a later, shorter one takes effect again once the shorter one ends.

    The start and end dates of a member's versions are ranked, and each version is exploded over
    the ranks it spans, which is a single period in a valid history. The data per task is bounded
    by the number of distinct dates, no matter how many versions a member has.
    """
    keys = spec.keys
    day_window = Window.partitionBy(*keys).orderBy("_day")
    # Size partitions explicitly: AQE cannot know that each version becomes two rows, each sorted twice.
    num_partitions = compute_partition_count(
        dimension.sparkSession, 4 * dimension.count()
    )
    ranked_df = (
        _get_candidate_versions(dimension, spec, columns)
        .repartition(num_partitions, *keys)
        .withColumn("_day", explode(array(START_DATE, "_stop")))
        .withColumn("_rank", dense_rank().over(day_window))
        .groupBy(*keys, START_DATE, "_stop", spec.surrogate_key, *columns)
        .agg(F.min("_rank").alias("_first"), F.max("_rank").alias("_last"))
        .withColumn("_rank", explode(sequence("_first", "_last")))
    )
    is_start = col("_rank") == col("_first")
    is_end = col("_rank") == col("_last")
    boundary_date = when(is_start, col(START_DATE)).when(is_end, col("_stop"))
    candidate_version = when(~is_end, struct(*spec.version_order, *columns))
    version_cols = [f"_winner.{name}" for name in (spec.surrogate_key, *columns)]
    return (
        ranked_df.groupBy(*keys, "_rank")
        .agg(
            F.max(boundary_date).alias("_day"),
            F.max(candidate_version).alias("_winner"),
        )
        .withColumn(VALID_UNTIL, lead("_day").over(day_window))
        .where(col("_winner").isNotNull())
        .select(*keys, col("_day").alias(VALID_FROM), VALID_UNTIL, *version_cols)
    )


def lookup_as_of(
    df: DataFrame,
    dimension: DataFrame,
    spec: Type2Dimension,
    day: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add the surrogate key and `columns` of the version in force on each row's `day`, or nulls.

    Rows are joined to the `timeline`, so none is multiplied. A long history is cut into eras that
    are part of the join key, so a row is tested against a few periods and not against all.
    """
    buckets_df = broadcast_if_small(_compute_time_buckets(dimension, spec))
    last_day = date_sub(VALID_UNTIL, 1)
    periods_df = lookup_join(
        build_timeline(dimension, spec, columns), buckets_df, spec.keys
    ).select(
        *(col(key).alias(f"_period_{key}") for key in spec.keys),
        explode(
            sequence(_get_time_bucket(col(VALID_FROM)), _get_time_bucket(last_day))
        ).alias("_period_era"),
        col(VALID_FROM).alias("_period_from"),
        last_day.alias("_period_to"),
        spec.surrogate_key,
        *columns,
    )
    join_conditions = [
        *(col(key) == col(f"_period_{key}") for key in spec.keys),
        col("_era") == col("_period_era"),
        col(day).between(col("_period_from"), col("_period_to")),
    ]
    bucketed_df = lookup_join(df, buckets_df, spec.keys).withColumn(
        "_era", _get_time_bucket(col(day))
    )
    return bucketed_df.join(periods_df, join_conditions, "left").select(
        *df.columns, spec.surrogate_key, *columns
    )


def _get_candidate_versions(
    dimension: DataFrame, spec: Type2Dimension, columns: Sequence[str]
) -> DataFrame:
    """Return versions valid for at least one day and not fully covered by a higher key with the same start."""
    exclusive_end = exclusive_end_date(spec.end_date).alias("_stop")
    versions_df = dimension.select(
        *spec.keys, *spec.version_order, exclusive_end, *columns
    )
    versions_df = versions_df.where(col(START_DATE) < col("_stop"))
    versions_df = get_max_row_per_key(
        versions_df, [*spec.keys, START_DATE, "_stop"], [spec.surrogate_key]
    )
    longest_first_window = Window.partitionBy(*spec.keys, START_DATE).orderBy(
        desc("_stop")
    )
    versions_df = versions_df.withColumn(
        "_best", F.max(spec.surrogate_key).over(longest_first_window)
    )
    return versions_df.where(col(spec.surrogate_key) == col("_best")).drop("_best")


def _compute_time_buckets(dimension: DataFrame, spec: Type2Dimension) -> DataFrame:
    """Return the first start date, bucket count and bucket width for each member with a long history."""
    bucket_count = ceil(count(START_DATE) / _VERSIONS_PER_TIME_BUCKET)
    history_days = datediff(F.max(START_DATE), F.min(START_DATE)) + 1
    return (
        dimension.groupBy(*spec.keys)
        .agg(
            count(START_DATE).alias("_versions"),
            F.min(START_DATE).alias("_era_origin"),
            least(bucket_count, history_days).alias("_era_count"),
            ceil(try_divide(history_days, bucket_count)).alias("_era_days"),
        )
        .where(col("_versions") > _LONG_HISTORY_VERSIONS)
        .drop("_versions")
    )


def _get_time_bucket(day: Column) -> Column:
    """Return the time bucket of `day`. The last bucket is open-ended; short histories use only bucket 0."""
    bucket = floor(datediff(day, "_era_origin") / col("_era_days"))
    return least(greatest(bucket, lit(0)), col("_era_count") - 1)
