"""Helpers shared by all jobs: batch staging, surrogate key tracking and table partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    map_from_arrays,
    pmod,
    when,
    xxhash64,
)

from starkeep.functions.dates import month_start
from starkeep.operators.keys import get_max_key
from starkeep.operators.relational import compute_partition_count
from starkeep.operators.staging import (
    OVERSIZED,
    conform_to_schema,
    conform_dimension_rows,
)
from starkeep.sources.warehouse import Load, Partitioning, Snapshot
from starkeep.spec import CURRENT, IS_CURRENT, Dimension, Fact, Type2Dimension

PENDING = "waiting"
TASK = "_task"


def partition_by_current_flag() -> Partitioning:
    """Partition by current flag, so that merges need not read or rewrite closed versions."""
    return Partitioning("standing", expr(f"IF({IS_CURRENT}, '{CURRENT}', 'closed')"))


def partition_by_pending_status(settled: Column) -> Partitioning:
    """Partition pending rows separately from `settled` rows, which are not processed again."""
    return Partitioning("state", when(settled, "settled").otherwise(PENDING))


def by_month(date_col: str, name: str = "month") -> Partitioning:
    """Partition by calendar month, with a separate partition for null dates."""
    return Partitioning(
        name, coalesce(month_start(date_col).cast("string"), lit("undated"))
    )


def partition_by_bucket(
    load: Load, table: str, keys: Sequence[str], num_buckets: int
) -> Partitioning:
    """Partition by a hash of `keys`. A table's bucket count is fixed on first use."""
    metadata_key = f"{table}.buckets"
    load.set_mark(metadata_key, load.mark(metadata_key) or num_buckets)
    return Partitioning(
        "bucket", pmod(xxhash64(*keys), lit(load.mark(metadata_key))).cast("string")
    )


def count_rows_per_partition(
    df: DataFrame, partitioning: Partitioning
) -> dict[str, int]:
    """Return the row count for each partition value in `df`."""
    return dict(df.groupBy(partitioning.value).count().collect())


def repartition_by_size(
    df: DataFrame,
    partitioning: Partitioning,
    row_counts: Mapping[str, int],
    keys: Sequence[str],
) -> DataFrame:
    """Shuffle by `keys` into tasks of bounded size, each holding rows from one table partition.

    `row_counts` gives the size of every partition, so `df` is neither counted nor sampled.
    The task ID is added as `_task`; grouping by keys that include it needs no further shuffle.
    """
    total_rows = sum(row_counts.values())
    num_tasks = compute_partition_count(df.sparkSession, total_rows)
    task_counts = [
        ceil(num_tasks * row_count / total_rows) for row_count in row_counts.values()
    ]
    task_offsets = list(accumulate(task_counts[:-1], initial=0))
    partitions = lit(list(row_counts))
    task_offset, task_count = (
        map_from_arrays(partitions, lit(values))[partitioning.value]
        for values in (task_offsets, task_counts)
    )
    assigned_df = df.withColumn(
        TASK, task_offset + pmod(xxhash64(*keys), task_count).cast("int")
    )
    return assigned_df.repartitionById(sum(task_counts), TASK)


def rebalance_for_write(df: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Rebalance so that a small partition is written as one file and a large one by many tasks."""
    return (
        df.withColumn("_folder", partitioning.value)
        .hint("rebalance", "_folder")
        .drop("_folder")
    )


def stage(
    load: Load, batch_df: DataFrame, spec: Dimension | Fact, loaded_at: datetime | None
) -> DataFrame:
    """Overwrite the staging table with `batch_df`, applying the declared schema and load time.

    Several loaders may share the table, so columns that `spec` does not use are retained and
    populated from `batch_df` where present. Returns the stored rows without those columns.
    """
    table = spec.staging_table
    load.declare(table, spec.staging_columns)
    extra_cols = load.columns(table).keys() - {*spec.staging_columns, OVERSIZED}
    passthrough_schema = {
        name: data_type
        for name, data_type in load.columns(table).items()
        if name in extra_cols & set(batch_df.columns)
    }
    if isinstance(spec, Dimension):
        conformed_df = conform_dimension_rows(
            batch_df, spec, loaded_at, passthrough_schema
        )
    else:
        conformed_df = conform_to_schema(
            batch_df, {**spec.staging_columns, **passthrough_schema}, loaded_at
        )
    return load.rewrite(table, None, conformed_df).select(
        *(name for name in conformed_df.columns if name not in extra_cols)
    )


def declare_star_keys(load: Load, fact: Fact) -> None:
    """Declare unique keys for a fact table and its existing dimensions, plus its foreign keys."""
    existing_specs = [
        spec for spec in fact.dimensions.values() if spec.table in load.tables
    ]
    for spec in existing_specs:
        surrogate_keys = [(spec.surrogate_key,)] if spec.surrogate_key else []
        load.declare_keys(
            spec.table, dict.fromkeys([*surrogate_keys, tuple(spec.primary_key)]), {}
        )
    foreign_keys = {spec.table: list(spec.primary_key) for spec in existing_specs}
    load.declare_keys(fact.table, [[fact.surrogate_key]], foreign_keys)


def last_key(load: Load, spec: Dimension | Fact) -> int:
    """The last surrogate key given out for a table, which is scanned for it only once.

    The number outlives rows that are archived or undone, so no key is ever used twice.
    """
    if load.mark(spec.table) is None:
        folders = load.folders(spec.table)
        max_key = (
            get_max_key(load.read(spec.table), spec.surrogate_key) if folders else 0
        )
        load.start_mark(spec.table, max_key)
    return load.mark(spec.table)


def set_last_key(load: Load, spec: Dimension | Fact, key: int) -> None:
    load.set_mark(spec.table, key)


def read_dimensions(snapshot: Snapshot, fact: Fact) -> dict[str, DataFrame]:
    """Read each of the fact's dimensions, keyed by role."""
    return {role: snapshot.read(spec.table) for role, spec in fact.dimensions.items()}


def read_current_partitions(snapshot: Snapshot, spec: Dimension) -> DataFrame:
    """Read a dimension, pruning partitions that contain only closed versions."""
    return snapshot.read(
        spec.table, [CURRENT] if isinstance(spec, Type2Dimension) else None
    )
