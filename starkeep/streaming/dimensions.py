"""Streaming dimension loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.compare import all_not_null, overrides_from_struct
from starkeep.jobs.dimensions import merge_into_dimension
from starkeep.jobs.tables import (
    partition_by_bucket,
    rebalance_for_write,
    last_key,
    count_rows_per_partition,
    set_last_key,
)
from starkeep.operators import changelog, staging
from starkeep.operators.keys import assign_keys
from starkeep.operators.relational import get_max_row_per_key, lookup_join, union_all
from starkeep.sources.scratch import scratch_tables
from starkeep.sources.warehouse import Load
from starkeep.spec import (
    CREATED_AT,
    LOADED_AT,
    MODIFIED_AT,
    REASON,
    Attribute,
    Dimension,
    Type1Dimension,
)
from starkeep.streaming.sink import start_load

OUT_OF_ORDER = "out_of_order"

# A micro-batch rewrites every bucket it touches. For large tables, use one per few hundred MB.
NUM_BUCKETS = 16


def start_dimension_load(
    stream: DataFrame, spec: Dimension, location: str, every: str | None = None
) -> StreamingQuery:
    """Merge a stream of batches into a Type 1 or Type 2 dimension, as the batch job would."""

    def process_batch(load: Load, rows: DataFrame) -> None:
        merge_arrived(load, rows, spec, staging.compute_batch_fingerprints(rows))

    return start_load(
        staging.conform_dimension_rows(stream, spec),
        spec.table,
        location,
        process_batch,
        every,
    )


def merge_arrived(
    load: Load,
    rows: DataFrame,
    spec: Dimension,
    fingerprints: Sequence[tuple[datetime, str]],
) -> None:
    """Merge the batches in `rows` listed in `fingerprints`.

    `fingerprints` comes from `staging.compute_batch_fingerprints`. Only exact redeliveries are
    skipped. An additional part of the latest batch is merged like a same-day batch. Raising would
    stall the stream, so rows older than the dimension's latest batch are quarantined, and a
    rejected batch is only logged.
    """
    new_load_times = []
    for loaded_at, fingerprint in fingerprints:
        if fingerprint not in load.receipts(spec.table, loaded_at):
            load.record_receipt(spec.table, loaded_at, fingerprint)
            new_load_times.append(loaded_at)
    latest_load_time = max(load.batches(spec.table), default=datetime.min)
    if late_times := [
        loaded_at for loaded_at in new_load_times if loaded_at < latest_load_time
    ]:
        late_df = staging.filter_by_load_times(rows, *late_times).withColumn(
            REASON, lit(OUT_OF_ORDER)
        )
        load.append(spec.quarantine_table, late_df)
    in_order_times = [
        loaded_at for loaded_at in new_load_times if loaded_at >= latest_load_time
    ]
    merge_into_dimension(
        load, staging.filter_by_load_times(rows, *in_order_times), spec, in_order_times
    )


def start_latest_wins(
    stream: DataFrame,
    spec: Type1Dimension,
    tie_break: Sequence[str],
    location: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Upsert the row with the latest `loaded_at` for each key, regardless of arrival order.

    Ties go to the greatest row by `tie_break`, and existing rows with a null load time rank lowest.
    Rows with a null key are skipped; there is no change detection or string length validation.
    Surrogate keys, audit timestamps and undeclared columns are maintained as in the batch job.
    """
    order_cols = list(dict.fromkeys([LOADED_AT, *tie_break, *spec.attribute_names]))

    def apply_updates(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        candidates_df = incoming_df.select(
            *spec.keys, struct(*order_cols).alias("_rival")
        )
        newer_row = when(col("_rival") > struct(*order_cols), col("_rival"))
        audit_cols = (
            {MODIFIED_AT: coalesce(f"_rival.{LOADED_AT}", MODIFIED_AT)}
            if spec.audit
            else {}
        )
        joined_df = existing_df.join(candidates_df, spec.keys, "left").withColumn(
            "_rival", newer_row
        )
        return joined_df.withColumns(
            overrides_from_struct("_rival", order_cols) | audit_cols
        ).drop("_rival")

    def process_batch(load: Load, rows: DataFrame) -> None:
        load.declare(spec.table, {**spec.columns, **spec.staging_columns})
        partitioning = partition_by_bucket(load, spec.table, spec.keys, buckets)
        with scratch_tables(load.spark) as materialize:
            incoming_df = materialize(
                get_max_row_per_key(
                    rows.where(all_not_null(spec.keys)), spec.keys, order_cols
                )
            )
            affected_buckets = count_rows_per_partition(incoming_df, partitioning)
            existing_df = load.read(spec.table, affected_buckets)
            inserts_df = incoming_df.join(existing_df, spec.keys, "left_anti")
            if spec.audit:
                inserts_df = inserts_df.withColumns(
                    dict.fromkeys([CREATED_AT, MODIFIED_AT], col(LOADED_AT))
                )
            if spec.surrogate_key:
                previous_max_key = last_key(load, spec)
                inserts_df, max_key = assign_keys(
                    inserts_df,
                    spec.surrogate_key,
                    spec.keys,
                    previous_max_key,
                    keep=materialize,
                )
                set_last_key(load, spec, max_key)
            merged_df = union_all([apply_updates(existing_df, incoming_df), inserts_df])
            load.rewrite(
                spec.table,
                affected_buckets,
                rebalance_for_write(merged_df, partitioning),
                partitioning,
            )

    staged_df = staging.conform_to_schema(stream, spec.staging_columns)
    return start_load(staged_df, spec.table, location, process_batch, every)


def start_change_history_load(
    change_stream: DataFrame,
    table: str,
    keys: Sequence[str],
    attributes: Sequence[Attribute],
    location: str,
    every: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain the timestamp-level history of `attributes` in `table` from a CDC stream.

    A late record may split or merge validity intervals of any age, so all records are retained in
    `<table>_records` and the intervals are rebuilt for every key in the micro-batch. Both tables
    are bucketed by key, and only the affected buckets are read.
    """
    attribute_names = [attribute.name for attribute in attributes]
    records_table = f"{table}_records"

    def process_batch(load: Load, rows: DataFrame) -> None:
        partitioning = partition_by_bucket(load, table, keys, buckets)
        with scratch_tables(load.spark) as materialize:
            incoming_df = load.append(
                records_table, rebalance_for_write(rows, partitioning), partitioning
            )
            affected_keys_df = materialize(incoming_df.select(*keys).distinct())
            affected_buckets = count_rows_per_partition(affected_keys_df, partitioning)
            records_df = lookup_join(
                load.read(records_table, affected_buckets),
                affected_keys_df,
                keys,
                "left_semi",
            )
            intervals_df = changelog.build_validity_intervals(
                records_df, keys, attributes
            )
            load.declare(table, dict(intervals_df.dtypes))
            unchanged_df = lookup_join(
                load.read(table, affected_buckets), affected_keys_df, keys, "left_anti"
            )
            load.rewrite(
                table,
                affected_buckets,
                rebalance_for_write(
                    unchanged_df.unionByName(intervals_df), partitioning
                ),
                partitioning,
            )

    projected_df = change_stream.select(
        *keys, *changelog.LOG_ORDER, changelog.IS_DELETED, *attribute_names
    )
    return start_load(projected_df, table, location, process_batch, every)
