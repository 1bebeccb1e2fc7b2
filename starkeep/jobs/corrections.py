"""Correct or deduplicate loads in a fact table. A load is the set of rows with one `loaded_at`."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from starkeep.errors import BatchOutOfOrder
from starkeep.functions.dates import as_utc, timestamp
from starkeep.jobs.facts import append_to_fact_table, get_fact_partitioning
from starkeep.jobs.summaries import fold_into, build_retractions
from starkeep.jobs.tables import by_month, rebalance_for_write, last_key
from starkeep.operators import staging
from starkeep.operators.checks import find_null_violations, find_duplicate_loads
from starkeep.operators.relational import union_all
from starkeep.sources.warehouse import Load, Partitioning, Warehouse
from starkeep.spec import LOADED_AT, Fact, Summary

REPLACES_LOAD = "replaces_load"
# Distinguishes load-month partitions from partitions based on the fact's own date column.
_LOAD_PARTITION_PREFIX = "of-"

# A summary table spec and the function that maps fact rows to its input rows. The fact rows passed
# in have `loaded_at` set to the time of the correction.
SummarySource = tuple[Summary, Callable[[DataFrame], DataFrame]]


def corrections_log_table(fact: Fact) -> str:
    return f"{fact.table}_corrections"


def duplicate_loads_table(fact: Fact) -> str:
    return f"{fact.table}_repeated_loads"


def backfill_lineage(lineage: DataFrame, fact: Fact, location: str) -> None:
    """Backfill missing `loaded_at` values from `lineage`, joining on the surrogate key.

    Runs once per table. Unless the fact has its own partitioning, it is repartitioned by load
    month so that removing a load rewrites little data.
    """
    backfill_marker = f"{fact.table}.lineage"
    with Warehouse(lineage.sparkSession, location).begin() as load:
        if load.mark(backfill_marker) is None:
            load.declare(fact.table, fact.columns)
            load_times = lineage.select(
                fact.surrogate_key, col(LOADED_AT).alias("_known")
            )
            facts = load.read(fact.table).join(load_times, fact.surrogate_key, "left")
            facts = facts.withColumn(LOADED_AT, coalesce(LOADED_AT, "_known")).drop(
                "_known"
            )
            original_count = load.count(fact.table, load.folders(fact.table))
            load.replace(
                fact.table,
                rebalance_for_write(facts, _partition_by_load_month(fact)),
                _partition_by_load_month(fact),
            )
            # Duplicate ids in `lineage` fan out the join; if so, validate all rows as if new.
            if load.count(fact.table, load.folders(fact.table)) == original_count:
                _skip_checks_for_copied_facts(load, fact)
            load.set_mark(backfill_marker, 1)


def correct_loads(
    corrections: DataFrame,
    fact: Fact,
    location: str,
    loaded_at: datetime,
    summaries: Sequence[SummarySource] = (),
) -> bool:
    """Replace entire loads with the rows of `corrections`. Return False if already applied.

    Each row takes its `replaces_load` value as its load time, so a later correction can replace it
    again. New fact rows get new surrogate keys, and invalid rows go to `<table>_rejects`. The fact
    table and its `summaries` are published atomically.
    """
    log_table = corrections_log_table(fact)
    with Warehouse(corrections.sparkSession, location).begin() as load:
        if load.has_batch(log_table, loaded_at):
            return False
        if any(
            applied_at > as_utc(loaded_at) for applied_at in load.batches(log_table)
        ):
            raise BatchOutOfOrder(
                f"{fact.table} has corrections newer than {loaded_at}"
            )
        staged = staging.conform_to_schema(
            corrections.withColumn(LOADED_AT, col(REPLACES_LOAD)), fact.staging_columns
        )
        removed = _remove_loads(load, fact, staging.get_load_times(staged))
        added = append_to_fact_table(load, staged, fact)

        audit_columns = {LOADED_AT: timestamp(loaded_at)}
        for summary, to_summary_rows in summaries:
            retractions = build_retractions(
                to_summary_rows(removed.withColumns(audit_columns)), summary
            )
            fold_into(
                load,
                union_all(
                    [retractions, to_summary_rows(added.withColumns(audit_columns))]
                ),
                summary,
            )
        row_counts = (
            staged.groupBy(LOADED_AT).count().toDF(REPLACES_LOAD, "staged_rows")
        )
        load.append(log_table, row_counts.withColumns(audit_columns))
        load.record_batches(log_table, [loaded_at])
        return True


def remove_duplicate_loads(spark: SparkSession, fact: Fact, location: str) -> DataFrame:
    """Remove loads that duplicate an earlier load row for row, and return their log entries."""
    with Warehouse(spark, location).begin() as load:
        load.declare(fact.table, fact.columns)
        duplicates = load.append(
            duplicate_loads_table(fact),
            find_duplicate_loads(load.read(fact.table), fact),
        )
        _remove_loads(load, fact, staging.get_load_times(duplicates))
        return duplicates


def _remove_loads(load: Load, fact: Fact, load_times: Sequence[datetime]) -> DataFrame:
    load.declare(fact.table, fact.columns)
    # Record the surrogate key high-water mark first, so deleted keys are never reused.
    last_key(load, fact)
    load_partitions = {
        f"{_LOAD_PARTITION_PREFIX}{as_utc(ts).date().replace(day=1)}"
        for ts in load_times
    }
    other_partitions = {
        name
        for name in load.partitions(fact.table)
        if not name.startswith(_LOAD_PARTITION_PREFIX)
    }
    is_replaced = staging.is_loaded_at(*load_times)
    removed = load.delete(
        fact.table,
        is_replaced,
        _partition_by_load_month(fact),
        load_partitions | other_partitions,
    )
    _skip_checks_for_copied_facts(load, fact)
    return removed


def _skip_checks_for_copied_facts(load: Load, fact: Fact) -> None:
    """Skip duplicate key and orphan checks for rows that `load` only copied, as they add neither.

    The checks still run at commit if a row has a null key or another table references the fact.
    """
    key_columns = sorted({fact.surrogate_key}.union(*load.keys(fact.table)))
    copied_rows = load.read_added(fact.table, load.before)
    # Parquet null-count statistics let this skip reading rows unless a key is actually null.
    if (
        not load.referrers(fact.table)
        and find_null_violations(copied_rows, key_columns).isEmpty()
    ):
        load.carry_over(fact.table)


def _partition_by_load_month(fact: Fact) -> Partitioning:
    load_month = concat(lit(_LOAD_PARTITION_PREFIX), by_month(LOADED_AT).value)
    return get_fact_partitioning(fact) or Partitioning("loads", load_month)
