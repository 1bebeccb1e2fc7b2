"""Incrementally maintain daily summary tables without rescanning historical facts.

Summaries are partitioned by month, and a batch rewrites only the months it affects. Each
aggregation task holds one or a few months, so the partitioned write needs no second shuffle.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starkeep.functions.money import total
from starkeep.jobs.tables import (
    TASK,
    by_month,
    repartition_by_size,
    count_rows_per_partition,
)
from starkeep.operators.relational import reduce_in_balanced_partitions
from starkeep.sources.scratch import scratch_tables
from starkeep.sources.warehouse import Load, Warehouse
from starkeep.spec import Summary


def initialize_summary(rows: DataFrame, summary: Summary, location: str) -> None:
    """Build the summary table from all rows loaded so far, unless it already exists."""
    with Warehouse(rows.sparkSession, location).begin() as load:
        if summary.table not in load.tables:
            group_keys = [summary.date, *summary.keys]
            aggregate = partial(_aggregate_totals, summary=summary)
            totals_df = reduce_in_balanced_partitions(
                rows, group_keys, aggregate, in_ranges=True
            )
            _overwrite_months(load, totals_df, summary, months=[])


def add_to_summary(
    rows: DataFrame, summary: Summary, location: str, loaded_at: datetime
) -> bool:
    """Merge one batch into the summary at `location`; return False if already merged."""
    with Warehouse(rows.sparkSession, location).begin() as load:
        if load.has_batch(summary.table, loaded_at):
            return False
        fold_into(load, rows, summary)
        load.record_batches(summary.table, [loaded_at])
        return True


def fold_into(load: Load, rows: DataFrame, summary: Summary) -> None:
    """Merge `rows`, which must have the summary's columns, into the summary as part of `load`.

    The affected months are scanned once; the row counts used to size tasks come from file footers.
    """
    table = summary.table
    partitioning = by_month(summary.date)
    with scratch_tables(load.spark) as materialize:
        increment_df = materialize(_aggregate_totals(rows, summary))
        load.declare(table, dict(increment_df.dtypes))
        # Imported totals may not be partitioned by month yet, so count them with the new rows.
        unpartitioned_folders = load.folders(table, partitions=[])
        row_counts = count_rows_per_partition(
            load.scan(table, unpartitioned_folders).unionByName(increment_df),
            partitioning,
        )
        if not (months := list(row_counts)):
            return
        for month in months:
            month_folders = [
                folder
                for folder in load.folders(table, [month])
                if folder not in unpartitioned_folders
            ]
            row_counts[month] += load.count(table, month_folders)
        combined_df = load.read(table, months).unionByName(increment_df)
        # There is no key skew, since each key has at most two rows.
        combined_df = repartition_by_size(
            combined_df, partitioning, row_counts, [summary.date, *summary.keys]
        )
        _overwrite_months(
            load,
            _aggregate_totals(combined_df, summary, TASK).drop(TASK),
            summary,
            months,
        )


def build_retractions(rows: DataFrame, summary: Summary) -> DataFrame:
    """Negate the summed columns so that merging the result retracts `rows` from the summary."""
    return rows.withColumns(
        {name: -col(name).cast(data_type) for name, data_type in summary.sums.items()}
    )


def _overwrite_months(
    load: Load, totals_df: DataFrame, summary: Summary, months: list[str]
) -> None:
    if summary.row_count:
        totals_df = totals_df.where(col(summary.row_count) != 0)
    load.rewrite(summary.table, months, totals_df, by_month(summary.date))


def _aggregate_totals(rows: DataFrame, summary: Summary, *within: str) -> DataFrame:
    return rows.groupBy(*within, summary.date, *summary.keys).agg(
        *(
            total(name, data_type).alias(name)
            for name, data_type in summary.sums.items()
        ),
        *(F.max(name).alias(name) for name in summary.latest),
    )
