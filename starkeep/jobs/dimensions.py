"""Load staged batches into an SCD Type 1 or Type 2 dimension table.

Each load also appends to the `<table>_changes` audit trail, and to either `<table>_quarantine`
or, if the dimension rejects invalid batches outright, `<table>_load_log`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from starkeep.errors import BatchOutOfOrder, BatchRefused
from starkeep.functions.dates import as_utc
from starkeep.jobs.tables import (
    partition_by_current_flag,
    last_key,
    read_current_partitions,
    set_last_key,
    stage,
)
from starkeep.operators import staging, type1, type2
from starkeep.operators.relational import (
    split_by_bloom_filter,
    compute_partition_count,
    union_all,
)
from starkeep.session import run_concurrently
from starkeep.sources.scratch import scratch_tables
from starkeep.sources.warehouse import Load, Warehouse
from starkeep.spec import (
    ACTION,
    CURRENT,
    LOADED_AT,
    TIMESTAMP,
    Dimension,
    OnFault,
    Type1Dimension,
    Type2Dimension,
)

LOAD_LOG_COLUMNS = {
    LOADED_AT: TIMESTAMP,
    "staged_rows": "bigint",
    "null_id_rows": "bigint",
    "repeated_ids": "bigint",
    "over_long_rows": "bigint",
    "decimal_overflow_rows": "bigint",
    "outcome": "string",
}

# Optional transform applied to the current versions in the same rewrite as the merge.
PostProcessor = Callable[[DataFrame], DataFrame] | None


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: the logged `changes`, if merged, and log entries for `refused` batches."""

    changes: DataFrame | None = None
    refused: Sequence[Row] = ()

    @property
    def repeated(self) -> bool:
        """Whether the load was a no-op because every batch had already been loaded."""
        return self.changes is None and not self.refused

    def action_counts(self) -> dict[str, int]:
        """Return the number of affected members per action; empty if nothing changed."""
        return (
            {}
            if self.changes is None
            else dict(self.changes.groupBy(ACTION).count().collect())
        )

    def raise_if_refused(self) -> None:
        for entry in self.refused:
            raise BatchRefused(
                ", ".join(f"{name}={entry[name]}" for name in LOAD_LOG_COLUMNS)
            )


def load_dimension(
    batch: DataFrame, spec: Dimension, location: str, loaded_at: datetime
) -> LoadReport:
    """Stage one batch and merge it into the dimension at `location`, which is created if missing.

    On `BatchRefused` or `BatchOutOfOrder`, the dimension is unchanged and the batch stays in the
    staging table for inspection. A rejected batch can be fixed and resubmitted with the same load
    time. If resubmitted unchanged, it is rejected again without being staged or logged.
    """
    warehouse = Warehouse(batch.sparkSession, location)
    with warehouse.begin() as load:
        if load.has_batch(spec.table, loaded_at):
            return LoadReport()
        batch = staging.conform_dimension_rows(batch, spec, loaded_at)
        LoadReport(
            refused=_find_previous_rejections(load, batch, spec, [loaded_at])
        ).raise_if_refused()
        load.declare(spec.table, spec.columns)
        staged = stage(load, batch, spec, loaded_at)
    with warehouse.begin() as load:
        report = merge_into_dimension(load, staged, spec, [loaded_at])
    report.raise_if_refused()
    return report


def load_backlog(staged: DataFrame, spec: Dimension, location: str) -> LoadReport:
    """Merge all pending batches in `staged` in a single pass over the dimension.

    This is equivalent to loading them sequentially, but only the final state is published.
    Rejected batches are reported and do not block the others.
    """
    with Warehouse(staged.sparkSession, location).begin() as load:
        pending_times = load.new_batches(spec.table, staging.get_load_times(staged))
        return merge_into_dimension(
            load,
            staging.filter_by_load_times(staged, *pending_times),
            spec,
            pending_times,
        )


def load_snapshot(
    snapshot: DataFrame, spec: Type2Dimension, location: str, loaded_at: datetime
) -> LoadReport:
    """Merge a full snapshot into the dimension and expire members that are missing from it."""
    with Warehouse(snapshot.sparkSession, location).begin() as load:
        if load.has_batch(spec.table, loaded_at):
            return LoadReport()
        staged = stage(load, snapshot, spec, loaded_at)
        expire_missing = partial(
            type2.retire_absent,
            snapshot=staged,
            spec=spec,
            day=as_utc(loaded_at).date(),
        )
        report = merge_into_dimension(load, staged, spec, [loaded_at], expire_missing)
    report.raise_if_refused()
    return report


def merge_into_dimension(
    load: Load,
    staged: DataFrame,
    spec: Dimension,
    load_times: Sequence[datetime],
    finish: PostProcessor = None,
) -> LoadReport:
    """Validate and merge `staged`, the batches for `load_times`, within the `load` transaction.

    The oldest batch may be a continuation of the one most recently loaded into the dimension.
    """
    load.declare(spec.table, spec.columns)
    if not load_times:
        return LoadReport()
    merge_fn = (
        _merge_valid_batches
        if spec.on_fault is OnFault.REFUSE
        else _merge_valid_members
    )
    return merge_fn(
        load,
        staging.conform_dimension_rows(staged, spec),
        spec,
        list(map(as_utc, load_times)),
        finish,
    )


def _merge_valid_members(
    load: Load,
    staged: DataFrame,
    spec: Dimension,
    load_times: Sequence[datetime],
    finish: PostProcessor,
) -> LoadReport:
    _record_batches_in_order(load, spec, load_times)
    with scratch_tables(load.spark) as materialize:
        accepted, quarantined = staging.validate_staged_rows(
            _clean_staged_text(staged, spec), spec, materialize
        )
        changes, _ = run_concurrently(
            load.spark,
            lambda: _merge(load, accepted, spec, finish),
            lambda: load.append(spec.quarantine_table, quarantined),
        )
    return LoadReport(changes)


def _merge_valid_batches(
    load: Load,
    staged: DataFrame,
    spec: Dimension,
    load_times: Sequence[datetime],
    finish: PostProcessor,
) -> LoadReport:
    def get_load_times_excluding(log_entries: Sequence[Row]) -> list[datetime]:
        return sorted(set(load_times) - {entry[LOADED_AT] for entry in log_entries})

    rejections = _find_previous_rejections(load, staged, spec, load_times)
    if unvalidated_times := get_load_times_excluding(rejections):
        log_entries = staging.summarize_batch_errors(
            _clean_staged_text(
                staging.filter_by_load_times(staged, *unvalidated_times), spec
            ),
            spec,
        )
        log_entries = log_entries.withColumn(
            "outcome", expr("IF(sound, 'committed', 'rolled_back')")
        )
        log_entries = load.append(spec.log_table, log_entries.select(*LOAD_LOG_COLUMNS))
        if new_rejections := log_entries.where("outcome = 'rolled_back'").collect():
            rejected_rows = staging.filter_by_load_times(
                staged, *(entry[LOADED_AT] for entry in new_rejections)
            )
            for loaded_at, fingerprint in staging.compute_batch_fingerprints(
                rejected_rows
            ):
                load.record_receipt(spec.log_table, loaded_at, fingerprint)
            rejections += new_rejections
    if not (valid_times := get_load_times_excluding(rejections)):
        return LoadReport(refused=rejections)
    _record_batches_in_order(load, spec, valid_times)
    accepted = _clean_staged_text(
        staging.filter_by_load_times(staged, *valid_times), spec
    ).select(*spec.staging_columns)
    return LoadReport(_merge(load, accepted, spec, finish), rejections)


def _find_previous_rejections(
    load: Load, staged: DataFrame, spec: Dimension, load_times: Sequence[datetime]
) -> list[Row]:
    """Return the log entries of batches that were already rejected with identical content."""
    rejected_times = [
        loaded_at
        for loaded_at in load_times
        if load.receipts(spec.log_table, loaded_at)
    ]
    if spec.on_fault is not OnFault.REFUSE or not rejected_times:
        return []
    unchanged_times = (
        loaded_at
        for loaded_at, fingerprint in staging.compute_batch_fingerprints(
            staging.filter_by_load_times(staged, *rejected_times)
        )
        if fingerprint in load.receipts(spec.log_table, loaded_at)
    )
    rejections = load.read(spec.log_table).where("outcome = 'rolled_back'")
    return staging.filter_by_load_times(rejections, *unchanged_times).collect()


def _clean_staged_text(staged: DataFrame, spec: Dimension) -> DataFrame:
    return staging.clean_text(staged) if spec.clean_text else staged


def _record_batches_in_order(
    load: Load, spec: Dimension, load_times: Sequence[datetime]
) -> None:
    oldest = min(load_times)
    recorded_times = load.batches(spec.table)
    if recorded_times and oldest < recorded_times[-1]:
        raise BatchOutOfOrder(
            f"{spec.table} stands at {recorded_times[-1]} and cannot go back to {oldest}"
        )
    load.record_batches(spec.table, load_times)


def _merge(
    load: Load, accepted: DataFrame, spec: Dimension, finish: PostProcessor
) -> DataFrame:
    """Detect changes, assign surrogate keys, then log and apply them. Return the logged changes."""
    scd_operators = type1 if isinstance(spec, Type1Dimension) else type2
    changes = scd_operators.find_changes(
        read_current_partitions(load, spec), accepted, spec
    )
    with scratch_tables(load.spark) as materialize:
        if spec.surrogate_key:
            previous_max_key = last_key(load, spec)
            changes, new_max_key = scd_operators.key_changes(
                changes, spec, previous_max_key, materialize
            )
            set_last_key(load, spec, new_max_key)
            has_changes = new_max_key > previous_max_key or not changes.isEmpty()
        else:
            changes = materialize(changes)
            has_changes = not changes.isEmpty()

        write_tasks = [partial(load.append, spec.changes_table, changes)]
        if isinstance(spec, Type2Dimension) and (
            has_changes or finish or spec.overwritten
        ):
            write_tasks.append(
                partial(_rewrite_versions, load, changes, accepted, spec, finish)
            )
        elif has_changes:
            merged = type1.apply_changes(load.read(spec.table), changes, spec)
            write_tasks.append(partial(load.replace, spec.table, merged))
        return run_concurrently(load.spark, *write_tasks)[0]


def _rewrite_versions(
    load: Load,
    changes: DataFrame,
    accepted: DataFrame,
    spec: Type2Dimension,
    finish: PostProcessor,
) -> None:
    """Rewrite current versions, and expired ones only if the dimension has Type 1 attributes."""
    partitions = None if spec.overwritten else [CURRENT]
    candidates = load.read(spec.table, partitions)
    unaffected = []
    # Small change sets are broadcast. Prefilter for large ones to avoid shuffling every version.
    if compute_partition_count(load.spark, changes.count()) > 1:
        candidates, *unaffected = split_by_bloom_filter(candidates, changes, spec.keys)
    merged = union_all([type2.apply_changes(candidates, changes, spec), *unaffected])
    merged = type2.overwrite_untracked(merged, accepted, spec)
    load.rewrite(
        spec.table,
        partitions,
        finish(merged) if finish else merged,
        partition_by_current_flag(),
    )
