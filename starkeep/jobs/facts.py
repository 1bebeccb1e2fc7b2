"""Jobs that append to, rekey and repartition a stored fact table.

Staged facts have no natural key. Loads are idempotent because the warehouse tracks loaded batches
and their fingerprints, in metadata shared by batch and streaming jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.functions.compare import any_of
from starkeep.jobs.tables import (
    by_month,
    declare_star_keys,
    rebalance_for_write,
    last_key,
    read_dimensions,
    read_current_partitions,
)
from starkeep.operators import staging
from starkeep.operators.facts import (
    ACCEPTED,
    reconstruct_staged_rows,
    bind_current,
    find_stale_dimension_keys,
    apply_key_corrections,
)
from starkeep.operators.keys import get_max_key, assign_sparse_keys
from starkeep.session import checkpointed
from starkeep.sources.warehouse import Load, Partitioning, Snapshot, Warehouse
from starkeep.spec import Fact

KeyResolver = Callable[[DataFrame, Fact, Mapping[str, DataFrame]], DataFrame]

DELIVERY = "delivery"
# Receipt marking a batch that was submitted in full rather than streamed in parts.
_UNPARTITIONED = "whole"


def load_facts(
    batch_df: DataFrame,
    fact: Fact,
    location: str,
    loaded_at: datetime,
    bind: KeyResolver = bind_current,
) -> bool:
    """Append a full batch to the fact table at `location`; return False if already loaded.

    Rejected rows are written to `<table>_rejects`.
    """
    staged = staging.conform_to_schema(batch_df, fact.staging_columns, loaded_at)
    return load_fact_backlog(staged, fact, location, bind)


def load_fact_backlog(
    staged: DataFrame, fact: Fact, location: str, bind: KeyResolver = bind_current
) -> bool:
    """Append the new rows of all batches in `staged` in one pass; return False if none are new."""
    with Warehouse(staged.sparkSession, location).begin() as load:
        return append_unloaded(
            load, staging.conform_to_schema(staged, fact.staging_columns), fact, bind
        )


def append_unloaded(
    load: Load,
    staged: DataFrame,
    fact: Fact,
    bind: KeyResolver = bind_current,
    *,
    skip_redelivered: bool = True,
    against: Snapshot | None = None,
) -> bool:
    """Append the rows not yet stored as part of `load`; return False if there are none.

    `staged` contains full batches, unless a `delivery` column splits them into parts. A resubmitted
    full batch, or a part of a batch previously loaded in full, contributes only the rows in excess
    of that batch's stored facts and rejects. Any other part is treated as new, except that
    `skip_redelivered` skips exact duplicates of an earlier part. For `against`, see
    `append_to_fact_table`.
    """
    load.declare(fact.table, fact.columns)
    load.declare(fact.rejects_table, fact.staging_columns)
    is_multipart = DELIVERY in staged.columns
    new_filters = []
    overlap_filters = {}
    for loaded_at, *delivery, fingerprint in staging.compute_batch_fingerprints(
        staged, *[DELIVERY] * is_multipart
    ):
        receipts = load.receipts(fact.table, loaded_at)
        may_overlap = _UNPARTITIONED in receipts or not is_multipart
        if fingerprint in receipts and (skip_redelivered or may_overlap):
            continue
        part_filter = staging.is_loaded_at(loaded_at)
        if is_multipart:
            part_filter &= col(DELIVERY).isin(delivery)
        if may_overlap and load.has_batch(fact.table, loaded_at):
            overlap_filters[loaded_at] = part_filter | overlap_filters.get(
                loaded_at, False
            )
        else:
            new_filters.append(part_filter)
        load.record_batches(fact.table, [loaded_at])
        for receipt in [fingerprint] if is_multipart else [fingerprint, _UNPARTITIONED]:
            load.record_receipt(fact.table, loaded_at, receipt)

    new_df = staged.where(any_of(new_filters)).drop(DELIVERY)
    if overlap_filters:
        resubmitted_df = staged.where(any_of(overlap_filters.values())).drop(DELIVERY)
        processed_df = staging.filter_by_load_times(
            _read_processed_rows(load, fact), *overlap_filters
        )
        new_df = new_df.unionByName(
            checkpointed(resubmitted_df.exceptAll(processed_df))
        )
    if not new_filters and (not overlap_filters or new_df.isEmpty()):
        return False
    append_to_fact_table(load, new_df, fact, bind, against=against)
    return True


def append_to_fact_table(
    load: Load,
    staged: DataFrame,
    fact: Fact,
    bind: KeyResolver = bind_current,
    *,
    against: Snapshot | None = None,
) -> DataFrame:
    """Append facts and rejects as part of `load`, and return the new facts.

    Dimension keys are resolved and both outputs are written in one pass. Primary and foreign keys
    are validated, and the last surrogate key is recorded, when the load is published. The default
    `bind` does not read closed versions. Dimensions are read from the `against` snapshot if given,
    otherwise from `load`.
    """
    snapshot = against or load
    if bind is bind_current:
        dimensions = {
            role: read_current_partitions(snapshot, spec)
            for role, spec in fact.dimensions.items()
        }
    else:
        dimensions = read_dimensions(snapshot, fact)
    resolved_df = bind(staged, fact, dimensions)
    key_col = fact.surrogate_key
    load.declare(fact.table, fact.columns)
    load.declare(fact.rejects_table, dict(resolved_df.drop(ACCEPTED).dtypes))
    declare_star_keys(load, fact)

    max_key = last_key(load, fact)
    if unpublished_folders := load.folders_added(fact.table, load.before):
        max_key = max(
            max_key, get_max_key(load.scan(fact.table, unpublished_folders), key_col)
        )
    keyed_df = assign_sparse_keys(_rebalance_facts(resolved_df, fact), key_col, max_key)
    return load.append_either(
        keyed_df,
        col(ACCEPTED),
        fact.table,
        fact.rejects_table,
        get_fact_partitioning(fact),
    )


def repartition_facts(spark: SparkSession, fact: Fact, location: str) -> None:
    """Rewrite the fact table into a single folder, or partitioned by month if so configured."""
    with Warehouse(spark, location).begin() as load:
        replace_facts(load, load.read(fact.table), fact)


def rekey_facts(spark: SparkSession, fact: Fact, location: str) -> DataFrame:
    """Rekey each fact to the dimension versions valid on its date; return logged corrections."""
    with Warehouse(spark, location).begin() as load:
        facts_df = load.read(fact.table)
        stale_keys_df = find_stale_dimension_keys(
            facts_df, fact, read_dimensions(load, fact)
        )
        corrections_df = load.append(f"{fact.table}_rekeyed", stale_keys_df)
        if not corrections_df.isEmpty():
            replace_facts(
                load, apply_key_corrections(facts_df, corrections_df, fact), fact
            )
        return corrections_df


def replace_facts(load: Load, df: DataFrame, fact: Fact) -> None:
    """Overwrite the fact table with `df` as part of `load`."""
    load.replace(fact.table, _rebalance_facts(df, fact), get_fact_partitioning(fact))


def get_fact_partitioning(fact: Fact) -> Partitioning | None:
    return by_month(fact.date, fact.month) if fact.by_month else None


def _rebalance_facts(df: DataFrame, fact: Fact) -> DataFrame:
    return rebalance_for_write(df, get_fact_partitioning(fact)) if fact.by_month else df


def _read_processed_rows(load: Load, fact: Fact) -> DataFrame:
    """Return all stored facts and rejects in the staging schema."""
    facts_df = reconstruct_staged_rows(
        load.read(fact.table), fact, read_dimensions(load, fact)
    )
    return facts_df.unionByName(
        load.read(fact.rejects_table).select(*fact.staging_columns)
    )
