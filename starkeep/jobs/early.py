"""Handle early-arriving facts by holding them back or by inferring their dimension members."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from starkeep.functions.dates import timestamp
from starkeep.jobs.tables import (
    PENDING,
    partition_by_current_flag,
    partition_by_pending_status,
    last_key,
    set_last_key,
)
from starkeep.operators import early, staging
from starkeep.operators.relational import lookup_join
from starkeep.session import checkpointed, run_concurrently
from starkeep.sources.warehouse import Partitioning, Warehouse
from starkeep.spec import CURRENT, LOADED_AT, TIMESTAMP, Dimension, Fact

RELEASED_AT = "released_at"


def held_rows_table(fact: Fact) -> str:
    return f"{fact.staging_table}_held"


def early_facts_table(fact: Fact, role: str) -> str:
    return f"{fact.staging_table}_before_{role}"


def placeholders_table(spec: Dimension) -> str:
    return f"{spec.table}_placeholders"


def partition_by_completion() -> Partitioning:
    return partition_by_pending_status(settled=isnotnull(early.COMPLETED_AT))


def hold_early_facts(
    batch: DataFrame,
    known_members: Mapping[str, DataFrame],
    fact: Fact,
    location: str,
    loaded_at: datetime,
) -> DataFrame:
    """Hold rows of `batch` that reference unknown members, and release held rows that now resolve.

    `known_members` maps each role to a DataFrame with one row per member known at `loaded_at`.
    Returns the rows ready to load: the rest of the batch plus the newly released rows. Released
    rows stay in `<staging>_held` with their release time, so none is released twice.
    """
    held_table = held_rows_table(fact)
    is_ready = col(early.READY)
    load_time = timestamp(loaded_at)
    batch = staging.conform_to_schema(batch, fact.staging_columns, loaded_at)
    with Warehouse(batch.sparkSession, location).begin() as load:
        if not load.has_batch(held_table, loaded_at):
            load.declare(held_table, {**fact.staging_columns, RELEASED_AT: TIMESTAMP})
            candidates = (
                load.read(held_table, [PENDING]).drop(RELEASED_AT).unionByName(batch)
            )
            held = early.mark_ready(candidates, fact, known_members).where(
                ~is_ready | (col(LOADED_AT) != load_time)
            )
            held = held.withColumn(RELEASED_AT, when(is_ready, load_time)).drop(
                early.READY
            )
            load.rewrite(
                held_table,
                [PENDING],
                held,
                partition_by_pending_status(settled=isnotnull(RELEASED_AT)),
            )
            load.record_batches(held_table, [loaded_at])
        released = (
            load.read(held_table).where(col(RELEASED_AT) == load_time).drop(RELEASED_AT)
        )
    return (
        early.mark_ready(batch, fact, known_members)
        .where(is_ready)
        .drop(early.READY)
        .unionByName(released)
    )


def infer_members(
    staged_facts: DataFrame,
    staged_members: DataFrame,
    fact: Fact,
    role: str,
    location: str,
) -> None:
    """Create placeholder versions in the Type 2 dimension `role` for early-arriving facts.

    A placeholder is updated in place when its member arrives, in this run or a later one, so run
    this before loading the dimension. Early facts are stored with the placeholder's surrogate key.
    """
    spec = fact.dimensions[role]
    placeholder_table = placeholders_table(spec)
    early_table = early_facts_table(fact, role)
    with Warehouse(staged_facts.sparkSession, location).begin() as load:
        new_batches = load.new_batches(
            early_table, staging.get_load_times(staged_facts)
        )
        load.record_batches(early_table, new_batches)
        load.declare(placeholder_table, early.placeholder_columns(spec))
        pending = load.read(placeholder_table, [PENDING])
        previous_max_key = last_key(load, spec)

        known_versions = load.read(spec.table).join(
            pending, spec.surrogate_key, "left_anti"
        )
        arrivals = early.get_first_arrivals(
            staging.conform_to_schema(staged_members, spec.staging_columns), spec
        )
        facts = staging.conform_to_schema(
            staging.filter_by_load_times(staged_facts, *new_batches),
            fact.staging_columns,
        )
        facts = checkpointed(
            early.early_rows(
                facts,
                early.get_member_arrival_times(known_versions, arrivals, spec),
                spec,
            )
        )
        placeholders, new_max_key = early.build_placeholders(
            facts, pending, arrivals, spec, previous_max_key
        )
        set_last_key(load, spec, new_max_key)

        placeholders = load.rewrite(
            placeholder_table, [PENDING], placeholders, partition_by_completion()
        )
        versions = early.upsert_placeholders(
            load.read(spec.table, [CURRENT]), placeholders, spec, previous_max_key
        )
        key_lookup = placeholders.select(*spec.keys, spec.surrogate_key)
        run_concurrently(
            load.spark,
            lambda: load.rewrite(
                spec.table, [CURRENT], versions, partition_by_current_flag()
            ),
            lambda: load.append(early_table, lookup_join(facts, key_lookup, spec.keys)),
        )
