"""Set up and refresh a star schema, loading the dimensions before the fact table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starkeep.jobs.dimensions import merge_into_dimension
from starkeep.jobs.facts import append_unloaded
from starkeep.jobs.tables import declare_star_keys, stage
from starkeep.operators.staging import conform_to_schema
from starkeep.session import run_concurrently
from starkeep.sources.catalog import register_table_views
from starkeep.sources.warehouse import Load, Warehouse
from starkeep.spec import Dimension, Fact


def set_up_star(spark: SparkSession, fact: Fact, location: str, namespace: str) -> None:
    """Create the namespace and any missing tables and key constraints of the star schema."""
    warehouse = Warehouse(spark, location)
    with warehouse.begin() as load:
        declare_star_schema(load, fact)
    register_table_views(warehouse, namespace)


def declare_star_schema(load: Load, fact: Fact) -> None:
    for spec in fact.by_staging_table.values():
        load.declare(spec.staging_table, spec.staging_columns)
        load.declare(spec.table, spec.columns)
    declare_star_keys(load, fact)


def refresh_star(
    batch: Mapping[str, DataFrame], fact: Fact, location: str, loaded_at: datetime
) -> bool:
    """Load a batch of DataFrames keyed by staging table; return False if already fully loaded.

    The dimensions and the fact table are published atomically, so readers never see a fact without
    its dimension versions, and an interrupted refresh is safe to retry.
    """
    specs = fact.by_staging_table
    if not batch or batch.keys() - specs.keys():
        raise ValueError(f"A batch holds some of {list(specs)}, not {list(batch)}")
    spark = next(iter(batch.values())).sparkSession
    with Warehouse(spark, location).begin() as load:
        declare_star_schema(load, fact)
        any_merged = _merge_dimensions_concurrently(
            load, batch, fact.dimensions.values(), loaded_at
        )
        if fact.staging_table not in batch:
            return any_merged
        # Facts make up most of a batch, so read them in place instead of copying them to staging.
        facts_df = conform_to_schema(
            batch[fact.staging_table], fact.staging_columns, loaded_at
        )
        return append_unloaded(load, facts_df, fact) or any_merged


def load_dimensions(
    batch: Mapping[str, DataFrame],
    specs: Iterable[Dimension],
    location: str,
    loaded_at: datetime,
) -> bool:
    """Load a batch into any set of dimensions and publish them atomically, like `refresh_star`."""
    with Warehouse(next(iter(batch.values())).sparkSession, location).begin() as load:
        return _merge_dimensions_concurrently(load, batch, specs, loaded_at)


def _merge_dimensions_concurrently(
    load: Load,
    batch: Mapping[str, DataFrame],
    specs: Iterable[Dimension],
    loaded_at: datetime,
) -> bool:
    """Merge dimensions concurrently. Those that share a staging table are merged sequentially."""
    pending_specs = [
        spec
        for spec in specs
        if spec.staging_table in batch and not load.has_batch(spec.table, loaded_at)
    ]

    def stage_and_merge(staging_table: str) -> None:
        for spec in (
            spec for spec in pending_specs if spec.staging_table == staging_table
        ):
            staged_df = stage(load, batch[staging_table], spec, loaded_at)
            merge_into_dimension(load, staged_df, spec, [loaded_at]).raise_if_refused()

    run_concurrently(load.spark, *(partial(stage_and_merge, table) for table in batch))
    return bool(pending_specs)
