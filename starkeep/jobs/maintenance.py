"""Dimension maintenance jobs. Each returns the published rows, with any audit columns it adds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from starkeep.jobs.early import partition_by_completion, placeholders_table
from starkeep.jobs.facts import replace_facts
from starkeep.jobs.tables import partition_by_current_flag, last_key, set_last_key
from starkeep.operators import changelog, history
from starkeep.operators.keys import assign_keys
from starkeep.operators.relational import union_all
from starkeep.session import checkpointed, run_concurrently
from starkeep.sources.warehouse import Load, Warehouse
from starkeep.spec import CURRENT, Dimension, Fact, Type2Dimension


def archive_table(spec: Dimension) -> str:
    return f"{spec.table}_archive"


def key_map_table(spec: Dimension) -> str:
    return f"{spec.table}_key_map"


def listing_table(spec: Dimension) -> str:
    return f"{spec.table}_listing"


def repair_history(
    spark: SparkSession, spec: Type2Dimension, location: str
) -> DataFrame:
    """Fix gaps and overlaps in validity ranges, leaving one current version per member."""
    with Warehouse(spark, location).begin() as load:
        return _overwrite_dimension(
            load, history.repair(load.read(spec.table), spec), spec, "repaired"
        )


def roll_back_loads(
    spark: SparkSession, spec: Type2Dimension, location: str, day: date
) -> DataFrame:
    """Roll the dimension back to the end of `day`. The reverted batches can then be reloaded.

    Raises `BrokenForeignKey` without changing anything if facts reference versions that would be
    removed. Roll back those fact loads first.
    """
    with Warehouse(spark, location).begin() as load:
        last_key(load, spec)
        load.forget_batches(spec.table, after=day)
        return _overwrite_dimension(
            load,
            history.rollback_to_date(load.read(spec.table), spec, day),
            spec,
            "reopened",
        )


def erase_members(
    members_df: DataFrame, spec: Type2Dimension, location: str, columns: Sequence[str]
) -> DataFrame:
    """Erase `columns` for the given members from the dimension and its auxiliary tables.

    Older snapshots remain on disk until the `Warehouse.unused_folders` of these tables are deleted.
    """
    unpartitioned_tables = (
        spec.staging_table,
        spec.changes_table,
        spec.quarantine_table,
    )
    partitioning_by_table = dict.fromkeys(
        [*unpartitioned_tables, archive_table(spec), listing_table(spec)]
    )
    partitioning_by_table[placeholders_table(spec)] = partition_by_completion()
    with Warehouse(members_df.sparkSession, location).begin() as load:
        for table in sorted(partitioning_by_table.keys() & set(load.tables)):
            present_cols = [name for name in columns if name in load.columns(table)]
            table_df = history.erase_member_columns(
                load.read(table), members_df, spec, present_cols
            ).drop("erased")
            load.replace(table, table_df, partitioning_by_table[table])
        erased_df = history.erase_member_columns(
            load.read(spec.table), members_df, spec, columns
        )
        return _overwrite_dimension(load, erased_df, spec, "erased")


def compact_history(
    spark: SparkSession, spec: Type2Dimension, facts: Sequence[Fact], location: str
) -> DataFrame:
    """Merge consecutive duplicate versions and remap `facts` to the surviving keys.

    The mapping from removed to surviving keys is appended to `<table>_key_map` for other systems.
    """
    key_col = spec.surrogate_key
    surviving_key_col = history.SURVIVING_KEY
    with Warehouse(spark, location).begin() as load:
        last_key(load, spec)
        marked_df = checkpointed(
            history.mark_duplicate_versions(load.read(spec.table), spec)
        )
        key_map_df = marked_df.where(col(key_col) != col(surviving_key_col)).select(
            key_col, surviving_key_col
        )
        key_map_df = load.append(key_map_table(spec), key_map_df)

        def remap_foreign_keys(fact: Fact) -> None:
            facts_df = load.read(fact.table)
            remapped_df = facts_df.join(key_map_df, key_col, "left").withColumn(
                key_col, coalesce(surviving_key_col, key_col)
            )
            replace_facts(load, remapped_df.select(*facts_df.columns), fact)

        compacted_df, *_ = run_concurrently(
            spark,
            lambda: _overwrite_dimension(
                load, history.merge_duplicate_versions(marked_df, spec), spec
            ),
            *(
                partial(remap_foreign_keys, fact)
                for fact in ([] if key_map_df.isEmpty() else facts)
            ),
        )
        return compacted_df


def archive_versions(
    spark: SparkSession,
    spec: Type2Dimension,
    facts: Sequence[Fact],
    location: str,
    ended_before: date,
) -> DataFrame:
    """Move old versions not referenced by `facts` to `<table>_archive`; return the rest."""
    key_col = spec.surrogate_key
    with Warehouse(spark, location).begin() as load:
        last_key(load, spec)
        dimension_df = load.read(spec.table)
        referenced_keys_df = union_all(
            load.read(fact.table).select(key_col) for fact in facts
        )
        archivable_df = history.find_archivable_versions(
            dimension_df, referenced_keys_df, spec, ended_before
        )
        archived_df = load.append(archive_table(spec), archivable_df)
        retained_df = dimension_df.join(
            archived_df.select(key_col), key_col, "left_anti"
        )
        return _overwrite_dimension(
            load, retained_df.select(*dimension_df.columns), spec
        )


def add_attributes(
    attributes_df: DataFrame, spec: Type2Dimension, location: str
) -> DataFrame:
    """Add the new columns of `attributes_df` to the dimension, rewriting current rows."""
    with Warehouse(attributes_df.sparkSession, location).begin() as load:
        missing_cols = [
            name
            for name in attributes_df.columns
            if name not in load.columns(spec.table)
        ]
        if missing_cols:
            current_df = load.read(spec.table, [CURRENT])
            enriched_df = history.add_attributes(
                current_df, attributes_df.select(*spec.keys, *missing_cols), spec
            )
            load.rewrite(
                spec.table, [CURRENT], enriched_df, partition_by_current_flag()
            )
        return load.read(spec.table)


def backfill_history(
    changelog_df: DataFrame, spec: Type2Dimension, location: str
) -> DataFrame:
    """Backfill a dimension from a change log. It must be empty, to avoid orphaning facts."""
    with Warehouse(changelog_df.sparkSession, location).begin() as load:
        if load.folders(spec.table):
            raise ValueError(
                f"{spec.table} has a history already; splice the log into it instead"
            )
        versions_df, max_key = changelog.build_history_from_log(
            changelog_df, spec, last_key(load, spec)
        )
        set_last_key(load, spec, max_key)
        return _overwrite_dimension(load, versions_df, spec, changelog.CHANGE_ID)


def apply_backdated_changes(
    changelog_df: DataFrame, spec: Type2Dimension, location: str
) -> DataFrame:
    """Insert backdated changes into the history at their effective dates."""
    with Warehouse(changelog_df.sparkSession, location).begin() as load:
        versions_df, max_key = changelog.insert_backdated_changes(
            load.read(spec.table), changelog_df, spec, last_key(load, spec)
        )
        set_last_key(load, spec, max_key)
        return _overwrite_dimension(load, versions_df, spec, changelog.CHANGE_ID)


def export_listing(spark: SparkSession, spec: Dimension, location: str) -> DataFrame:
    """Overwrite `<table>_listing` with files that are globally sorted by key in file name order."""
    sort_cols = list(dict.fromkeys([*spec.keys, *spec.primary_key]))
    with Warehouse(spark, location).begin() as load:
        listing_df = assign_keys(
            load.read(spec.table), "listing_position", sort_cols
        ).rows
        return load.replace(listing_table(spec), listing_df)


def _overwrite_dimension(
    load: Load, versions_df: DataFrame, spec: Type2Dimension, *audit_cols: str
) -> DataFrame:
    """Overwrite the dimension. `audit_cols` are returned but dropped from the table schema."""
    stored_df = load.replace(spec.table, versions_df, partition_by_current_flag())
    load.drop_columns(spec.table, *audit_cols)
    return stored_df
