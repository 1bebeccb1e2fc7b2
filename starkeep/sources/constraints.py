"""Unique key and foreign key constraints, stored with the tables and validated on every publish.

Only violations introduced by a load are rejected, so a table with existing violations can still
be loaded and repaired.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, struct

from starkeep.errors import BrokenConstraint, BrokenForeignKey
from starkeep.functions.compare import all_not_null
from starkeep.operators.relational import (
    broadcast_if_small,
    reduce_in_balanced_partitions,
    lookup_join,
    union_all,
)
from starkeep.sources.scratch import Materializer, scratch_tables
from starkeep.spec import CURRENT, quoted

if TYPE_CHECKING:
    from starkeep.sources.warehouse import Load

# Bit flags for a key value: it exists before the load ("before") or after it ("after"), a new row
# references it ("cited"), or the key is null ("lacking").
_FLAG_BITS = {"before": 1, "after": 2, "cited": 4, "lacking": 8}


class _KeyConstraint(NamedTuple):
    table: str
    columns: list[str]

    def __str__(self) -> str:
        return f"{self.table}({', '.join(self.columns)})"


def enforce_constraints(load: Load) -> None:
    """Raise `BrokenConstraint` if `load` would add null keys, duplicate keys or orphan rows.

    A typical load is validated by one aggregation over the key columns, without reading existing
    facts or closed versions. A full table scan runs only for keys where that is inconclusive. The
    same pass advances each table's high-water mark to its largest new key.
    """
    keys = [
        _KeyConstraint(table, columns)
        for table in load.tables
        for columns in load.keys(table)
    ]
    for key in keys:
        if set(key.columns) - set(load.columns(key.table)):
            raise BrokenConstraint(f"{key} would be dropped")
    key_stats = _count_key_violations(load, keys, whole_tables=False)
    full_scan_keys = [
        key for key, stats in key_stats if _needs_full_scan(load, key, stats)
    ]
    key_stats = [(key, stats) for key, stats in key_stats if key not in full_scan_keys]
    key_stats += _count_key_violations(load, full_scan_keys, whole_tables=True)
    key_stats.sort(key=lambda pair: keys.index(pair[0]))

    violations = []
    counts = Counter()
    incomplete_parents = set()
    for key, stats in key_stats:
        for metric in ("null_keys", "repeated_keys"):
            if stats[metric]:
                counts[metric] += stats[metric]
                violations.append(f"{key}: {metric}={stats[metric]}")
        if stats["missing"]:
            incomplete_parents.add(key.table)
        if stats["largest_new"] is not None:
            load.set_mark(key.table, max(load.mark(key.table), stats["largest_new"]))

    error_type = BrokenConstraint if violations else BrokenForeignKey
    for table in sorted(
        {child for parent in incomplete_parents for child in load.referrers(parent)}
    ):
        orphan_count, parents = _count_new_orphans(load, table, incomplete_parents)
        if orphan_count:
            counts["new_orphans"] += orphan_count
            references = (
                f"{_KeyConstraint(table, load.references(table)[parent])} -> {parent}"
                for parent in parents
            )
            violations.append(f"{', '.join(references)}: new_orphans={orphan_count}")
    if violations:
        raise error_type("; ".join(violations), **counts)


def _get_key_high_water_mark(load: Load, key: _KeyConstraint) -> int | None:
    """For a surrogate key, a value that no row from before the load exceeds, if one is known."""
    return (
        load.before.mark(key.table) if key.columns == load.keys(key.table)[0] else None
    )


def _needs_full_scan(load: Load, key: _KeyConstraint, stats: Row) -> bool:
    """Return whether the folders not covered by `stats` could change the result for `key`."""
    if list(_iter_key_sources(load, key, whole_tables=True)) == list(
        _iter_key_sources(load, key, whole_tables=False)
    ):
        return False
    high_water_mark = _get_key_high_water_mark(load, key)
    may_collide = (
        stats["smallest_new"] is not None and stats["smallest_new"] <= high_water_mark
    )
    may_have_orphans = stats["missing"] and bool(load.referrers(key.table))
    return may_collide or may_have_orphans or stats["repeated_keys"] > 0


def _count_key_violations(
    load: Load, keys: list[_KeyConstraint], *, whole_tables: bool
) -> list[tuple[_KeyConstraint, Row]]:
    """Return violation statistics for each key affected by the load.

    All keys are aggregated together, as rows of key index, key value and flag bitmask. Foreign key
    values repeat often, so they are deduplicated first; a table's own key values rarely do.
    """
    # Keys share one slot column per (position, type), so rows do not get wider with every key.
    key_layouts = [
        {
            (position, load.columns(key.table)[name]): name
            for position, name in enumerate(key.columns)
        }
        for key in keys
    ]
    slots = {
        slot_id: f"slot_{i}"
        for i, slot_id in enumerate(sorted(set().union(*key_layouts)))
    }

    def build_struct_sql(key_index: int, flags: dict[str, str]) -> str:
        key_columns = {
            slot_id: quoted(name) for slot_id, name in key_layouts[key_index].items()
        }
        values = (
            f"CAST({key_columns.get(slot_id, 'NULL')} AS {slot_id[1]}) AS {slot}"
            for slot_id, slot in slots.items()
        )
        bits = (
            f"IF({condition}, {_FLAG_BITS[flag]}, 0)"
            for flag, condition in flags.items()
        )
        return f"struct({key_index} AS number, {', '.join(values)}, {' + '.join(bits)} AS marks)"

    def read_key_values(scans: dict[tuple[str, ...], list[str]]) -> list[DataFrame]:
        return [
            load.scan(table, folders).selectExpr(f"inline(array({', '.join(structs)}))")
            for (table, *folders), structs in scans.items()
        ]

    key_scans = defaultdict(list)
    fk_scans = defaultdict(list)
    for key_index, key in enumerate(keys):
        for table, folders, flags in _iter_key_sources(load, key, whole_tables):
            if folders:
                (fk_scans if "cited" in flags else key_scans)[table, *folders].append(
                    build_struct_sql(key_index, flags)
                )
    if not (key_scans or fk_scans):
        return []
    key_dfs = read_key_values(key_scans)
    fk_dfs = [union_all(read_key_values(fk_scans)).distinct()] if fk_scans else []
    group_columns = ["number", *slots.values()]
    flag_counts = [
        expr(f"count_if((marks & {bit}) > 0) AS {flag}")
        for flag, bit in _FLAG_BITS.items()
    ]
    surrogate_slots = (
        "NULL" if _get_key_high_water_mark(load, key) is None else slots[min(layout)]
        for key, layout in zip(keys, key_layouts, strict=True)
    )
    surrogate_cases = " ".join(
        f"WHEN {key_index} THEN bigint({slot})"
        for key_index, slot in enumerate(surrogate_slots)
    )
    value_counts_df = reduce_in_balanced_partitions(
        union_all([*key_dfs, *fk_dfs]),
        group_columns,
        lambda df: df.groupBy(*group_columns).agg(*flag_counts),
        like=union_all(key_dfs or fk_dfs),
    ).withColumn("serial", expr(f"CASE number {surrogate_cases} END"))
    key_stats_df = value_counts_df.groupBy("number").agg(
        expr("sum(lacking) AS null_keys"),
        expr("count_if(after > 1 AND before <= 1) AS repeated_keys"),
        expr("bool_or(after = 0 AND before + cited > 0) AS missing"),
        expr("min(serial) FILTER (WHERE after > before) AS smallest_new"),
        expr("max(serial) FILTER (WHERE after > before) AS largest_new"),
    )
    return [(keys[stats["number"]], stats) for stats in sorted(key_stats_df.collect())]


def _iter_key_sources(
    load: Load, key: _KeyConstraint, whole_tables: bool
) -> Iterator[tuple[str, list[str], dict]]:
    """Yield the tables and folders to scan for `key`, with the SQL condition for each flag."""

    def build_not_null_sql(columns: list[str]) -> str:
        return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"

    (table, columns), before = key, load.before
    added = load.folders_added(table, before)
    removed = before.folders_added(table, load)
    children = [
        child
        for child in load.referrers(table)
        if load.references(child)[table] == columns
    ]
    added_by_child = {child: load.folders_added(child, before) for child in children}
    if not (added or removed or any(added_by_child.values())):
        return

    # A row with several null keys is counted only under the first one.
    table_keys = load.keys(table)
    has_key = build_not_null_sql(columns)
    preceding_columns = [
        name
        for other_key in table_keys[: table_keys.index(columns)]
        for name in other_key
    ]
    yield table, added, {
        "after": has_key,
        "lacking": f"NOT ({has_key}) AND {build_not_null_sql(preceding_columns)}",
    }
    yield table, removed, {"before": has_key}
    yield from (
        (child, folders, {"cited": has_key})
        for child, folders in added_by_child.items()
    )

    if whole_tables or _get_key_high_water_mark(load, key) is None:
        active_folders = load.folders(table)
    else:
        active_folders = (
            load.folders(table, [CURRENT]) if any(added_by_child.values()) else []
        )
    yield table, [folder for folder in active_folders if folder not in added], {
        "before": has_key,
        "after": has_key,
    }


def _count_new_orphans(
    load: Load, table: str, incomplete_parents: Collection[str]
) -> tuple[int, list[str]]:
    """Return the number of rows orphaned by the load, and the parent tables they fail to match.

    Declared keys of tables outside `incomplete_parents` are known to contain every referenced
    value, so they are skipped.
    """
    with scratch_tables(load.spark) as materialize:
        candidates = (
            (parent, materialize(df.select("_row")))
            for parent, key in load.references(table).items()
            if parent in incomplete_parents or key not in load.keys(parent)
            for df in _find_new_orphan_rows(load, table, parent, materialize)
        )
        violations = [(parent, df) for parent, df in candidates if not df.isEmpty()]
        if not violations:
            return 0, []
        unmatched_df = union_all(df for _, df in violations)
        orphans_df = reduce_in_balanced_partitions(
            unmatched_df, ["_row"], lambda df: df.distinct()
        )
        return orphans_df.count(), sorted({parent for parent, _ in violations})


def _find_new_orphan_rows(
    load: Load, table: str, parent: str, materialize: Materializer
) -> Iterator[DataFrame]:
    """Yield rows that reference a key deleted from `parent`, and new rows with an unknown key.

    Invalid keys are first identified among the distinct foreign key values. Rows are looked up
    only if there are any, and a small set of invalid keys is broadcast to avoid a shuffle.
    """
    before = load.before
    key = load.references(table)[parent]
    row_id = struct(*load.keys(table)[0]).alias("_row")

    def read_keys(table_name: str, folders: list[str]) -> DataFrame:
        return load.scan(table_name, folders).where(all_not_null(key)).select(*key)

    def find_referencing_rows(
        folders: list[str], invalid_keys_df: DataFrame
    ) -> DataFrame:
        return lookup_join(
            load.scan(table, folders).select(row_id, *key),
            invalid_keys_df,
            key,
            "left_semi",
        )

    parent_folders = load.folders(parent)
    removed_parent_folders = before.folders_added(parent, load)
    if removed_parent_folders:
        deleted_keys_df = lookup_join(
            read_keys(parent, removed_parent_folders),
            read_keys(parent, parent_folders),
            key,
            "left_anti",
        )
        dangling_keys_df = materialize(
            lookup_join(
                read_keys(table, load.folders(table)).distinct(),
                deleted_keys_df,
                key,
                "left_semi",
            )
        )
        if not dangling_keys_df.isEmpty():
            yield find_referencing_rows(
                load.folders(table), broadcast_if_small(dangling_keys_df)
            )
    if added := load.folders_added(table, before):
        known_keys_df = read_keys(parent, [*parent_folders, *removed_parent_folders])
        unknown_keys_df = materialize(
            lookup_join(
                read_keys(table, added).distinct(), known_keys_df, key, "left_anti"
            )
        )
        if not unknown_keys_df.isEmpty():
            unknown_keys_df = broadcast_if_small(unknown_keys_df)
            removed = before.folders_added(table, load)
            yield find_referencing_rows(added, unknown_keys_df).exceptAll(
                find_referencing_rows(removed, unknown_keys_df)
            )
