"""Atomic publishing of plain Parquet tables.

Data files are immutable. A load writes new folders and then publishes one small manifest that
lists every table's folders and the batches ingested so far. Readers use the latest manifest, so
they see all of a load's changes or none, and never read files left by an aborted load. Published
data is never deleted; `Warehouse.unused_folders` lists what can be cleaned up.

The manifest also stores the key constraints that every load must satisfy, and the SQL namespaces
that are kept in sync with it.

    <location>/_published/0000000007.json
    <location>/<table>/<write_id>/part-*.parquet
    <location>/<table>/<column>=<value>/<write_id>/part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, when

from starkeep.errors import ConcurrentLoad
from starkeep.functions.dates import as_utc
from starkeep.sources import catalog, constraints
from starkeep.sources.files import HadoopFileSystem, count_parquet_rows
from starkeep.spec import Columns, to_ddl

_PUBLISHED = "_published"
# Replaces the warehouse location in stored manifests, so that a warehouse can be moved or copied.
_WAREHOUSE_PLACEHOLDER = "<warehouse>"


class Partitioning(NamedTuple):
    """Partitions a table into `<name>=<value>` folders; `value` must be a short, non-null string."""

    name: str
    value: Column


@dataclass
class Manifest:
    """Published table metadata. `folders` maps each table folder to its partition value, if any."""

    number: int = 0
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    folders: dict[str, dict[str, str | None]] = field(default_factory=dict)
    batches: dict[str, list[str]] = field(default_factory=dict)
    receipts: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    keys: dict[str, list[list[str]]] = field(default_factory=dict)
    references: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    namespaces: dict[str, dict[str, str]] = field(default_factory=dict)

    def rebased(self, old_root: str, new_root: str) -> Manifest:
        """Return a copy with the `old_root` prefix of folder paths replaced by `new_root`."""

        def rebase_path(folder: str) -> str:
            return (
                new_root + folder.removeprefix(old_root)
                if folder.startswith(f"{old_root}/")
                else folder
            )

        folders = {
            table: {
                rebase_path(folder): partition
                for folder, partition in table_folders.items()
            }
            for table, table_folders in self.folders.items()
        }
        return replace(self, folders=folders)


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    null_columns = (
        lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    )
    return spark.range(0).select(*null_columns).where(lit(False))


class Snapshot:
    """A consistent view of all tables as of one load, isolated from later loads."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self.spark = spark
        self._manifest = manifest

    @staticmethod
    def of_parquet(
        spark: SparkSession, paths: Mapping[str, str], columns: Mapping[str, Columns]
    ) -> Snapshot:
        """Create a snapshot of external Parquet tables, using their declared schemas."""
        folders = {table: {path: None} for table, path in paths.items()}
        return Snapshot(
            spark,
            Manifest(0, {table: dict(columns[table]) for table in paths}, folders),
        )

    @property
    def tables(self) -> list[str]:
        return sorted(self._manifest.columns)

    @property
    def number(self) -> int:
        """The manifest version, which is the number of loads published so far."""
        return self._manifest.number

    @property
    def namespaces(self) -> Mapping[str, Mapping[str, str]]:
        """The SQL namespaces that expose the tables, each mapped to its additional views."""
        return self._manifest.namespaces

    def keys(self, table: str) -> list[list[str]]:
        """The sets of columns that are unique and never null, a surrogate key first."""
        return self._manifest.keys.get(table, [])

    def references(self, table: str) -> Mapping[str, list[str]]:
        """Return the foreign keys of `table`, mapping each parent table to the shared key columns."""
        return self._manifest.references.get(table, {})

    def referrers(self, table: str) -> list[str]:
        return [child for child in self.tables if table in self.references(child)]

    def columns(self, table: str) -> Columns:
        if table not in self._manifest.columns:
            raise KeyError(f"No table {table!r}; the warehouse has {self.tables}")
        return self._manifest.columns[table]

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's folders, pruned to `partitions`; unpartitioned ones are never pruned."""
        return [
            folder
            for folder, partition in self._manifest.folders.get(table, {}).items()
            if partitions is None or partition is None or partition in partitions
        ]

    def partitions(self, table: str) -> set[str]:
        return set(self._manifest.folders.get(table, {}).values()) - {None}

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `table`, optionally only from the folders that may contain `partitions`."""
        return self.scan(table, self.folders(table, partitions))

    def read_added(self, table: str, since: Snapshot) -> DataFrame:
        """Read the rows written to `table` after the snapshot `since`, skipping older files."""
        return self.scan(table, self.folders_added(table, since))

    def folders_added(self, table: str, since: Snapshot) -> list[str]:
        previous_folders = set(since.folders(table))
        return [
            folder for folder in self.folders(table) if folder not in previous_folders
        ]

    def batches(self, table: str) -> list[datetime]:
        """Return the load times of the batches ingested into `table`, oldest first."""
        return sorted(
            map(datetime.fromisoformat, self._manifest.batches.get(table, []))
        )

    def has_batch(self, table: str, loaded_at: datetime) -> bool:
        return as_utc(loaded_at) in self.batches(table)

    def new_batches(self, table: str, load_times: Iterable[datetime]) -> list[datetime]:
        """Return the `load_times` not yet ingested into `table`, oldest first."""
        return sorted(set(map(as_utc, load_times)) - set(self.batches(table)))

    def receipts(self, table: str, loaded_at: datetime) -> list[str]:
        """Return the fingerprints of the deliveries recorded for one batch of `table`."""
        return self._manifest.receipts.get(table, {}).get(
            as_utc(loaded_at).isoformat(), []
        )

    def mark(self, name: str) -> int | None:
        """Return a counter persisted across loads, such as a table's surrogate key high-water mark."""
        return self._manifest.marks.get(name)

    def scan(self, table: str, folders: list[str]) -> DataFrame:
        """Read `folders` using the current schema of `table`."""
        if not folders:
            return empty_table(self.spark, self.columns(table))
        return self.spark.read.schema(to_ddl(self.columns(table))).parquet(*folders)

    def count(self, table: str, folders: list[str]) -> int:
        """Count the rows in `folders` from the Parquet footers, without scanning the data."""
        return (
            count_parquet_rows(self.spark, self.scan(table, folders).inputFiles())
            if folders
            else 0
        )


class Load(Snapshot):
    """A multi-table transaction whose changes become visible atomically on `publish`.

    A load reads its own writes, and different threads may write different tables. As a context
    manager, it publishes on exit unless the block raises. `before` is its baseline snapshot.
    """

    def __init__(self, warehouse: Warehouse, manifest: Manifest) -> None:
        super().__init__(warehouse.spark, manifest)
        self._warehouse = warehouse
        self._published = deepcopy(manifest)
        self.before = Snapshot(self.spark, deepcopy(manifest))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type: type[BaseException] | None, *_: object) -> None:
        if error_type is None:
            self.publish()

    def so_far(self) -> Snapshot:
        """Return a snapshot that includes this load's changes so far, but not its later ones."""
        return Snapshot(self.spark, deepcopy(self._manifest))

    def declare(self, table: str, columns: Columns) -> None:
        """Create `table` if needed and add any missing columns, which are null in existing rows."""
        stored_columns = self._manifest.columns.get(table, {})
        type_conflicts = [
            name
            for name in columns
            if stored_columns.get(name, columns[name]) != columns[name]
        ]
        if type_conflicts:
            raise ValueError(
                f"{table} stores {type_conflicts} under other types: {stored_columns}"
            )
        self._manifest.columns[table] = {**stored_columns, **columns}

    def declare_keys(
        self,
        table: str,
        keys: Iterable[Sequence[str]],
        references: Mapping[str, Sequence[str]],
    ) -> None:
        """Declare unique keys and foreign keys to enforce on this and every later load."""
        self._manifest.keys[table] = [list(key) for key in keys]
        for parent, key in references.items():
            self._manifest.references.setdefault(table, {})[parent] = list(key)

    def declare_namespace(self, namespace: str, views: Mapping[str, str]) -> None:
        self._manifest.namespaces.setdefault(namespace, {}).update(views)

    def drop_columns(self, table: str, *names: str) -> None:
        """Drop columns from the schema only; the data files still contain them."""
        remaining_columns = {
            name: data_type
            for name, data_type in self.columns(table).items()
            if name not in names
        }
        self._manifest.columns[table] = remaining_columns

    def adopt(self, source: Snapshot, *tables: str) -> None:
        """Shallow-clone any of `tables` that do not exist yet from `source`, sharing its files."""
        for table in set(tables) - set(self.tables):
            self.declare(table, source.columns(table))
            self._manifest.folders[table] = dict(
                source._manifest.folders.get(table, {})
            )
            self._manifest.receipts[table] = deepcopy(
                source._manifest.receipts.get(table, {})
            )
            self.record_batches(table, source.batches(table))
            if source.mark(table) is not None:
                self.set_mark(table, source.mark(table))
            foreign_keys = {
                parent: key
                for parent, key in source.references(table).items()
                if parent in tables
            }
            self.declare_keys(table, source.keys(table), foreign_keys)
            # Add the rows to the baseline, so existing violations do not count against this load.
            self.before._manifest.folders[table] = dict(self._manifest.folders[table])

    def carry_over(self, table: str) -> None:
        """Treat the current rows of `table` as pre-existing, so that they skip constraint checks.

        Use only for rows that were copied at most once each, with keys and foreign keys unchanged.
        """
        self.before._manifest.folders[table] = dict(
            self._manifest.folders.get(table, {})
        )

    def append(
        self, table: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Append `df` to `table` and return the written rows, read back from storage."""
        self.declare(table, dict(df.dtypes))
        return self._add(
            table, self._write(table, self._with_all_columns(table, df), partitioning)
        )

    def append_either(
        self,
        df: DataFrame,
        condition: Column,
        table: str,
        other_table: str,
        partitioning: Partitioning | None,
    ) -> DataFrame:
        """Append rows matching `condition` to `table` and the rest to `other_table`, in one write.

        Both tables must already be declared, and each keeps its own schema. Returns the matching
        rows, read back from storage.
        """
        table_columns = self.columns(table)
        other_columns = self.columns(other_table)
        df = self._with_all_columns(other_table, self._with_all_columns(table, df))
        data_exprs = {name: col(name) for name in {**table_columns, **other_columns}}
        data_exprs |= {
            name: when(condition, data_exprs[name])
            for name in table_columns.keys() - other_columns.keys()
        }
        data_exprs |= {
            name: when(~condition, data_exprs[name])
            for name in other_columns.keys() - table_columns.keys()
        }
        partition_exprs = {
            "wanted": condition,
            **(
                {partitioning.name: when(condition, partitioning.value)}
                if partitioning
                else {}
            ),
        }
        routed_df = df.select(
            *(expr.alias(name) for name, expr in (data_exprs | partition_exprs).items())
        )

        with self._working_folder() as folder:
            routed_df.write.partitionBy(*partition_exprs).parquet(folder)
            unmatched_folder = f"{folder}/wanted=false"
            for name in (
                list(self._warehouse.files.names_in(unmatched_folder))
                if partitioning
                else [""]
            ):
                self._add(
                    other_table,
                    self._move_in(other_table, f"{unmatched_folder}/{name}", None),
                )
            return self._add(
                table, self._move_in(table, f"{folder}/wanted=true", partitioning)
            )

    def replace(
        self, table: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> DataFrame:
        """Overwrite the data and schema of `table` with `df`, and return the written rows."""
        self._manifest.folders[table] = self._write(table, df, partitioning)
        self._manifest.columns[table] = dict(df.dtypes)
        return self.read(table)

    def rewrite(
        self,
        table: str,
        partitions: Collection[str] | None,
        df: DataFrame,
        partitioning: Partitioning | None = None,
    ) -> DataFrame:
        """Overwrite the rows of `read(table, partitions)` with `df`, and return the written rows.

        Rows that now belong to another partition are appended there.
        """
        return self._exchange(table, self.folders(table, partitions), df, partitioning)

    def delete(
        self,
        table: str,
        condition: Column,
        partitioning: Partitioning | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Delete and return the rows matching `condition`, rewriting only the affected folders.

        Pass `partitions` to limit the search when the rows are known to be in those partitions.
        """
        folders = self._folders_holding(
            table, condition, self.folders(table, partitions)
        )
        df = self.scan(table, folders)
        if folders:
            self._exchange(
                table, folders, df.where(~condition.eqNullSafe(True)), partitioning
            )
        return df.where(condition)

    def record_batches(self, table: str, load_times: Iterable[datetime]) -> None:
        recorded = self._manifest.batches.setdefault(table, [])
        recorded.extend(
            loaded_at.isoformat() for loaded_at in self.new_batches(table, load_times)
        )

    def record_receipt(self, table: str, loaded_at: datetime, fingerprint: str) -> None:
        receipts = self._manifest.receipts.setdefault(table, {})
        receipts[as_utc(loaded_at).isoformat()] = sorted(
            {*self.receipts(table, loaded_at), fingerprint}
        )

    def forget_batches(self, table: str, after: date) -> None:
        """Clear the records of batches loaded after the given date, so they can be reloaded."""
        retained_batches = [
            loaded_at.isoformat()
            for loaded_at in self.batches(table)
            if loaded_at.date() <= after
        ]
        receipts = self._manifest.receipts.get(table, {})
        self._manifest.batches[table] = retained_batches
        self._manifest.receipts[table] = {
            batch: receipts[batch] for batch in retained_batches if batch in receipts
        }

    def set_mark(self, name: str, value: int) -> None:
        self._manifest.marks[name] = value

    def start_mark(self, name: str, value: int) -> None:
        """Initialize a high-water mark to a value derived from existing rows, in `before` as well."""
        self._manifest.marks[name] = self.before._manifest.marks[name] = value

    def publish(self) -> None:
        """Commit all changes atomically. No manifest is written if nothing changed.

        On `BrokenConstraint` or `ConcurrentLoad`, the published state is left unchanged.
        """
        fs = self._warehouse.files
        location = self._warehouse.location
        previous_snapshot = Snapshot(self.spark, self._published)
        if self._manifest != self._published:
            constraints.enforce_constraints(self)
            self._manifest.number += 1
            temp_path = f"{location}/{_PUBLISHED}/_{uuid.uuid4().hex}"
            fs.write_text(
                temp_path,
                json.dumps(
                    asdict(self._manifest.rebased(location, _WAREHOUSE_PLACEHOLDER))
                ),
            )
            try:
                fs.move(temp_path, self._warehouse.manifest_path(self.number))
            except FileExistsError as error:
                raise ConcurrentLoad(
                    f"Another load has published to {location}"
                ) from error
            self._published = deepcopy(self._manifest)
            self.before = Snapshot(self.spark, deepcopy(self._manifest))
        catalog.follow(self, previous_snapshot, location)

    def _folders_holding(
        self, table: str, condition: Column, candidates: list[str]
    ) -> list[str]:
        if not candidates:
            return []
        qualify = self._warehouse.files.qualified
        parent_folder = regexp_replace("_metadata.file_path", "/[^/]*$", "")
        matches = (
            self.scan(table, candidates)
            .where(condition)
            .select(parent_folder)
            .distinct()
            .collect()
        )
        matched_folders = {qualify(unquote(path)) for (path,) in matches}
        # An adopted table may be a single file, so also match on each entry's parent folder.
        candidate_paths = {
            folder: {qualify(folder), qualify(folder).rpartition("/")[0]}
            for folder in candidates
        }
        if matched_folders.difference(*candidate_paths.values()):
            return candidates
        return [
            folder
            for folder in candidate_paths
            if candidate_paths[folder] & matched_folders
        ]

    def _with_all_columns(self, table: str, df: DataFrame) -> DataFrame:
        missing_columns = self.columns(table).keys() - set(df.columns)
        return df.withColumns(
            {
                name: lit(None).cast(self.columns(table)[name])
                for name in missing_columns
            }
        )

    def _add(self, table: str, new_folders: dict[str, str | None]) -> DataFrame:
        self._manifest.folders.setdefault(table, {}).update(new_folders)
        return self.scan(table, list(new_folders))

    def _exchange(
        self,
        table: str,
        old_folders: list[str],
        df: DataFrame,
        partitioning: Partitioning | None,
    ) -> DataFrame:
        written_df = self.append(table, df, partitioning)
        for folder in old_folders:
            del self._manifest.folders[table][folder]
        return written_df

    @contextmanager
    def _working_folder(self) -> Iterator[str]:
        """Yield a unique temporary path on the warehouse's file system, and delete it on exit."""
        folder = f"{self._warehouse.location}/working-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._warehouse.files.remove_own(folder)

    def _write(
        self, table: str, df: DataFrame, partitioning: Partitioning | None
    ) -> dict[str, str | None]:
        if partitioning is None:
            folder = f"{self._warehouse.location}/{table}/{uuid.uuid4().hex}"
            df.write.parquet(folder)
            return {folder: None}
        # Write to a temporary folder first: Spark jobs that share an output folder conflict.
        with self._working_folder() as folder:
            df.withColumn(partitioning.name, partitioning.value).write.partitionBy(
                partitioning.name
            ).parquet(folder)
            return self._move_in(table, folder, partitioning)

    def _move_in(
        self, table: str, folder: str, partitioning: Partitioning | None
    ) -> dict[str, str | None]:
        """Move the output just written to `folder` to its final location under the table's path."""
        fs, new_folders = self._warehouse.files, {}
        table_path = f"{self._warehouse.location}/{table}"
        write_id = uuid.uuid4().hex
        if partitioning is None and fs.exists(folder):
            fs.move(folder, f"{table_path}/{write_id}")
            return {f"{table_path}/{write_id}": None}
        for partition in fs.names_in(folder):
            fs.move(f"{folder}/{partition}", f"{table_path}/{partition}/{write_id}")
            new_folders[f"{table_path}/{partition}/{write_id}"] = partition.partition(
                "="
            )[2]
        return new_folders


class Warehouse:
    """The tables under `location`, which must be on a file system with atomic renames."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.location = self.files.qualified(location)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self._newest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read one published table. Use `snapshot` for consistent reads across several tables."""
        return self.snapshot().read(table)

    def begin(self) -> Load:
        return Load(self, self._newest_manifest())

    def unused_folders(self, table: str) -> list[str]:
        """List folders from superseded versions and aborted loads; delete only while no job runs."""

        def iter_data_folders(folder: str) -> Iterator[str]:
            for name in self.files.names_in(folder):
                yield from (
                    iter_data_folders(f"{folder}/{name}")
                    if "=" in name
                    else [f"{folder}/{name}"]
                )

        active_folders = set(self.snapshot().folders(table))
        return [
            folder
            for folder in iter_data_folders(f"{self.location}/{table}")
            if folder not in active_folders
        ]

    def manifest_path(self, version: int) -> str:
        return f"{self.location}/{_PUBLISHED}/{version:010d}.json"

    def _newest_manifest(self) -> Manifest:
        """Read the latest manifest. Versions have no gaps, so exponential search finds it quickly."""
        file_name = next(self.files.names_in(f"{self.location}/{_PUBLISHED}"), None)
        if file_name is None:
            return Manifest()
        version = int(file_name.removesuffix(".json"))
        step = 1
        while step:
            exists = self.files.exists(self.manifest_path(version + step))
            version, step = (
                (version + step, step * 2) if exists else (version, step // 2)
            )
        manifest_data = json.loads(self.files.read_text(self.manifest_path(version)))
        return Manifest(**manifest_data).rebased(_WAREHOUSE_PLACEHOLDER, self.location)
