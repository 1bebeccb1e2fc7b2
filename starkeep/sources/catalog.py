"""Expose warehouse tables to SQL users as views in the Spark catalog."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache, partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from starkeep.session import run_concurrently
from starkeep.spec import quoted

if TYPE_CHECKING:
    from starkeep.sources.warehouse import Snapshot, Warehouse


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view `name` and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_table_views(
    warehouse: Warehouse, namespace: str, views: Mapping[str, str] | None = None
) -> None:
    """Register a `<namespace>.<table>` view per table that tracks its latest published version.

    The namespace is a Spark catalog database and is created if missing. `views` maps additional
    view names to SQL queries, which reference tables as `{namespace}.<table>`.
    """
    with warehouse.begin() as load:
        load.declare_namespace(namespace, views or {})


def follow(current: Snapshot, before: Snapshot, location: str) -> None:
    """Sync the views in the warehouse's namespaces with the newly published snapshot.

    Each view is replaced atomically, but the sync is not atomic across views. The database comment
    records the last synced load, so a stale or missing namespace is rebuilt in full.
    """
    spark = current.spark

    def build_comment(snapshot: Snapshot) -> str:
        return f"Load {snapshot.number} of {location}"

    def create_view(namespace: str, name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(f'{namespace}.{name}')} AS {query}")

    def create_table_view(namespace: str, table: str) -> None:
        create_view(namespace, table, _build_select_sql(current, table))

    for namespace, views in current.namespaces.items():
        db_location = _to_sql_literal(f"{location}/_catalog")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {db_location}"
        )
        is_in_sync = spark.catalog.getDatabase(
            quoted(namespace)
        ).description == build_comment(before)
        view_schemas = {
            table: before.columns(table) for table in before.tables if is_in_sync
        }
        schema_changed_tables = [
            table
            for table in current.tables
            if view_schemas.get(table) != current.columns(table)
        ]
        data_changed_tables = [
            table
            for table in current.tables
            if before.folders(table) != current.folders(table)
        ]
        run_concurrently(
            spark,
            *(
                partial(create_table_view, namespace, table)
                for table in {*schema_changed_tables, *data_changed_tables}
            ),
        )
        if schema_changed_tables or views != before.namespaces.get(namespace):
            for name, query in views.items():
                create_view(
                    namespace, name, query.replace("{namespace}", quoted(namespace))
                )
        spark.sql(
            f"COMMENT ON DATABASE {quoted(namespace)} IS {_to_sql_literal(build_comment(current))}"
        )


def _build_select_sql(snapshot: Snapshot, table: str) -> str:
    """Build the SQL to read a table, combining folders with the same columns into one scan."""

    def build_select_clause(available_columns: frozenset[str]) -> str:
        return "SELECT " + ", ".join(
            f"CAST({quoted(name) if name in available_columns else 'NULL'} AS {data_type}) AS {quoted(name)}"
            for name, data_type in snapshot.columns(table).items()
        )

    scan_groups = defaultdict(list)
    for folder, available_columns in _iter_folder_columns(snapshot, table):
        base_path, table_segment, subdir = folder.rpartition(f"/{table}/")
        scan_groups[
            available_columns, base_path + table_segment if table_segment else folder
        ].append(subdir if table_segment else "")
    scan_queries = (
        f"{build_select_clause(available_columns)} FROM parquet.`{_build_glob_pattern(base_path, subdirs).replace('`', '``')}`"
        for (available_columns, base_path), subdirs in scan_groups.items()
    )
    return (
        " UNION ALL ".join(scan_queries)
        or f"{build_select_clause(frozenset())} WHERE false"
    )


def _iter_folder_columns(
    snapshot: Snapshot, table: str
) -> Iterator[tuple[str, frozenset[str]]]:
    """Yield each of the table's folders with the columns it contains.

    Schema evolution only adds columns, so bisecting avoids reading most folders' schemas.
    """

    @cache
    def read_columns(folder: str) -> frozenset[str]:
        return frozenset(snapshot.spark.read.parquet(folder).columns) & set(
            snapshot.columns(table)
        )

    def bisect(folders: list[str]) -> Iterator[tuple[str, frozenset[str]]]:
        if len(folders) < 2 or read_columns(folders[0]) == read_columns(folders[-1]):
            yield from ((folder, read_columns(folders[0])) for folder in folders)
        else:
            yield from bisect(folders[: len(folders) // 2])
            yield from bisect(folders[len(folders) // 2 :])

    return bisect(snapshot.folders(table))


def _build_glob_pattern(base_path: str, subdirs: list[str]) -> str:
    return base_path + (
        subdirs[0] if len(subdirs) == 1 else "{" + ",".join(subdirs) + "}"
    )


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
