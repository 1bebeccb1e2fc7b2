"""Helpers for opening a plan's input tables and working warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.jobs.tables import declare_star_keys
from starkeep.retail import SALES, TABLES
from starkeep.session import new_scratch_path
from starkeep.sources.warehouse import Snapshot, Warehouse

STAR_DIMENSIONS = tuple(spec.table for spec in SALES.dimensions.values())
STAR_TABLES = (*STAR_DIMENSIONS, SALES.table)
STAR_STAGING = tuple(SALES.by_staging_table)


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the retail tables from a published warehouse, falling back to `<name>.parquet` files."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.snapshot()
    if snapshot.tables:
        return snapshot
    paths = {name: f"{warehouse.location}/{name}.parquet" for name in TABLES}
    return Snapshot.of_parquet(spark, paths, TABLES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a retail table with its declared schema."""
    return open_tables(spark, data_dir).read(name)


def open_working_warehouse(
    spark: SparkSession, data_dir: str, *tables: str, at: str | None = None
) -> Warehouse:
    """Open the warehouse at path `at`, or create a scratch warehouse if no path is given.

    Any of `tables` missing from the warehouse are initialized from `data_dir`.
    """
    warehouse = Warehouse(spark, at or new_scratch_path(spark, "warehouse"))
    with warehouse.begin() as load:
        load.adopt(open_tables(spark, data_dir), *tables)
        if SALES.table in load.tables:
            declare_star_keys(load, SALES)
    return warehouse
