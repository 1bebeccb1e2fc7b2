"""SCD Type 2 loads: dimensions that keep every version of each member."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starkeep.jobs.dimensions import load_backlog, load_dimension, load_snapshot
from starkeep.jobs.maintenance import add_attributes
from starkeep.operators import staging, type2
from starkeep.plans.dimensions.views import (
    register_customer_views,
    register_product_view,
)
from starkeep.plans.inputs import open_tables, read_table, open_working_warehouse
from starkeep.retail import CUSTOMER_HISTORY, CUSTOMERS, PRODUCT_HISTORY, STORES
from starkeep.sources.warehouse import Warehouse, empty_table
from starkeep.spec import Type2Dimension, money, text

CUSTOMERS_BY_CITY = replace(
    CUSTOMERS,
    attributes=(
        text("full_name", 100, tracked=False),
        text("city", 100),
        text("email", 100, tracked=False),
    ),
)

PRODUCT_HISTORY_WITH_SUPPLIER = replace(
    PRODUCT_HISTORY,
    attributes=(
        *map(text, ("product_name", "category", "brand", "supplier")),
        money("price"),
    ),
)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first product batch: one current version per product, with keys starting at 1."""
    spec = PRODUCT_HISTORY
    batch = staging.get_oldest_batch(read_table(spark, data_dir, "stg_products"))
    return type2.merge(
        empty_table(spark, spec.columns), staging.get_accepted_rows(batch, spec), spec
    )


def scd2_customer_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build a customer history from scratch. Each version ends the day before the next starts."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    history = _load_all_batches(warehouse, data_dir, CUSTOMER_HISTORY)
    register_customer_views(history)
    return history


def scd2_product_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the product history, tracking name, category, brand and price."""
    warehouse = open_working_warehouse(
        spark, data_dir, PRODUCT_HISTORY.table, at=location
    )
    history = _load_all_batches(warehouse, data_dir, PRODUCT_HISTORY)
    register_product_view(history)
    return history


def scd2_customer_half_open(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the star schema's customer history, which uses exclusive end dates."""
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    return _load_all_batches(warehouse, data_dir, CUSTOMERS)


def scd2_store_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load the store history from a feed that contains duplicate rows."""
    warehouse = open_working_warehouse(spark, data_dir, STORES.table, at=location)
    return _load_all_batches(warehouse, data_dir, STORES)


def scd_hybrid_customer_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Track history for city only (Type 2); overwrite name and email on all versions (Type 1)."""
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    staged = read_table(spark, data_dir, "stg_customers")
    load_backlog(staged, CUSTOMERS_BY_CITY, warehouse.location)
    return warehouse.read(CUSTOMERS.table)


def scd2_add_tracked_column(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Add supplier as a tracked column: backfill it on current versions, commit, and then load."""
    tables = open_tables(spark, data_dir)
    spec = PRODUCT_HISTORY_WITH_SUPPLIER
    warehouse = open_working_warehouse(spark, data_dir, spec.table, at=location)
    suppliers = tables.read("dim_products").select("product_id", "supplier")
    add_attributes(suppliers, spec, warehouse.location)
    load_backlog(tables.read("stg_products"), spec, warehouse.location)
    return warehouse.read(spec.table).select(*spec.columns)


def scd2_snapshot_retire(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the oldest product batch as a full snapshot, retiring products missing from it.

    Returns every version labelled with the load's action: kept, expired, retired or inserted.
    """
    tables = open_tables(spark, data_dir)
    spec = PRODUCT_HISTORY.without_widths()
    warehouse = open_working_warehouse(spark, data_dir, spec.table, at=location)
    staged = tables.read("stg_products")
    loaded_at, snapshot = next(staging.batches(staged), (None, staged))
    if loaded_at:
        load_snapshot(snapshot, spec, warehouse.location, loaded_at)
    return type2.label_versions(
        tables.read(spec.table), warehouse.read(spec.table), snapshot, spec
    )


def _load_all_batches(
    warehouse: Warehouse, data_dir: str, spec: Type2Dimension
) -> DataFrame:
    with warehouse.begin() as txn:
        txn.declare(spec.table, spec.columns)
    staged = read_table(warehouse.spark, data_dir, spec.staging_table)
    for loaded_at, batch in staging.batches(staged):
        load_dimension(batch, spec, warehouse.location, loaded_at)
    return warehouse.read(spec.table)
