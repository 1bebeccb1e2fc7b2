"""SCD Type 1 loads: dimensions that keep only the current state of each member."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import BatchRefused
from starkeep.jobs.dimensions import load_backlog, load_dimension
from starkeep.operators import staging, type1
from starkeep.plans.inputs import open_tables, read_table, open_working_warehouse
from starkeep.retail import (
    AUDITED_CUSTOMERS,
    AUDITED_PRODUCTS,
    CLEANED_PRODUCTS,
    PRODUCTS,
)
from starkeep.sources.warehouse import empty_table
from starkeep.spec import ACTION, LOADED_AT

log = logging.getLogger(__name__)


def scd1_product_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the audited product dimension from the oldest batch's valid rows, with keys from 1."""
    spec = AUDITED_PRODUCTS
    batch = staging.get_oldest_batch(read_table(spark, data_dir, "stg_products"))
    return type1.merge(
        empty_table(spark, spec.columns), staging.get_accepted_rows(batch, spec), spec
    )


def scd1_product_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each product batch in its own transaction and return the final dimension.

    A batch with any validation error is rejected and logged. Later batches are still applied.
    """
    warehouse = open_working_warehouse(spark, data_dir, "dim_products", at=location)
    for loaded_at, batch in staging.batches(
        read_table(spark, data_dir, "stg_products")
    ):
        try:
            report = load_dimension(
                batch, AUDITED_PRODUCTS, warehouse.location, loaded_at
            )
            log.info("Batch of %s committed: %s", loaded_at, report.action_counts())
        except BatchRefused as exc:
            log.error("Batch refused: %s", exc)
    return warehouse.read("dim_products")


def scd1_customer_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Seed an empty customer dimension with the oldest batch, and upsert each later one."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    with warehouse.begin() as txn:
        txn.declare(AUDITED_CUSTOMERS.table, AUDITED_CUSTOMERS.columns)
    for loaded_at, batch in staging.batches(
        read_table(spark, data_dir, "stg_customers")
    ):
        load_dimension(batch, AUDITED_CUSTOMERS, warehouse.location, loaded_at)
    return warehouse.read(AUDITED_CUSTOMERS.table)


def scd1_cleaned_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert products from trimmed staging rows, so padding and blanks do not trigger updates."""
    warehouse = open_working_warehouse(spark, data_dir, "dim_products", at=location)
    load_backlog(
        read_table(spark, data_dir, "stg_products"),
        CLEANED_PRODUCTS,
        warehouse.location,
    )
    return warehouse.read("dim_products")


def scd1_product_overwrite(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the star schema's products with every staged row, without change detection.

    Returns only the columns that the load sets. The stored table retains all other columns.
    """
    warehouse = open_working_warehouse(spark, data_dir, PRODUCTS.table, at=location)
    load_backlog(
        read_table(spark, data_dir, "stg_products"), PRODUCTS, warehouse.location
    )
    return warehouse.read(PRODUCTS.table).select(*PRODUCTS.member_columns)


def scd1_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products each batch inserts or updates, with their old and new prices."""
    tables = open_tables(spark, data_dir)
    spec = AUDITED_PRODUCTS.without_widths()
    accepted = staging.get_accepted_rows(tables.read("stg_products"), spec)
    changes = type1.find_changes(tables.read("dim_products"), accepted, spec)
    return changes.selectExpr(
        LOADED_AT, "product_id", ACTION, "old_price", "price AS new_price"
    )


def scd1_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert and update counts that the transactional product load reports per batch."""
    tables = open_tables(spark, data_dir)
    accepted = staging.filter_valid_batches(
        tables.read("stg_products"), AUDITED_PRODUCTS
    )
    changes = type1.find_changes(
        tables.read("dim_products"), accepted, AUDITED_PRODUCTS
    )
    return type1.summarize_actions(changes)
