"""Named views and ordered listings of the dimensions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starkeep.functions.dates import timestamp
from starkeep.functions.money import MONEY_SUM_TYPE, total
from starkeep.jobs.maintenance import export_listing
from starkeep.jobs.star import load_dimensions
from starkeep.operators import staging
from starkeep.operators.relational import union_all
from starkeep.operators.views import get_current_rows, list_versions, with_status
from starkeep.plans.inputs import read_table, open_working_warehouse
from starkeep.retail import (
    AUDITED_PRODUCTS,
    CUSTOMERS,
    PRODUCT_HISTORY,
    STORES,
    TABLES,
    VIEWS,
)
from starkeep.session import checkpointed
from starkeep.sources.catalog import register_table_views, register_view
from starkeep.sources.warehouse import Warehouse, empty_table
from starkeep.spec import LOADED_AT, TIMESTAMP

# Per-row SQL expressions for each view, summed into metrics that describe the warehouse state.
_VIEW_METRICS = {
    "customer_versions": {"customer_versions": "1"},
    "customer_status": {"historical_versions": "int(status = 'Historical')"},
    "active_products": {"active_versions": "1", "active_price_sum": "price"},
    "stg_products_clean": {
        "staged_rows": "1",
        "uncategorised_rows": "int(category IS NULL)",
    },
}
_METRIC_TYPES = {
    name: "bigint" for metrics in _VIEW_METRICS.values() for name in metrics
}
_METRIC_TYPES["active_price_sum"] = MONEY_SUM_TYPE


def set_up_views(warehouse: Warehouse, namespace: str) -> None:
    """Create missing tables and register `retail.VIEWS` in `namespace`, refreshed on every load."""
    with warehouse.begin() as txn:
        for table in (
            CUSTOMERS.table,
            PRODUCT_HISTORY.table,
            PRODUCT_HISTORY.staging_table,
        ):
            txn.declare(table, TABLES[table])
    register_table_views(warehouse, namespace, VIEWS)


def live_warehouse_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views once, load customers and products, and return view metrics per batch."""
    specs = (CUSTOMERS, PRODUCT_HISTORY)
    namespace = f"retail_{uuid.uuid4().hex[:12]}"
    warehouse = open_working_warehouse(spark, data_dir, *(spec.table for spec in specs))
    set_up_views(warehouse, namespace)

    staged = {
        spec.staging_table: read_table(spark, data_dir, spec.staging_table)
        for spec in specs
    }
    batch_metrics = [empty_table(spark, {LOADED_AT: TIMESTAMP, **_METRIC_TYPES})]
    for loaded_at in staging.get_load_times(*staged.values()):
        batch = {
            name: staging.filter_by_load_times(df, loaded_at)
            for name, df in staged.items()
        }
        load_dimensions(batch, specs, warehouse.location, loaded_at)
        batch_metrics.append(
            _compute_view_metrics(spark, namespace).withColumn(
                LOADED_AT, timestamp(loaded_at)
            )
        )
    return union_all(batch_metrics)


def _compute_view_metrics(spark: SparkSession, namespace: str) -> DataFrame:
    metric_rows = union_all(
        spark.table(f"{namespace}.{view}").selectExpr(
            *(f"{expr} AS {name}" for name, expr in metrics.items())
        )
        for view, metrics in _VIEW_METRICS.items()
    )
    return checkpointed(
        metric_rows.agg(
            *(total(name, dtype).alias(name) for name, dtype in _METRIC_TYPES.items())
        )
    )


def register_product_view(history: DataFrame) -> DataFrame:
    """Create or replace the view `active_products`, and return it."""
    return register_view(get_current_rows(history), "active_products")


def register_customer_views(history: DataFrame) -> DataFrame:
    """Create or replace `customer_versions` and the derived `customer_status`; return the latter."""
    versions = register_view(history, "customer_versions")
    return register_view(with_status(versions), "customer_status")


def active_products_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version that is flagged current."""
    return register_product_view(read_table(spark, data_dir, "dim_product_history"))


def customer_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version, labelled Current or Historical."""
    return register_customer_views(read_table(spark, data_dir, "dim_customers"))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer versions, sorted and numbered by ID and start date."""
    return list_versions(read_table(spark, data_dir, "dim_customers"), CUSTOMERS)


def store_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all store versions, sorted and numbered by ID and start date."""
    return list_versions(read_table(spark, data_dir, "dim_stores"), STORES)


def product_listing_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the product dimension as files sorted by ID, and return the rows read back."""
    warehouse = open_working_warehouse(spark, data_dir, "dim_products", at=location)
    return export_listing(spark, AUDITED_PRODUCTS, warehouse.location)
