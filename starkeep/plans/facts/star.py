"""Build, refresh and report on the sales star schema."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.functions.money import try_cast_money
from starkeep.jobs.star import declare_star_schema, refresh_star, set_up_star
from starkeep.jobs.tables import read_dimensions, stage
from starkeep.operators import staging
from starkeep.operators.views import star_join
from starkeep.plans.inputs import (
    STAR_STAGING,
    STAR_TABLES,
    open_tables,
    open_working_warehouse,
)
from starkeep.retail import SALES
from starkeep.sources.warehouse import Snapshot

# The order system keeps no history, so its dimension rows are loaded as effective from the epoch.
EPOCH_START = datetime(1970, 1, 1)

ORDER_SALES = replace(
    SALES,
    dimensions={role: spec.without_widths() for role, spec in SALES.dimensions.items()},
)


def star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its customer and store as of load time, and its current product."""
    tables = open_tables(spark, data_dir)
    name_columns = {
        "customer": ["full_name"],
        "product": ["product_name"],
        "store": ["store_name"],
    }
    sales = star_join(
        tables.read(SALES.table), SALES, read_dimensions(tables, SALES), **name_columns
    )
    return sales.select(
        "sale_id", "full_name", "product_name", "store_name", "quantity", "total_amount"
    )


def retail_star_first_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Set up an empty warehouse, load the oldest batch, and return the star schema report.

    The tables are registered for SQL access in `namespace`, which is generated if not given.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    namespace = namespace or f"retail_{uuid.uuid4().hex[:12]}"
    set_up_star(spark, SALES, warehouse.location, namespace)

    staged = {name: tables.read(name) for name in STAR_STAGING}
    if loaded_at := min(staging.get_load_times(*staged.values()), default=None):
        batch = {
            name: staging.filter_by_load_times(df, loaded_at)
            for name, df in staged.items()
        }
        with warehouse.begin() as txn:
            batch["stg_sales"] = stage(txn, batch["stg_sales"], SALES, loaded_at)
        refresh_star(batch, SALES, warehouse.location, loaded_at)
    return star_report(spark, warehouse.location)


def retail_star_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the existing star schema batch by batch and return a report of the new facts."""
    tables = open_tables(spark, data_dir)
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    with warehouse.begin() as txn:
        declare_star_schema(txn, SALES)

    staged = {name: tables.read(name) for name in STAR_STAGING}
    for loaded_at in staging.get_load_times(*staged.values()):
        batch = {
            name: staging.filter_by_load_times(df, loaded_at)
            for name, df in staged.items()
        }
        refresh_star(batch, SALES, warehouse.location, loaded_at)
    return build_new_sales_report(warehouse.snapshot(), since=tables)


def build_new_sales_report(tables: Snapshot, since: Snapshot) -> DataFrame:
    """Return the facts added after `since`, enriched with dimension IDs, names and cities."""
    sales = star_join(
        tables.read_added(SALES.table, since),
        SALES,
        read_dimensions(tables, SALES),
        # Join products first to avoid shuffling the wider customer columns with every sale.
        product=["product_name"],
        customer=["customer_id", "full_name", col("city").alias("customer_city")],
        store=["store_id", "store_name", col("city").alias("store_city")],
    )
    attribute_columns = [
        "full_name",
        "customer_city",
        "product_name",
        "store_name",
        "store_city",
    ]
    return sales.select(
        "sale_id", *SALES.staging_columns, *attribute_columns, "total_amount"
    )


def order_star_build(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the star schema from normalised order tables; return its facts with IDs and cities."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    batch = _build_batch_from_orders(spark, data_dir)
    refresh_star(batch, ORDER_SALES, warehouse.location, EPOCH_START)
    tables = warehouse.snapshot()
    sales = star_join(
        tables.read(SALES.table),
        SALES,
        read_dimensions(tables, SALES),
        customer=["customer_id", col("city").alias("customer_city")],
        store=["store_id", col("city").alias("store_city")],
    )
    fact_columns = ["sale_date", "quantity", "total_amount"]
    return sales.select(
        "sale_id", *SALES.business_keys, "customer_city", "store_city", *fact_columns
    )


def _build_batch_from_orders(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Map TPC-H parts to products, suppliers to stores, nations to cities, line items to sales."""
    customer, supplier, part, nation, orders, lineitem = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("customer", "supplier", "part", "nation", "orders", "lineitem")
    )
    customers = customer.join(nation, col("c_nationkey") == col("n_nationkey"), "left")
    stores = supplier.join(nation, col("s_nationkey") == col("n_nationkey"), "left")
    order_lines = lineitem.join(orders, col("l_orderkey") == col("o_orderkey"), "left")
    return {
        "stg_customers": customers.selectExpr(
            "c_custkey AS customer_id",
            "c_name AS full_name",
            "n_name AS city",
            "NULL AS email",
        ),
        "stg_stores": stores.selectExpr(
            "s_suppkey AS store_id", "s_name AS store_name", "n_name AS city"
        ),
        "stg_products": part.withColumn(
            "price", try_cast_money(col("p_retailprice"))
        ).selectExpr(
            "p_partkey AS product_id",
            "p_name AS product_name",
            "p_type AS category",
            "price",
        ),
        "stg_sales": order_lines.selectExpr(
            "o_custkey AS customer_id",
            "l_partkey AS product_id",
            "l_suppkey AS store_id",
            "CAST(o_orderdate AS date) AS sale_date",
            "TRY_CAST(l_quantity AS int) AS quantity",
        ),
    }
