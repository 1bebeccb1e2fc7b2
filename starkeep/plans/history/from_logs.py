"""History plans that take effective dates from the source records instead of the load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkeep.jobs import maintenance
from starkeep.operators import changelog
from starkeep.plans.inputs import open_tables, read_table, open_working_warehouse
from starkeep.retail import CUSTOMERS
from starkeep.spec import (
    END_DATE,
    IS_CURRENT,
    START_DATE,
    Attribute,
    EndDate,
    Type2Dimension,
)

SUPPLY_TERMS = Type2Dimension(
    table="dim_supply_terms",
    staging_table="lineitem",
    business_key={"l_partkey": "bigint", "l_suppkey": "bigint"},
    surrogate_key="terms_sk",
    attributes=(Attribute("l_discount", "double"), Attribute("l_tax", "double")),
    end_date=EndDate.INCLUSIVE,
)


def scd2_backfill_from_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the customer history from the change log, one version per day with a net change."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    change_log = read_table(spark, data_dir, "customer_change_log")
    return maintenance.backfill_history(change_log, CUSTOMERS, warehouse.location)


def scd2_late_change_splice(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert late-arriving customer changes into the existing history at their effective dates."""
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    change_log = read_table(spark, data_dir, "customer_change_log")
    return maintenance.apply_backdated_changes(
        change_log, CUSTOMERS, warehouse.location
    )


def scd1_change_log_apply(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the logged inserts, updates and deletes, and publish one row per active customer."""
    tables = open_tables(spark, data_dir)
    change_log = tables.read("customer_change_log")
    customers = changelog.get_current_state(
        tables.read(CUSTOMERS.table), change_log, CUSTOMERS
    )
    with open_working_warehouse(spark, data_dir, at=location).begin() as load:
        return load.replace("current_customers", customers)


def scd2_composite_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discount and tax history per part and supplier from each day's last shipment."""
    spec = SUPPLY_TERMS
    order_by = ["l_shipdate", "l_orderkey", "l_linenumber", *spec.attribute_names]
    shipments = spark.read.parquet(f"{data_dir}/lineitem.parquet").select(
        *spec.keys, *order_by
    )
    versions = changelog.build_daily_versions(shipments, spec, order_by)
    return versions.select(
        *spec.keys, START_DATE, END_DATE, IS_CURRENT, *spec.attribute_names
    )
