"""Repair, compaction and rollback of stored histories, preserving referential integrity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starkeep.jobs import maintenance
from starkeep.operators.changelog import find_deleted_members
from starkeep.operators.history import SURVIVING_KEY
from starkeep.plans.inputs import read_table, open_working_warehouse
from starkeep.retail import CUSTOMERS, PRODUCT_HISTORY, SALES

PII_COLUMNS = ("full_name", "email")


def history_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild customer end dates and current flags from the start dates, and publish the result."""
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    return maintenance.repair_history(spark, CUSTOMERS, warehouse.location)


def history_compaction(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge consecutive customer versions with equal attributes and remap the facts' foreign keys.

    Returns the surviving versions, each with the number of versions merged into it (including
    itself) and the number of facts that reference it.
    """
    warehouse = open_working_warehouse(
        spark, data_dir, CUSTOMERS.table, SALES.table, at=location
    )
    versions = maintenance.compact_history(
        spark, CUSTOMERS, [SALES], warehouse.location
    )
    snapshot = warehouse.snapshot()
    merge_counts = (
        snapshot.read(maintenance.key_map_table(CUSTOMERS))
        .groupBy(SURVIVING_KEY)
        .count()
    )
    fact_counts = snapshot.read(SALES.table).groupBy("customer_sk").count()
    return (
        versions.join(
            merge_counts.toDF("customer_sk", "merged_versions"), "customer_sk", "left"
        )
        .join(fact_counts.toDF("customer_sk", "fact_rows"), "customer_sk", "left")
        .fillna(0, ["merged_versions", "fact_rows"])
        .withColumn("merged_versions", col("merged_versions") + 1)
    )


def history_archive(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    ended_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Archive customer versions that ended before `ended_before` and that no fact references.

    Returns all versions, with `stored_in` set to 'live' or 'archive'.
    """
    warehouse = open_working_warehouse(
        spark, data_dir, CUSTOMERS.table, SALES.table, at=location
    )
    live = maintenance.archive_versions(
        spark, CUSTOMERS, [SALES], warehouse.location, ended_before
    )
    archived = warehouse.read(maintenance.archive_table(CUSTOMERS))
    archived = archived.withColumn("stored_in", lit("archive"))
    return live.withColumn("stored_in", lit("live")).unionByName(archived)


def scd2_load_undo(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    day: date = date(2025, 3, 31),
) -> DataFrame:
    """Roll back the product history to `day`, reopening the versions that later loads closed."""
    warehouse = open_working_warehouse(
        spark, data_dir, PRODUCT_HISTORY.table, at=location
    )
    return maintenance.roll_back_loads(spark, PRODUCT_HISTORY, warehouse.location, day)


def customer_erasure(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Erase name and email from all versions of customers who were deleted and not restored."""
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    deleted = find_deleted_members(
        read_table(spark, data_dir, "customer_change_log"), CUSTOMERS
    )
    return maintenance.erase_members(
        deleted, CUSTOMERS, warehouse.location, PII_COLUMNS
    )
