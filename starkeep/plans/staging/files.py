"""Ingest delivered CSV files into typed staging tables and the fact table.

The input stores deliveries as a table of raw lines, so each plan first restores them as text files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from starkeep.functions.money import MONEY_SUM_TYPE, total
from starkeep.jobs.ingest import (
    REJECT_COLUMNS,
    ingest_files,
    load_fact_files,
    reload_staging,
)
from starkeep.operators.relational import union_with_label, union_all
from starkeep.plans.inputs import STAR_TABLES, read_table, open_working_warehouse
from starkeep.retail import PRODUCT_FILES, SALES_FILES, SALES_FROM_FILES, TABLES
from starkeep.sources.landing import FILE_NAME, RAW_TEXT, restore_deliveries
from starkeep.sources.warehouse import Warehouse, empty_table
from starkeep.spec import REASON, Feed


def product_staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite product staging with each delivery and return its contents after every reload."""
    warehouse = open_working_warehouse(spark, data_dir)
    staging_dfs = [empty_table(spark, TABLES["stg_products"])]
    for loaded_at, delivery_path in _restore_feed_deliveries(
        warehouse, data_dir, PRODUCT_FILES
    ).items():
        reload_staging(
            spark, delivery_path, PRODUCT_FILES, warehouse.location, loaded_at
        )
        staging_dfs.append(warehouse.read("stg_products"))
    return union_all(staging_dfs)


def sales_file_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append every sales file to staging and return the parsed rows and rejected lines."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    with warehouse.begin() as load:
        load.declare("stg_sales", {FILE_NAME: "string", **TABLES["stg_sales"]})
        load.declare(SALES_FILES.rejects_table, REJECT_COLUMNS)
    for loaded_at, delivery_path in _restore_feed_deliveries(
        warehouse, data_dir, SALES_FILES
    ).items():
        ingest_files(spark, delivery_path, SALES_FILES, warehouse.location, loaded_at)
    snapshot = warehouse.snapshot()
    rejects_df = snapshot.read(SALES_FILES.rejects_table).withColumnRenamed(
        RAW_TEXT, "rejected_text"
    )
    return union_all([snapshot.read("stg_sales"), rejects_df.drop(REASON)])


def sales_files_to_fact(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load sales files into the fact table and return per-file row counts by destination.

    One file arrives late with its original delivery's load time. All files are then resubmitted.
    """
    feed, fact = SALES_FILES, SALES_FROM_FILES
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    with warehouse.begin() as load:
        for table in (
            feed.files_table,
            feed.rejects_table,
            fact.rejects_table,
            fact.table,
        ):
            load.declare(table, fact.carried)

    lines_df = _read_landed_lines(spark, data_dir, feed)
    is_late = col(FILE_NAME) == lines_df.agg(F.min(FILE_NAME)).first()[0]
    landing_dir = f"{warehouse.location}/_landing"
    deliveries = [
        *restore_deliveries(
            lines_df.where(~is_late), f"{landing_dir}/punctual_sales"
        ).items(),
        *restore_deliveries(
            lines_df.where(is_late), f"{landing_dir}/late_sales"
        ).items(),
    ]
    for loaded_at, delivery_path in deliveries * 2:
        load_fact_files(spark, delivery_path, feed, fact, warehouse.location, loaded_at)

    snapshot = warehouse.snapshot()
    destinations = {
        "bad_lines": snapshot.read(feed.rejects_table).select(FILE_NAME),
        "rejected_rows": snapshot.read(fact.rejects_table).select(FILE_NAME),
        "fact_rows": snapshot.read(fact.table).select(FILE_NAME, fact.amount),
    }
    labeled_df = union_with_label(
        {**destinations, "listed": snapshot.read(feed.files_table)}, "place"
    )
    return (
        labeled_df.where(isnotnull(FILE_NAME))
        .groupBy(FILE_NAME)
        .agg(
            *(count_if(col("place") == label).alias(label) for label in destinations),
            total(fact.amount, MONEY_SUM_TYPE).alias(fact.amount),
        )
    )


def _read_landed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table(spark, data_dir, "landed_lines").where(col("feed") == feed.name)


def _restore_feed_deliveries(
    warehouse: Warehouse, data_dir: str, feed: Feed
) -> dict[datetime, str]:
    lines_df = _read_landed_lines(warehouse.spark, data_dir, feed)
    return restore_deliveries(lines_df, f"{warehouse.location}/_landing/{feed.name}")
