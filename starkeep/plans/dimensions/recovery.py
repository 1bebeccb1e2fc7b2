"""Recovery scenarios that show what readers see after a failed or interrupted dimension load."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from starkeep.errors import BatchRefused
from starkeep.functions.dates import timestamp
from starkeep.jobs.dimensions import (
    LOAD_LOG_COLUMNS,
    load_dimension,
    merge_into_dimension,
)
from starkeep.operators import staging
from starkeep.operators.relational import union_all
from starkeep.plans.inputs import read_table, open_working_warehouse
from starkeep.retail import AUDITED_PRODUCTS, CUSTOMERS
from starkeep.sources.warehouse import empty_table
from starkeep.spec import IS_CURRENT, LOADED_AT, TIMESTAMP

log = logging.getLogger(__name__)


def failed_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt each product batch and return the load log with the dimension size after each."""
    warehouse = open_working_warehouse(spark, data_dir, "dim_products")
    with warehouse.begin() as txn:
        txn.declare(AUDITED_PRODUCTS.log_table, LOAD_LOG_COLUMNS)
    row_counts = [
        empty_table(spark, {LOADED_AT: TIMESTAMP, "dimension_rows": "bigint"})
    ]
    for loaded_at, batch in staging.batches(
        read_table(spark, data_dir, "stg_products")
    ):
        try:
            load_dimension(batch, AUDITED_PRODUCTS, warehouse.location, loaded_at)
        except BatchRefused as exc:
            log.error("Batch refused: %s", exc)
        row_count = warehouse.read("dim_products").agg(
            count("*").alias("dimension_rows")
        )
        row_counts.append(row_count.withColumn(LOADED_AT, timestamp(loaded_at)))
    load_log = warehouse.read(AUDITED_PRODUCTS.log_table).drop("decimal_overflow_rows")
    return load_log.join(union_all(row_counts), LOADED_AT)


def scd2_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer batches, interrupting, restarting and then resubmitting the latest one.

    Returns the version counts visible to a reader after each attempt. The interrupted attempt
    writes all of its files and is abandoned just before it would commit.
    """
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table)
    count_exprs = {"versions": count("*"), "current_versions": count_if(IS_CURRENT)}
    schema = {
        LOADED_AT: TIMESTAMP,
        "attempt": "string",
        **dict.fromkeys(count_exprs, "bigint"),
    }
    results = [empty_table(spark, schema)]

    def record_counts(loaded_at: datetime, attempt: str) -> None:
        counts = (
            warehouse.read(CUSTOMERS.table)
            .agg(*count_exprs.values())
            .toDF(*count_exprs)
        )
        labels = {LOADED_AT: timestamp(loaded_at), "attempt": lit(attempt)}
        results.append(counts.withColumns(labels))

    batches = dict(staging.batches(read_table(spark, data_dir, "stg_customers")))
    for loaded_at, batch in batches.items():
        is_latest = loaded_at == max(batches)
        if is_latest:
            merge_into_dimension(warehouse.begin(), batch, CUSTOMERS, [loaded_at])
            record_counts(loaded_at, "stopped")
        load_dimension(batch, CUSTOMERS, warehouse.location, loaded_at)
        record_counts(loaded_at, "completed")
        if is_latest:
            load_dimension(batch, CUSTOMERS, warehouse.location, loaded_at)
            record_counts(loaded_at, "repeated")
    return union_all(results)
