"""Corrections to the sales fact table after incorrect or duplicate loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starkeep.functions.money import MONEY_SUM_TYPE, total
from starkeep.jobs.corrections import (
    backfill_lineage,
    correct_loads,
    remove_duplicate_loads,
)
from starkeep.jobs.summaries import initialize_summary
from starkeep.operators import staging
from starkeep.operators.relational import union_all
from starkeep.plans.facts.loads import DAILY_PRODUCT_SALES, as_daily_sales
from starkeep.plans.inputs import STAR_TABLES, read_table, open_working_warehouse
from starkeep.retail import SALES
from starkeep.spec import LOADED_AT, TIMESTAMP


def fact_batch_reversal(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replace each incorrect sales load with its corrected batch in the fact and summary tables.

    Returns the stored daily totals. `updated_at` is the time of the last correction to each row.
    """
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    backfill_lineage(
        read_table(spark, data_dir, "fact_lineage"), SALES, warehouse.location
    )
    uncorrected = warehouse.read(SALES.table).withColumn(
        LOADED_AT, lit(None).cast(TIMESTAMP)
    )
    initialize_summary(
        as_daily_sales(uncorrected), DAILY_PRODUCT_SALES, warehouse.location
    )

    summaries = [(DAILY_PRODUCT_SALES, as_daily_sales)]
    for loaded_at, corrections in staging.batches(
        read_table(spark, data_dir, "sales_corrections")
    ):
        correct_loads(corrections, SALES, warehouse.location, loaded_at, summaries)
    return warehouse.read(DAILY_PRODUCT_SALES.table)


def doubled_load_removal(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Remove duplicate sales loads, keeping individual sales that only happen to be identical.

    Returns each load's fact counts before and after. Facts without lineage form one extra row.
    """
    warehouse = open_working_warehouse(spark, data_dir, SALES.table, at=location)
    backfill_lineage(
        read_table(spark, data_dir, "fact_lineage"), SALES, warehouse.location
    )
    removed_loads = remove_duplicate_loads(spark, SALES, warehouse.location)
    remaining_facts = warehouse.read(SALES.table).select(
        LOADED_AT, lit(1).alias("kept_rows")
    )
    return (
        union_all([remaining_facts, removed_loads])
        .groupBy(LOADED_AT)
        .agg(
            F.max("repeat_of").alias("repeat_of"),
            (total("kept_rows") + total("removed_rows")).alias("fact_rows"),
            total("kept_rows").alias("kept_rows"),
            total("removed_amount", MONEY_SUM_TYPE).alias("removed_amount"),
        )
    )
