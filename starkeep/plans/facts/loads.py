"""Load staged sales into the fact table without modifying the dimensions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from starkeep.functions.dates import month_start
from starkeep.functions.money import MONEY_SUM_TYPE, total
from starkeep.jobs.facts import (
    append_to_fact_table,
    load_fact_backlog,
    load_facts,
    repartition_facts,
    rekey_facts,
)
from starkeep.jobs.summaries import add_to_summary, initialize_summary
from starkeep.jobs.tables import read_dimensions
from starkeep.operators import staging
from starkeep.operators.facts import (
    ACCEPTED,
    AMOUNT_OVERFLOW,
    bind_as_of,
    bind_current,
    refine_reject_reasons,
)
from starkeep.operators.keys import assign_keys, get_max_key
from starkeep.operators.relational import union_with_label, union_all
from starkeep.plans.inputs import (
    STAR_TABLES,
    open_tables,
    read_table,
    open_working_warehouse,
)
from starkeep.retail import CUSTOMERS, PRODUCT_HISTORY, SALES, STORES
from starkeep.sources.scratch import scratch_tables
from starkeep.spec import LOADED_AT, TIMESTAMP, Summary

MONTHLY_SALES = replace(SALES, by_month=True)

POINT_IN_TIME_SALES = replace(
    SALES,
    table="fact_sales_as_sold",
    dimensions={"customer": CUSTOMERS, "store": STORES, "product": PRODUCT_HISTORY},
    keep_business_keys=True,
)

DAILY_PRODUCT_SALES = Summary(
    table="daily_product_sales",
    date="sale_date",
    keys=("product_id",),
    sums={"sale_count": "bigint", "units": "bigint", "revenue": MONEY_SUM_TYPE},
    latest=("updated_at",),
    row_count="sale_count",
)


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless, deterministic IDs to all staged sales, after the largest existing sale ID."""
    tables = open_tables(spark, data_dir)
    order_by = [LOADED_AT, *SALES.business_keys, "sale_date", "quantity"]
    max_key = get_max_key(tables.read(SALES.table), "sale_id")
    keyed_sales = assign_keys(
        tables.read("stg_sales"), "sale_id", order_by, max_key
    ).rows
    return keyed_sales.select("sale_id", *SALES.staging_columns)


def fact_sales_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Join staged sales to current versions, compute amounts, and append and return new facts."""
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    tables = open_tables(spark, data_dir)
    load_fact_backlog(tables.read("stg_sales"), SALES, warehouse.location)
    return warehouse.snapshot().read_added(SALES.table, since=tables).drop(LOADED_AT)


def fact_sales_rejects(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return the staged sales that the fact load would reject, with the reasons."""
    tables = open_tables(spark, data_dir)
    dimensions = read_dimensions(tables, SALES)
    resolved_sales = bind_current(tables.read("stg_sales"), SALES, dimensions)
    reason_columns = [*(f"{role}_fault" for role in SALES.dimensions), AMOUNT_OVERFLOW]
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    with warehouse.begin() as txn, scratch_tables(spark) as materialize:
        rejects = refine_reject_reasons(
            materialize(resolved_sales.where(~col(ACCEPTED))), SALES, dimensions
        )
        return txn.replace(
            "unloadable_sales", rejects.select(*SALES.staging_columns, *reason_columns)
        )


def fact_load_point_in_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load sales using the customer, store and price as of the sale date, to handle late arrivals.

    Returns the union of the stored facts and rejects, one row per staged sale.
    """
    fact = POINT_IN_TIME_SALES
    history_tables = [spec.table for spec in fact.dimensions.values()]
    warehouse = open_working_warehouse(spark, data_dir, *history_tables, at=location)
    staged = read_table(spark, data_dir, "stg_sales")
    load_fact_backlog(staged, fact, warehouse.location, bind_as_of)
    facts = warehouse.read(fact.table).withColumn(ACCEPTED, lit(True))
    rejects = warehouse.read(fact.rejects_table).withColumn(ACCEPTED, lit(False))
    all_sales = union_all([facts, rejects])
    return all_sales.select(
        *SALES.staging_columns, *fact.foreign_keys, fact.amount, ACCEPTED
    )


def fact_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sales batch by batch, interrupt the latest before it commits, then resubmit them all.

    Returns each batch's staged row count alongside its final fact and reject counts.
    """
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES)
    with warehouse.begin() as txn:
        txn.declare(SALES.table, SALES.columns)
        txn.declare(SALES.rejects_table, SALES.staging_columns)
    initial_snapshot = warehouse.snapshot()
    staged = read_table(spark, data_dir, "stg_sales")

    batches = dict(staging.batches(staged))
    for loaded_at, batch in batches.items():
        if loaded_at == max(batches):
            append_to_fact_table(warehouse.begin(), batch, SALES)
        load_facts(batch, SALES, warehouse.location, loaded_at)
    for loaded_at, batch in batches.items():
        load_facts(batch, SALES, warehouse.location, loaded_at)

    final_snapshot = warehouse.snapshot()
    rows_by_label = {
        "staged_rows": staged.select(LOADED_AT),
        "fact_rows": final_snapshot.read_added(SALES.table, initial_snapshot).select(
            LOADED_AT, SALES.amount
        ),
        "rejected_rows": final_snapshot.read(SALES.rejects_table).select(LOADED_AT),
    }
    labelled_rows = union_with_label(rows_by_label, "place")
    return labelled_rows.groupBy(LOADED_AT).agg(
        *(count_if(col("place") == label).alias(label) for label in rows_by_label),
        total(SALES.amount, MONEY_SUM_TYPE).alias(SALES.amount),
    )


def fact_month_partitions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Partition the fact table by sale month, append the staged sales, and return monthly totals.

    `old_rows` counts legacy facts that have no load time. The table is repartitioned only if it
    still has unpartitioned folders.
    """
    fact = MONTHLY_SALES
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    if warehouse.snapshot().folders(fact.table, partitions=[]):
        repartition_facts(spark, fact, warehouse.location)
    load_fact_backlog(
        read_table(spark, data_dir, "stg_sales"), fact, warehouse.location
    )
    by_month = warehouse.read(fact.table).groupBy(
        month_start(fact.date).alias(fact.month)
    )
    return by_month.agg(
        count_if(isnull(LOADED_AT)).alias("old_rows"),
        count(LOADED_AT).alias("appended_rows"),
        total(fact.quantity).alias("units"),
        total(fact.amount, MONEY_SUM_TYPE).alias(fact.amount),
    )


def fact_rekey(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rekey facts to the versions effective on their sale date and return those that changed."""
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    return rekey_facts(spark, SALES, warehouse.location)


def daily_sales_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate existing facts by day and product once, then add each staged batch incrementally.

    Applied batches are recorded with the summary, so no batch can be double-counted.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    existing_facts = tables.read(SALES.table).withColumn(
        LOADED_AT, lit(None).cast(TIMESTAMP)
    )
    initialize_summary(
        as_daily_sales(existing_facts), DAILY_PRODUCT_SALES, warehouse.location
    )

    staged = tables.read("stg_sales")
    sales = bind_current(staged, SALES, read_dimensions(tables, SALES)).where(ACCEPTED)
    with scratch_tables(spark) as materialize:
        # The dimensions do not change between batches, so run the lookups once for all of them.
        sales = materialize(
            sales.select(
                LOADED_AT, "sale_date", "product_id", "quantity", "total_amount"
            )
        )
        for loaded_at, batch in staging.batches(sales):
            increment = as_daily_sales(batch)
            add_to_summary(
                increment, DAILY_PRODUCT_SALES, warehouse.location, loaded_at
            )
    return warehouse.read(DAILY_PRODUCT_SALES.table)


def as_daily_sales(facts: DataFrame) -> DataFrame:
    """Map facts to the input columns of the `DAILY_PRODUCT_SALES` summary."""
    column_mapping = {
        "quantity": "units",
        "total_amount": "revenue",
        LOADED_AT: "updated_at",
    }
    return facts.withColumnsRenamed(column_mapping).withColumn("sale_count", lit(1))
