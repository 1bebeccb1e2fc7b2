"""Early-arriving facts: sales that arrive before their customer, product or store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starkeep.functions.dates import timestamp
from starkeep.jobs.early import (
    RELEASED_AT,
    held_rows_table,
    hold_early_facts,
    infer_members,
    placeholders_table,
)
from starkeep.operators import staging
from starkeep.operators.early import (
    ARRIVED_AT,
    EARLY_ROWS,
    get_first_arrivals,
    get_member_arrival_times,
)
from starkeep.operators.views import get_active_rows
from starkeep.plans.inputs import open_tables, open_working_warehouse
from starkeep.retail import CUSTOMERS, SALES
from starkeep.session import run_concurrently
from starkeep.sources.warehouse import Snapshot
from starkeep.spec import TIMESTAMP, Dimension


def fact_inferred_members(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create and return an inferred member (placeholder) for each customer first seen in a sale."""
    tables = open_tables(spark, data_dir)
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    sales = tables.read("stg_sales")
    customers = tables.read("stg_customers")
    infer_members(sales, customers, SALES, "customer", warehouse.location)
    placeholders = warehouse.read(placeholders_table(CUSTOMERS))
    return placeholders.withColumnRenamed(EARLY_ROWS, "early_sales")


def fact_reject_retry(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Hold sales with unknown members, and release each in the batch where the last one arrives.

    Returns every sale that was held, with its release time, if any.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    specs = SALES.dimensions.values()
    with warehouse.begin() as txn:
        txn.declare(
            held_rows_table(SALES), {**SALES.staging_columns, RELEASED_AT: TIMESTAMP}
        )
        write_tasks = (
            partial(txn.replace, f"{spec.table}_ids", _known_ids(tables, spec))
            for spec in specs
        )
        ids_by_role = dict(
            zip(SALES.dimensions, run_concurrently(spark, *write_tasks), strict=True)
        )

    sales = tables.read("stg_sales")
    for loaded_at in staging.get_load_times(
        sales, *(tables.read(spec.staging_table) for spec in specs)
    ):
        has_arrived = col(ARRIVED_AT).isNull() | (
            col(ARRIVED_AT) <= timestamp(loaded_at)
        )
        arrived_ids = {role: df.where(has_arrived) for role, df in ids_by_role.items()}
        batch = staging.filter_by_load_times(sales, loaded_at)
        hold_early_facts(batch, arrived_ids, SALES, warehouse.location, loaded_at)
    return warehouse.read(held_rows_table(SALES))


def _known_ids(tables: Snapshot, spec: Dimension) -> DataFrame:
    """Return every ID a sale can eventually reference. `arrived_at` is null for existing IDs."""
    active_rows = get_active_rows(tables.read(spec.table), spec)
    return get_member_arrival_times(
        active_rows, get_first_arrivals(tables.read(spec.staging_table), spec), spec
    )
