"""Streaming loads that replay the staging tables.

Each plan writes the older batches to an inbox and runs its streaming query until they are
processed. It then writes the newer batches and restarts the query from persisted state only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.compare import all_not_null
from starkeep.functions.money import WIDE_MONEY_SUM_TYPE
from starkeep.operators import staging
from starkeep.operators.relational import lookup_join, union_all
from starkeep.plans.facts.star import build_new_sales_report
from starkeep.plans.inputs import (
    STAR_DIMENSIONS,
    STAR_STAGING,
    STAR_TABLES,
    open_tables,
    read_table,
    open_working_warehouse,
)
from starkeep.retail import AUDITED_PRODUCTS, PRODUCT_HISTORY, SALES
from starkeep.session import run_concurrently
from starkeep.sources.inbox import Inbox
from starkeep.sources.warehouse import Warehouse
from starkeep.spec import Summary, text
from starkeep.streaming.dimensions import (
    start_dimension_load,
    start_latest_wins,
    start_change_history_load,
)
from starkeep.streaming.facts import (
    start_fact_load,
    start_star_refresh,
    start_summary_load,
)
from starkeep.streaming.waiting import SEEN_AT, start_late_member_join

DAILY_STORE_SALES = Summary(
    table="daily_store_sales",
    date="sale_date",
    keys=("store_id",),
    sums={
        "sale_count": "bigint",
        "units": "bigint",
        "revenue": WIDE_MONEY_SUM_TYPE,
        "unpriced_sales": "bigint",
    },
)


def stream_scd1_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the latest staged row for each product, ignoring older rows that arrive late."""
    spec = AUDITED_PRODUCTS
    tie_break_columns = ["price", "product_name", "category", "supplier"]
    warehouse = open_working_warehouse(spark, data_dir, spec.table, at=location)
    start_query = partial(
        start_latest_wins,
        spec=spec,
        tie_break=tie_break_columns,
        location=warehouse.location,
    )
    _replay_as_streams(warehouse, data_dir, start_query, "stg_products")
    return warehouse.read(spec.table).select(*spec.staging_columns)


def stream_scd2_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the SCD2 product history from scratch, merging staged batches as they arrive."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    start_query = partial(
        start_dimension_load, spec=PRODUCT_HISTORY, location=warehouse.location
    )
    _replay_as_streams(warehouse, data_dir, start_query, "stg_products")
    return warehouse.read(PRODUCT_HISTORY.table)


def stream_fact_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each sale exactly once and return the facts and rejects, labeled by `stored_in`."""
    fact = replace(SALES, keep_business_keys=True)
    warehouse = open_working_warehouse(spark, data_dir, *STAR_DIMENSIONS, at=location)
    start_query = partial(start_fact_load, fact=fact, location=warehouse.location)
    _replay_as_streams(warehouse, data_dir, start_query, "stg_sales")
    snapshot = warehouse.snapshot()
    facts_df = snapshot.read(fact.table).withColumn("stored_in", lit("fact"))
    rejects_df = snapshot.read(fact.rejects_table).withColumn(
        "stored_in", lit("reject")
    )
    return union_all([facts_df, rejects_df]).select(
        *fact.staging_columns, "customer_sk", "store_sk", "total_amount", "stored_in"
    )


def stream_daily_store_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally aggregate sales by store and day, counting late sales under their sale date."""
    summary = DAILY_STORE_SALES
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    prices_df = read_table(spark, data_dir, "dim_products").select(
        "product_id", "price"
    )

    def start_query(sales_df: DataFrame) -> StreamingQuery:
        priced_df = lookup_join(
            sales_df.where(all_not_null(["store_id", "sale_date"])),
            prices_df,
            ["product_id"],
        )
        measures_df = priced_df.selectExpr(
            "store_id",
            "sale_date",
            "1 AS sale_count",
            "quantity AS units",
            "quantity * price AS revenue",
            "CAST(quantity * price IS NULL AS int) AS unpriced_sales",
        )
        return start_summary_load(measures_df, summary, warehouse.location)

    _replay_as_streams(warehouse, data_dir, start_query, "stg_sales")
    return warehouse.read(summary.table).select("store_id", "sale_date", *summary.sums)


def stream_city_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain customer city history at microsecond precision, correcting it for late changes."""
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    table = "customer_city_stays"

    def start_query(change_log_df: DataFrame) -> StreamingQuery:
        return start_change_history_load(
            change_log_df, table, ["customer_id"], [text("city")], warehouse.location
        )

    _replay_as_streams(warehouse, data_dir, start_query, "customer_change_log")
    return warehouse.read(table)


def stream_sales_await_customer(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    max_wait: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return sales whose customer has no dimension row, with when that customer was first staged.

    Only customer rows staged within `max_wait` of the sale are matched.
    """
    warehouse = open_working_warehouse(spark, data_dir, at=location)
    table = "sales_awaiting_customer"
    join_keys = ["customer_id"]
    known_keys_df = (
        read_table(spark, data_dir, "dim_customers").select(*join_keys).distinct()
    )

    def start_query(*streams: DataFrame) -> StreamingQuery:
        unmatched_dfs = (
            lookup_join(
                df.where(all_not_null(join_keys)), known_keys_df, join_keys, "left_anti"
            )
            for df in streams
        )
        return start_late_member_join(
            *unmatched_dfs, join_keys, max_wait, table, warehouse.location
        )

    _replay_as_streams(warehouse, data_dir, start_query, "stg_sales", "stg_customers")
    return warehouse.read(table).withColumnRenamed(SEEN_AT, "customer_seen_at")


def stream_star_refresh(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Refresh the existing star schema from its four staging streams and report the new sales."""
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES, at=location)
    initial_snapshot = open_tables(spark, data_dir)

    def start_query(*streams: DataFrame) -> StreamingQuery:
        streams_by_table = dict(zip(STAR_STAGING, streams, strict=True))
        return start_star_refresh(streams_by_table, SALES, warehouse.location)

    _replay_as_streams(warehouse, data_dir, start_query, *STAR_STAGING)
    return build_new_sales_report(warehouse.snapshot(), since=initial_snapshot)


def _replay_as_streams(
    warehouse: Warehouse,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *table_names: str,
) -> None:
    """Replay each table as an input stream to `start_query`, restarting the query halfway."""
    spark = warehouse.spark
    snapshot = open_tables(spark, data_dir)
    staged_by_inbox = {
        Inbox(
            spark, f"{warehouse.location}/_inbox/{name}", snapshot.columns(name)
        ): snapshot.read(name)
        for name in table_names
    }
    load_times = staging.get_load_times(*staged_by_inbox.values())
    midpoint = (len(load_times) + 1) // 2
    for phase, phase_load_times in {
        "older": load_times[:midpoint],
        "newer": load_times[midpoint:],
    }.items():
        phase_dfs = {
            inbox: staging.filter_by_load_times(
                staged_by_inbox[inbox], *phase_load_times
            )
            for inbox in staged_by_inbox
        }
        run_concurrently(
            spark,
            *(
                partial(inbox.deliver, phase_dfs[inbox], phase)
                for inbox in staged_by_inbox
            ),
        )
        start_query(*(inbox.stream() for inbox in staged_by_inbox)).awaitTermination()
