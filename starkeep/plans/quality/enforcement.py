"""A demonstration that the warehouse rejects changes violating the star schema's constraints."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starkeep.errors import BrokenConstraint
from starkeep.jobs.tables import partition_by_current_flag, last_key
from starkeep.operators.checks import find_orphans
from starkeep.operators.keys import assign_sparse_keys
from starkeep.operators.relational import union_all
from starkeep.plans.inputs import STAR_TABLES, open_tables, open_working_warehouse
from starkeep.retail import CUSTOMERS, PRODUCTS, SALES, STORES
from starkeep.sources.warehouse import Load, Snapshot
from starkeep.spec import Dimension, Fact

log = logging.getLogger(__name__)

_IS_RECENT_EXPR = "start_date > DATE '2025-03-31'"
_VIOLATION_TYPES = ("null_keys", "repeated_keys", "new_orphans")


def enforce_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt seven ad hoc changes to the star schema, none of which does its own validation.

    Returns one row per change with its violation counts, whether it was committed, and the
    resulting row count of its table.
    """
    changes = [
        (CUSTOMERS, _delete_recent_customers),
        (CUSTOMERS, _delete_recent_customers_without_sales),
        (STORES, _delete_closed_stores),
        (PRODUCTS, _insert_all_staged_products),
        (PRODUCTS, _insert_missing_products_without_keys),
        (PRODUCTS, _insert_missing_products),
        (SALES, _append_sales_without_dimension_keys),
    ]
    warehouse = open_working_warehouse(spark, data_dir, *STAR_TABLES)
    staged = open_tables(spark, data_dir)
    results = []
    for change_no, (spec, apply_change) in enumerate(changes, start=1):
        violations = dict.fromkeys(_VIOLATION_TYPES, 0)
        try:
            with warehouse.begin() as load:
                apply_change(load, staged)
        except BrokenConstraint as exc:
            log.error("Change %d refused: %s", change_no, exc)
            violations = {name: getattr(exc, name) for name in _VIOLATION_TYPES}
        results.append(
            warehouse.read(spec.table).select(
                lit(change_no).alias("change_no"),
                *(
                    lit(count).cast("bigint").alias(name)
                    for name, count in violations.items()
                ),
                lit("refused" if any(violations.values()) else "committed").alias(
                    "outcome"
                ),
                F.count("*").alias("table_rows"),
            )
        )
    return union_all(results)


def _delete_recent_customers(load: Load, _staged: Snapshot) -> None:
    load.delete(CUSTOMERS.table, expr(_IS_RECENT_EXPR), partition_by_current_flag())


def _delete_recent_customers_without_sales(load: Load, _staged: Snapshot) -> None:
    versions = load.read(CUSTOMERS.table)
    join_keys = [CUSTOMERS.surrogate_key]
    unreferenced = find_orphans(
        versions.where(_IS_RECENT_EXPR),
        load.read(SALES.table).select(*join_keys).distinct(),
        join_keys,
    )
    load.replace(
        CUSTOMERS.table,
        find_orphans(versions, unreferenced, join_keys),
        partition_by_current_flag(),
    )


def _delete_closed_stores(load: Load, _staged: Snapshot) -> None:
    load.delete(STORES.table, ~col("is_current"), partition_by_current_flag())


def _insert_all_staged_products(load: Load, staged: Snapshot) -> None:
    _append_with_keys(
        load,
        staged.read(PRODUCTS.staging_table).select(*PRODUCTS.member_columns),
        PRODUCTS,
    )


def _insert_missing_products_without_keys(load: Load, staged: Snapshot) -> None:
    load.append(PRODUCTS.table, _find_missing_products(load, staged))


def _insert_missing_products(load: Load, staged: Snapshot) -> None:
    _append_with_keys(load, _find_missing_products(load, staged), PRODUCTS)


def _append_sales_without_dimension_keys(load: Load, staged: Snapshot) -> None:
    _append_with_keys(
        load, staged.read(SALES.staging_table).drop("customer_id", "store_id"), SALES
    )


def _find_missing_products(load: Load, staged: Snapshot) -> DataFrame:
    staged_ids = staged.read(PRODUCTS.staging_table).select(*PRODUCTS.keys).distinct()
    return find_orphans(staged_ids, load.read(PRODUCTS.table), PRODUCTS.keys)


def _append_with_keys(load: Load, df: DataFrame, spec: Dimension | Fact) -> None:
    load.append(
        spec.table, assign_sparse_keys(df, spec.surrogate_key, last_key(load, spec))
    )
