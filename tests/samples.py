"""Small sample batches shared across tests. All people, addresses and prices are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from starkeep import Warehouse, load_dimension
from starkeep.jobs.dimensions import LoadReport
from starkeep.retail import SALES
from starkeep.spec import LOADED_AT, Dimension
from tests.support import table

T1, T2, T3, T4 = (datetime(2025, 1, day, 2, 30) for day in (1, 10, 20, 30))
D1, D2, D3, D4 = (timestamp.date() for timestamp in (T1, T2, T3, T4))

RAVI = (1, "Ravi Kumar", "Hyderabad", "ravi.kumar@example.com")
PRIYA = (2, "Priya Sharma", "Mumbai", "priya.sharma@example.com")
ANIL = (3, "Anil Reddy", "Chennai", "anil.reddy@example.com")
RAVI_MOVED = (1, "Ravi Kumar", "Bangalore", "ravi.kumar@example.com")
ANIL_NEW_EMAIL = (3, "Anil Reddy", "Chennai", "anilreddy.new@example.com")

FIRST_STAR_BATCH = {
    "stg_customers": [RAVI, PRIYA, ANIL],
    "stg_products": [
        (101, "Laptop", "Electronics", Decimal("750.00")),
        (102, "Smartphone", "Electronics", Decimal("500.00")),
        (103, "Headphones", "Accessories", Decimal("50.00")),
    ],
    "stg_stores": [
        (201, "Central Mall", "Hyderabad"),
        (202, "City Plaza", "Mumbai"),
        (203, "Sunshine Store", "Chennai"),
    ],
    "stg_sales": [(1, 101, 201, D1, 2), (2, 102, 202, D1, 1), (3, 103, 203, D1, 3)],
}


def load(
    warehouse: Warehouse, spec: Dimension, loaded_at: datetime, *rows: tuple
) -> LoadReport:
    batch_df = table(warehouse.spark, spec.member_columns, rows)
    return load_dimension(batch_df, spec, warehouse.location, loaded_at)


def make_star_batch(spark, **rows_by_table: list[tuple]) -> dict:
    """Return DataFrames keyed by staging table name, without the load timestamp column."""
    batch = {}
    for table_name in rows_by_table:
        columns = dict(SALES.by_staging_table[table_name].staging_columns)
        del columns[LOADED_AT]
        batch[table_name] = table(spark, columns, rows_by_table[table_name])
    return batch


def sales(spark, *rows: tuple):
    return make_star_batch(spark, stg_sales=list(rows))["stg_sales"]
