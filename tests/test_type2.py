from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from starkeep import BatchOutOfOrder, load_backlog, load_snapshot
from starkeep.operators.views import with_status
from starkeep.retail import CUSTOMER_HISTORY, CUSTOMERS, PRODUCT_HISTORY, STORES
from tests.samples import (
    ANIL,
    ANIL_NEW_EMAIL,
    D1,
    D2,
    D3,
    PRIYA,
    RAVI,
    RAVI_MOVED,
    T1,
    T2,
    T3,
    load,
)
from tests.support import OPEN_END_DATE, store, table, collect_tuples

DAY_BEFORE_D2 = D2 - timedelta(1)


@pytest.mark.parametrize(
    ("spec", "ended"),
    [(CUSTOMER_HISTORY, DAY_BEFORE_D2), (CUSTOMERS, D2)],
    ids=["closed", "half-open"],
)
def test_changed_customers_get_new_version_and_replay_is_idempotent(
    warehouse, spec, ended
):
    second_batch = (RAVI_MOVED, PRIYA, ANIL_NEW_EMAIL)
    load(warehouse, spec, T1, RAVI, PRIYA, ANIL)
    load(warehouse, spec, T2, *second_batch)
    assert load(warehouse, spec, T2, *second_batch).repeated
    assert (
        load(warehouse, spec, T2 + timedelta(hours=1), *second_batch).action_counts()
        == {}
    )

    assert collect_tuples(with_status(warehouse.read(spec.table))) == [
        (1, *RAVI, D1, ended, False, "Historical"),
        (2, *PRIYA, D1, OPEN_END_DATE, True, "Current"),
        (3, *ANIL, D1, ended, False, "Historical"),
        (4, *RAVI_MOVED, D2, OPEN_END_DATE, True, "Current"),
        (5, *ANIL_NEW_EMAIL, D2, OPEN_END_DATE, True, "Current"),
    ]


def test_inserts_get_surrogate_keys_before_updates_and_missing_products_stay_current(
    warehouse,
):
    def make_batch(*products):
        return [
            (key, "Item", category, "Acme", Decimal(price))
            for key, category, price in products
        ]

    first_batch = make_batch(
        (101, "Phones", 799),
        (102, "Phones", 749),
        (103, "Laptops", 1499),
        (104, "Consoles", 499),
        (105, "Headphones", 329),
    )
    second_batch = make_batch(
        (101, "Phones", 749),
        (102, "Phones", 699),
        (103, "Ultrabooks", 1499),
        (104, "Consoles", 499),
        (106, "Tablets", 599),
    )
    load(warehouse, PRODUCT_HISTORY, T1, *first_batch)
    load(warehouse, PRODUCT_HISTORY, T2, *second_batch)

    columns = ("version_sk", "product_id", "price", "start_date", "end_date")
    assert collect_tuples(warehouse.read(PRODUCT_HISTORY.table), *columns) == [
        (1, 101, 799, D1, DAY_BEFORE_D2),
        (2, 102, 749, D1, DAY_BEFORE_D2),
        (3, 103, 1499, D1, DAY_BEFORE_D2),
        (4, 104, 499, D1, OPEN_END_DATE),
        (5, 105, 329, D1, OPEN_END_DATE),
        (6, 106, 599, D2, OPEN_END_DATE),
        (7, 101, 749, D2, OPEN_END_DATE),
        (8, 102, 699, D2, OPEN_END_DATE),
        (9, 103, 1499, D2, OPEN_END_DATE),
    ]


def test_quarantines_invalid_rows_and_loads_valid_rows(warehouse):
    duplicate_row = (1, "Kiosk", "Oslo")
    oversized_row = (3, "x" * 101, None)
    rows = [
        duplicate_row,
        duplicate_row,
        (2, "Mall", None),
        (2, "MALL", None),
        oversized_row,
        (None, "", ""),
    ]
    load(warehouse, STORES, T1, *rows)

    assert collect_tuples(warehouse.read("dim_stores")) == [
        (1, *duplicate_row, D1, OPEN_END_DATE, True)
    ]
    assert collect_tuples(
        warehouse.read("dim_stores_quarantine"), "store_id", "reason"
    ) == [
        (None, "null_key"),
        (2, "conflicting_rows"),
        (2, "conflicting_rows"),
        (3, "over_long_text"),
    ]


def test_expires_only_changed_current_versions(warehouse):
    versions = [
        (5, 1, "Kiosk", "Oslo", D1, OPEN_END_DATE, True),
        (6, 1, "Kiosk", "Bergen", D1, OPEN_END_DATE, True),
        (7, 2, "Mall", "Oslo", D1, OPEN_END_DATE, None),
    ]
    store(warehouse, "dim_stores", STORES.columns, versions)
    report = load(warehouse, STORES, T2, (1, "KIOSK", "Oslo"), (2, "Mall", "Bergen"))

    assert report.action_counts() == {"EXPIRE": 1, "INSERT": 1}
    assert collect_tuples(warehouse.read("dim_stores")) == [
        versions[0],
        (6, 1, "Kiosk", "Bergen", D1, D2, False),
        versions[2],
        (8, 2, "Mall", "Bergen", D2, OPEN_END_DATE, True),
    ]


def test_closed_partition_is_append_only(warehouse):
    load(warehouse, CUSTOMERS, T1, RAVI)
    load(warehouse, CUSTOMERS, T2, RAVI_MOVED)
    closed_dirs = warehouse.snapshot().folders("dim_customers", ["closed"])
    load(warehouse, CUSTOMERS, T3, RAVI)

    assert closed_dirs and set(closed_dirs) < set(
        warehouse.snapshot().folders("dim_customers", ["closed"])
    )
    assert collect_tuples(warehouse.read("dim_customers"), "start_date", "city") == [
        (D1, "Hyderabad"),
        (D2, "Bangalore"),
        (D3, "Hyderabad"),
    ]


def test_rejects_out_of_order_batch(warehouse):
    load(warehouse, CUSTOMERS, T2, RAVI)
    with pytest.raises(BatchOutOfOrder):
        load(warehouse, CUSTOMERS, T1, RAVI_MOVED)
    assert collect_tuples(warehouse.read("dim_customers")) == [
        (1, *RAVI, D2, OPEN_END_DATE, True)
    ]


def test_normalizes_load_timestamps_to_utc(warehouse):
    local_time = datetime(2025, 1, 11, 1, 0, tzinfo=timezone(timedelta(hours=5)))
    load(warehouse, CUSTOMERS, local_time, RAVI)

    assert load(warehouse, CUSTOMERS, local_time.astimezone(UTC), RAVI).repeated
    assert collect_tuples(warehouse.read("dim_customers"), "start_date") == [(D2,)]


def test_backlog_skips_already_loaded_batches(spark, warehouse):
    load(warehouse, CUSTOMERS, T1, RAVI)
    staged_df = table(
        spark, CUSTOMERS.staging_columns, [(*PRIYA, T1), (*RAVI_MOVED, T2), (*RAVI, T3)]
    )

    assert load_backlog(staged_df, CUSTOMERS, warehouse.location).action_counts() == {
        "UPDATE": 2
    }
    assert load_backlog(staged_df, CUSTOMERS, warehouse.location).repeated


def test_snapshot_expires_missing_members_but_not_quarantined_members(spark, warehouse):
    load(warehouse, CUSTOMERS, T1, RAVI, PRIYA, ANIL)
    snapshot_df = table(spark, CUSTOMERS.member_columns, [RAVI, RAVI_MOVED, ANIL])
    load_snapshot(snapshot_df, CUSTOMERS, warehouse.location, T2)

    end_dates = collect_tuples(
        warehouse.read("dim_customers"), "customer_id", "end_date"
    )
    assert end_dates == [(1, OPEN_END_DATE), (2, D2), (3, OPEN_END_DATE)]


def test_supports_composite_business_key_with_arbitrary_column_names_and_types(
    warehouse,
):
    spec = replace(STORES, business_key={"chain name": "string", "order": "int"})
    load(warehouse, spec, T1, ("a", 1, "Kiosk", "Oslo"), ("b", 1, "Mall", "Oslo"))
    load(
        warehouse, spec, T2, ("a", 1, "Kiosk", "Bergen"), ("a", None, "Kiosk", "Bergen")
    )

    assert collect_tuples(
        warehouse.read(spec.table), "store_sk", "chain name", "city", "is_current"
    ) == [
        (1, "a", "Oslo", False),
        (2, "b", "Oslo", True),
        (3, "a", "Bergen", True),
    ]
