from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from starkeep import BatchRefused, load_backlog, load_dimension
from starkeep.retail import (
    AUDITED_CUSTOMERS,
    AUDITED_PRODUCTS,
    CLEANED_PRODUCTS,
    PRODUCTS,
)
from tests.samples import (
    ANIL,
    ANIL_NEW_EMAIL,
    PRIYA,
    RAVI,
    RAVI_MOVED,
    T1,
    T2,
    T3,
    T4,
    load,
)
from tests.support import configured, table, collect_tuples


def product(key: int, price: str | None, name: str | None = "Kettle") -> tuple:
    return (key, name, "Kitchen", price and Decimal(price), "Acme")


def test_upsert_updates_changed_products_and_inserts_new_ones(warehouse):
    def upsert(loaded_at, prices):
        rows = (product(key, price) for key, price in prices.items())
        return load(warehouse, AUDITED_PRODUCTS, loaded_at, *rows).action_counts()

    final_prices = {
        101: "949.99",
        102: "899.99",
        104: "1399.99",
        105: "1299.99",
        103: "1149.99",
    }
    assert upsert(T1, {101: "999.99", 102: "899.99", 103: "1199.99"}) == {"INSERT": 3}
    assert upsert(T2, {101: "949.99", 102: "899.99", 104: "1399.99"}) == {
        "INSERT": 1,
        "UPDATE": 1,
    }
    assert upsert(T3, final_prices) == {"INSERT": 1, "UPDATE": 1}
    dirs_before = warehouse.snapshot().folders("dim_products")
    assert upsert(T4, final_prices) == {}
    assert warehouse.snapshot().folders("dim_products") == dirs_before

    columns = ("product_sk", "product_id", "price", "created_at", "modified_at")
    assert collect_tuples(warehouse.read("dim_products"), *columns) == [
        (1, 101, Decimal("949.99"), T1, T2),
        (2, 102, Decimal("899.99"), T1, T1),
        (3, 103, Decimal("1149.99"), T1, T3),
        (4, 104, Decimal("1399.99"), T2, T2),
        (5, 105, Decimal("1299.99"), T3, T3),
    ]
    updates_df = warehouse.read("dim_products_changes").where("action_taken = 'UPDATE'")
    assert collect_tuples(updates_df, "product_id", "loaded_at", "old_price") == [
        (101, T2, Decimal("999.99")),
        (103, T3, Decimal("1199.99")),
    ]


def test_customers_are_overwritten_without_history(warehouse):
    load(warehouse, AUDITED_CUSTOMERS, T1, RAVI, PRIYA, ANIL)
    report = load(warehouse, AUDITED_CUSTOMERS, T2, RAVI_MOVED, PRIYA, ANIL_NEW_EMAIL)

    assert report.action_counts() == {"UPDATE": 2}
    customers_df = warehouse.read(AUDITED_CUSTOMERS.table)
    assert collect_tuples(customers_df, *AUDITED_CUSTOMERS.member_columns) == [
        RAVI_MOVED,
        PRIYA,
        ANIL_NEW_EMAIL,
    ]
    assert collect_tuples(warehouse.read("stg_customers"), "loaded_at") == [(T2,)] * 3


def test_equivalent_values_are_written_only_when_another_attribute_changes(warehouse):
    old = {
        1: (None, None),
        2: ("1", "Pan"),
        3: ("1", "Pan"),
        4: ("1", "Pan"),
        5: ("1", "Pan"),
    }
    new = {
        1: ("0", ""),
        2: ("1", "PAN  "),
        3: ("1", " Pan"),
        4: ("1", None),
        5: ("2", "PAN"),
    }
    load(warehouse, AUDITED_PRODUCTS, T1, *(product(key, *old[key]) for key in old))
    load(warehouse, AUDITED_PRODUCTS, T2, *(product(key, *new[key]) for key in new))

    expected = [product(key, *(old if key <= 2 else new)[key]) for key in old]
    assert (
        collect_tuples(warehouse.read("dim_products"), *AUDITED_PRODUCTS.member_columns)
        == expected
    )


@pytest.mark.parametrize(
    ("faulty", "counts"),
    [
        ([product(None, "1")], (1, 0, 0)),
        ([product(3, "1"), product(3, "1")], (0, 1, 0)),
        ([product(3, "1", "x" * 101)], (0, 0, 1)),
    ],
    ids=["null key", "repeated key", "over-long name"],
)
def test_rejected_batch_is_rolled_back_and_logged(warehouse, faulty, counts):
    load(warehouse, AUDITED_PRODUCTS, T1, product(1, "1"))
    with pytest.raises(BatchRefused, match="rolled_back"):
        load(warehouse, AUDITED_PRODUCTS, T2, product(1, "9"), product(2, "1"), *faulty)

    assert collect_tuples(warehouse.read("dim_products"), "product_id", "price") == [
        (1, 1)
    ]
    columns = ("outcome", "null_id_rows", "repeated_ids", "over_long_rows")
    log_entries = collect_tuples(warehouse.read(AUDITED_PRODUCTS.log_table), *columns)
    assert log_entries == [("committed", 0, 0, 0), ("rolled_back", *counts)]


def test_rejected_batch_does_not_block_rest_of_backlog(spark, warehouse):
    rows = [
        (*product(1, "1"), T1),
        *[(*product(2, "2"), T2)] * 2,
        (*product(1, "3"), T3),
    ]
    staged_df = table(spark, AUDITED_PRODUCTS.staging_columns, rows)
    report = load_backlog(staged_df, AUDITED_PRODUCTS, warehouse.location)

    assert [entry.loaded_at for entry in report.refused] == [T2]
    assert collect_tuples(warehouse.read("dim_products"), "product_id", "price") == [
        (1, 3)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_decimal_overflow_is_rejected_or_quarantined_regardless_of_ansi_mode(
    spark, warehouse, ansi
):
    columns = {**AUDITED_PRODUCTS.member_columns, "price": "double"}
    rows = [
        (1, "Pan", None, 1e8, None),
        (2, "Pot", None, 99999999.99, None),
        (3, *[None] * 4),
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        batch_df = table(spark, columns, rows)
        with pytest.raises(BatchRefused, match="decimal_overflow_rows=1"):
            load_dimension(batch_df, AUDITED_PRODUCTS, warehouse.location, T1)
        assert warehouse.read("dim_products").isEmpty()
        load_dimension(batch_df, CLEANED_PRODUCTS, warehouse.location, T2)

    stored_rows = collect_tuples(warehouse.read("dim_products"), "product_id", "price")
    assert stored_rows == [(2, Decimal("99999999.99")), (3, None)]
    quarantined_rows = collect_tuples(
        warehouse.read("dim_products_quarantine"), "oversized_values", "reason"
    )
    assert quarantined_rows == [("price=1.0E8", "decimal_overflow")]


def test_rejected_batch_is_reprocessed_only_after_correction(warehouse):
    def submit_invalid_batch(loaded_at) -> None:
        with pytest.raises(BatchRefused):
            load(warehouse, AUDITED_PRODUCTS, loaded_at, product(None, "1"))

    submit_invalid_batch(T1)
    load(warehouse, AUDITED_PRODUCTS, T2, product(1, "1"))
    snapshot_number = warehouse.snapshot().number
    submit_invalid_batch(T1)
    assert warehouse.snapshot().number == snapshot_number

    submit_invalid_batch(T3)
    assert load(warehouse, AUDITED_PRODUCTS, T3, product(2, "1")).action_counts() == {
        "INSERT": 1
    }


def test_equivalent_values_are_written_when_change_detection_is_disabled(warehouse):
    spec = replace(PRODUCTS, surrogate_key=None, audit=False)
    load(warehouse, spec, T1, (1, "Pan", None, None), (2, "Pot", None, None))
    load(warehouse, spec, T2, (1, "PAN ", "", Decimal(0)))

    assert collect_tuples(warehouse.read(spec.table)) == [
        (1, "PAN ", "", 0),
        (2, "Pot", None, None),
    ]


def test_load_preserves_columns_not_declared_in_spec(warehouse):
    load(warehouse, AUDITED_PRODUCTS, T1, product(1, "1"))
    load(
        warehouse,
        PRODUCTS,
        T2,
        (1, "Pan", "Kitchen", Decimal(2)),
        (2, "Pot", None, None),
    )

    stored_rows = collect_tuples(
        warehouse.read("dim_products"), "product_sk", "product_name", "supplier"
    )
    assert stored_rows == [(1, "Pan", "Acme"), (2, "Pot", None)]


def test_cleaning_trims_only_spaces_and_runs_before_validation(warehouse):
    names = [(1, " a "), (1, "a"), (2, "  "), (3, "\t"), (4, "x" * 100 + " ")]
    load(
        warehouse,
        CLEANED_PRODUCTS,
        T1,
        *(product(key, "1", name) for key, name in names),
    )

    stored_rows = collect_tuples(
        warehouse.read("dim_products"), "product_id", "product_name"
    )
    assert stored_rows == [(1, "a"), (2, None), (3, "\t"), (4, "x" * 100)]
    assert warehouse.read("dim_products_quarantine").isEmpty()
