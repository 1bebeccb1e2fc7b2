"""Tests that jobs enforce key constraints and that catalog views reflect every load."""

from __future__ import annotations

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col

from starkeep import BatchOutOfOrder, BrokenConstraint, BrokenForeignKey, load_facts
from starkeep.functions.dates import timestamp
from starkeep.jobs.corrections import (
    backfill_lineage,
    correct_loads,
    remove_duplicate_loads,
)
from starkeep.jobs.maintenance import erase_members, roll_back_loads
from starkeep.jobs.tables import by_month
from starkeep.plans.dimensions.type1 import scd1_product_overwrite
from starkeep.plans.dimensions.views import set_up_views
from starkeep.plans.inputs import read_table
from starkeep.plans.streams.loads import stream_scd1_products
from starkeep.retail import CUSTOMERS, SALES
from starkeep.sources import catalog
from tests.samples import D1, PRIYA, RAVI, RAVI_MOVED, T1, T2, T3, T4, load, sales
from tests.support import sort_rows, store, table, collect_tuples

SALE = (1, 101, 201, D1, 1)
OTHER_SALE = (2, 102, 202, None, 1)


def test_constraint_error_reports_violated_keys_and_counts(spark, loaded):
    snapshot_number = loaded.snapshot().number
    with pytest.raises(BrokenConstraint) as exc_info, loaded.begin() as txn:
        key_columns = {"product_id": "bigint", "product_sk": "bigint"}
        txn.append(
            "dim_products", table(spark, key_columns, [(None, None), (101, 50), (7, 1)])
        )
        txn.delete("dim_stores", col("store_id") == 201)
        txn.delete("dim_customers", col("customer_id") < 3)

    error = exc_info.value
    assert (error.null_keys, error.repeated_keys, error.new_orphans) == (1, 2, 2)
    assert "dim_products(product_sk)" in str(
        error
    ) and "(store_sk) -> dim_stores" in str(error)
    with pytest.raises(BrokenConstraint, match="sale_id"), loaded.begin() as txn:
        txn.append("fact_sales", txn.read("fact_sales").limit(1))
    with pytest.raises(BrokenConstraint, match="dropped"), loaded.begin() as txn:
        txn.drop_columns("dim_products", "product_sk")
    assert loaded.snapshot().number == snapshot_number


def test_rollback_that_would_orphan_facts_is_rejected(spark, loaded):
    load(loaded, CUSTOMERS, T2, RAVI_MOVED)
    load_facts(sales(spark, SALE), SALES, loaded.location, T2)
    with pytest.raises(BrokenForeignKey, match="customer_sk"):
        roll_back_loads(spark, CUSTOMERS, loaded.location, D1)
    assert loaded.read("dim_customers").count() == 4


@pytest.mark.parametrize("plan", [scd1_product_overwrite, stream_scd1_products])
def test_product_loads_preserve_existing_keys_and_created_at(
    spark, awkward_dir, warehouse, plan
):
    plan(spark, awkward_dir, warehouse.location)
    immutable_columns = ("product_sk", "product_id", "created_at")
    before = collect_tuples(
        read_table(spark, awkward_dir, "dim_products"), *immutable_columns
    )
    after = collect_tuples(warehouse.read("dim_products"), *immutable_columns)

    assert after[: len(before)] == before and len(after) > len(before)
    assert len({key for key, *_ in after}) == len(after) and all(
        None not in row for row in after
    )
    assert {"supplier", "modified_at"} <= set(warehouse.read("dim_products").columns)


def test_correction_replaces_load_idempotently_without_reusing_ids(spark, loaded):
    def apply_correction(loaded_at, *rows: tuple) -> bool:
        batch = sales(spark, *rows).withColumn("replaces_load", timestamp(T2))
        return correct_loads(batch, SALES, loaded.location, loaded_at)

    original_folders = loaded.snapshot().folders("fact_sales")
    load_facts(sales(spark, SALE, SALE), SALES, loaded.location, T2)
    before = collect_tuples(loaded.read("fact_sales"))
    assert apply_correction(T4, OTHER_SALE, (9, *SALE[1:]))
    assert not apply_correction(T4, OTHER_SALE)
    assert not load_facts(sales(spark, SALE, SALE), SALES, loaded.location, T2)
    with pytest.raises(BatchOutOfOrder):
        apply_correction(T3, SALE)

    *unchanged, corrected = collect_tuples(loaded.read("fact_sales"))
    assert unchanged == before[:3] and set(original_folders) < set(
        loaded.snapshot().folders("fact_sales")
    )
    assert corrected[0] > before[-1][0] and corrected[1:] == (
        2,
        102,
        2,
        None,
        1,
        500,
        T2,
    )
    assert collect_tuples(loaded.read(SALES.rejects_table), "reason") == [
        ("customer_no_version",)
    ]


@pytest.mark.parametrize(
    ("fact_ids", "lineage_ids", "fault"),
    [
        ([1, 2], [1, 1], "repeated_keys=1"),
        ([1, None], [1], "null_keys=1"),
        ([1, 1, 2], [1, None, 9, 9], None),
        ([], [1], None),
    ],
)
def test_lineage_backfill_fails_only_on_null_or_newly_duplicated_ids(
    spark, warehouse, fact_ids, lineage_ids, fault
):
    columns = {"sale_id": "bigint"}
    store(warehouse, SALES.table, columns, zip(fact_ids))
    with warehouse.begin() as txn:
        txn.declare_keys(SALES.table, [["sale_id"]], {})
    lineage = table(spark, columns, zip(lineage_ids)).withColumn(
        "loaded_at", timestamp(T1)
    )

    with pytest.raises(BrokenConstraint, match=fault) if fault else nullcontext():
        backfill_lineage(lineage, SALES, warehouse.location)
    assert collect_tuples(warehouse.read(SALES.table), "sale_id") == sort_rows(
        zip(fact_ids)
    )


def test_duplicate_load_is_removed_from_facts_partitioned_by_sale_month(
    spark, warehouse
):
    facts = [(1, 1, 101, 1, None, 1, None, T1), (2, 1, 101, 1, None, 1, None, T2)]
    with warehouse.begin() as txn:
        txn.append(
            SALES.table, table(spark, SALES.columns, facts), by_month(SALES.date)
        )
    remove_duplicate_loads(spark, SALES, warehouse.location)
    assert collect_tuples(warehouse.read(SALES.table)) == facts[:1]


def test_load_is_removed_only_if_facts_and_their_counts_match(spark, loaded):
    loads = {
        T2: [SALE, SALE, OTHER_SALE],
        T3: [SALE, OTHER_SALE, OTHER_SALE],
        T4: [OTHER_SALE, SALE, SALE],
    }
    for loaded_at, rows in loads.items():
        load_facts(sales(spark, *rows), SALES, loaded.location, loaded_at)
    before = collect_tuples(loaded.read("fact_sales"))

    assert collect_tuples(remove_duplicate_loads(spark, SALES, loaded.location)) == [
        (T4, T2, 3, 2000)
    ]
    assert remove_duplicate_loads(spark, SALES, loaded.location).isEmpty()
    assert collect_tuples(loaded.read("fact_sales")) == before[:9]


def test_catalog_views_reflect_loads_and_erasures_in_another_session(spark, warehouse):
    def read_view() -> list[tuple]:
        return collect_tuples(
            other_session.table("live.customer_status"),
            "customer_sk",
            "full_name",
            "status",
        )

    set_up_views(warehouse, "live")
    other_session = spark.newSession()
    assert read_view() == []
    load(warehouse, CUSTOMERS, T1, RAVI, PRIYA)
    assert read_view() == [(1, RAVI[1], "Current"), (2, PRIYA[1], "Current")]
    load(warehouse, CUSTOMERS, T2, RAVI_MOVED)
    erase_members(
        table(spark, CUSTOMERS.business_key, [(1,)]),
        CUSTOMERS,
        warehouse.location,
        ["full_name"],
    )
    assert read_view() == [
        (1, None, "Historical"),
        (2, PRIYA[1], "Current"),
        (3, None, "Current"),
    ]


def test_view_uses_single_scan_and_recovers_from_missed_refresh(
    spark, warehouse, monkeypatch
):
    catalog.register_table_views(warehouse, "growing")
    for i in range(3):
        with warehouse.begin() as txn:
            txn.append("a", table(spark, {"n": "int"}, [(i,)]))
    assert spark.table("growing.a").count() == 3
    assert "UNION" not in spark.sql("SHOW CREATE TABLE growing.a").first()[0]

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "follow", lambda *_: None)
        store(warehouse, "a", {"n": "int"}, [(7,)])
    warehouse.begin().publish()
    assert collect_tuples(spark.table("growing.a")) == [(7,)]
