from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starkeep import (
    BrokenForeignKey,
    Summary,
    Warehouse,
    load_facts,
    refresh_star,
    set_up_star,
)
from starkeep.jobs import star
from starkeep.jobs.early import held_rows_table, hold_early_facts, infer_members
from starkeep.jobs.facts import repartition_facts, rekey_facts
from starkeep.jobs.maintenance import erase_members
from starkeep.jobs.summaries import add_to_summary, initialize_summary
from starkeep.operators.facts import bind_current
from starkeep.plans.facts.star import star_report
from starkeep.retail import CUSTOMERS, SALES
from tests.samples import (
    D1,
    D2,
    FIRST_STAR_BATCH,
    RAVI_MOVED,
    T1,
    T2,
    T3,
    T4,
    sales,
    make_star_batch,
)
from tests.support import OPEN_END_DATE, store, table, collect_tuples

EXPECTED_FIRST_REPORT = [
    ("Anil Reddy", "Headphones", "Sunshine Store", 3, 150),
    ("Priya Sharma", "Smartphone", "City Plaza", 1, 500),
    ("Ravi Kumar", "Laptop", "Central Mall", 2, 1500),
]


def test_initial_load_produces_expected_report_and_setup_is_idempotent(
    spark, first_state
):
    set_up_star(spark, SALES, first_state, "first_star")

    assert not refresh_star(
        make_star_batch(spark, **FIRST_STAR_BATCH), SALES, first_state, T1
    )
    assert (
        collect_tuples(star_report(spark, first_state).drop("sale_id"))
        == EXPECTED_FIRST_REPORT
    )
    assert (
        spark.sql("SELECT sum(total_amount) FROM first_star.fact_sales").first()[0]
        == 2150
    )


def test_existing_facts_keep_customer_version_and_amount_but_show_new_product_name(
    spark, loaded
):
    batch = make_star_batch(
        spark,
        stg_customers=[(1, "Ravi K.", "Hyderabad", None)],
        stg_products=[(101, "Notebook", "Electronics", Decimal(700))],
        stg_sales=[(1, 101, 201, D1, 1)],
    )
    refresh_star(batch, SALES, loaded.location, T2)

    assert collect_tuples(star_report(spark, loaded.location).drop("sale_id")) == [
        *EXPECTED_FIRST_REPORT[:2],
        ("Ravi K.", "Notebook", "Central Mall", 1, 700),
        ("Ravi Kumar", "Notebook", "Central Mall", 2, 1500),
    ]
    latest_sale = max(collect_tuples(loaded.read("fact_sales"), "sale_id"))
    assert collect_tuples(rekey_facts(spark, SALES, loaded.location)) == [
        (*latest_sale, D1, 4, 1, 1, 1)
    ]
    assert rekey_facts(spark, SALES, loaded.location).isEmpty()


def test_refresh_commits_no_dimension_changes_if_fact_load_fails(
    spark, loaded, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    batch = make_star_batch(
        spark, stg_customers=[RAVI_MOVED], stg_sales=[(1, 101, 201, D2, 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(star, "append_unloaded", raise_connection_error)
        refresh_star(batch, SALES, loaded.location, T2)
    assert loaded.read("dim_customers").count() == 3

    assert refresh_star(batch, SALES, loaded.location, T2)
    assert loaded.read("dim_customers").count() == 4
    assert collect_tuples(loaded.read("fact_sales"), "loaded_at", "customer_sk")[
        3:
    ] == [(T2, 4)]


def test_each_staged_sale_is_loaded_or_rejected_exactly_once(spark, loaded):
    duplicate = (1, 101, 201, D2, 1)
    batch_df = sales(
        spark,
        duplicate,
        duplicate,
        (1, 101, 201, None, None),
        (None, 9, 201, D2, 1),
        (*duplicate[:4], 2**20),
    )
    assert load_facts(batch_df, SALES, loaded.location, T2)
    assert not load_facts(batch_df, SALES, loaded.location, T2)

    amounts = collect_tuples(loaded.read("fact_sales"), "loaded_at", "total_amount")
    assert amounts[3:] == [(T2, None), (T2, 750), (T2, 750)]
    assert collect_tuples(loaded.read("fact_sales_rejects"), "reason") == [
        ("amount_overflow",),
        ("customer_null,product_unknown",),
    ]


def test_facts_with_broken_foreign_keys_are_not_committed(spark, loaded):
    def bind_invalid_store_keys(*args):
        return bind_current(*args).withColumn("store_sk", col("store_sk") + 99)

    with pytest.raises(BrokenForeignKey, match="store_sk"):
        load_facts(
            sales(spark, (1, 101, 201, D2, 1)),
            SALES,
            loaded.location,
            T2,
            bind_invalid_store_keys,
        )
    assert loaded.read("fact_sales").count() == 3


def test_late_sales_append_to_month_partition_without_rewriting_files(
    spark, loaded, tmp_path
):
    def get_file_mtimes() -> dict[Path, int]:
        paths = (tmp_path / "warehouse" / "fact_sales").glob("sale_month=*/*/*.parquet")
        return {path: path.stat().st_mtime_ns for path in paths}

    fact_spec = replace(SALES, by_month=True)
    repartition_facts(spark, fact_spec, loaded.location)
    mtimes_before = get_file_mtimes()
    batch_df = sales(spark, (1, 101, 201, D2, 1), (1, 101, 201, None, 1))
    load_facts(batch_df, fact_spec, loaded.location, T4)

    assert mtimes_before and mtimes_before.items() < get_file_mtimes().items()
    partitions = {path.parent.parent.name for path in get_file_mtimes()}
    assert partitions == {"sale_month=2025-01-01", "sale_month=undated"}
    assert loaded.read("fact_sales").count() == 5


def test_summary_update_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    summary = Summary(table="daily", date="day", keys=(), sums={"units": "bigint"})
    march = date(2025, 3, 1)
    columns = {"day": "date", "units": "int"}
    add_to_summary(
        table(spark, columns, [(D1, 1), (march, 2)]), summary, warehouse.location, T1
    )
    march_dirs = warehouse.snapshot().folders("daily", ["2025-03-01"])
    late_df = table(spark, columns, [(D1, 4), (None, None)])

    assert add_to_summary(late_df, summary, warehouse.location, T2)
    assert not add_to_summary(late_df, summary, warehouse.location, T2)
    assert collect_tuples(warehouse.read("daily")) == [(None, 0), (D1, 5), (march, 2)]
    assert warehouse.snapshot().folders("daily", ["2025-03-01"]) == march_dirs


def test_single_late_row_is_merged_into_summary_immediately(spark, warehouse):
    def make_batch(*items: int):
        columns = {"day": "date", "item": "int", "units": "int"}
        return table(spark, columns, [(D1, item, 1) for item in items])

    summary = Summary(table="t", date="day", keys=("item",), sums={"units": "int"})
    initialize_summary(make_batch(*range(50)), summary, warehouse.location)
    add_to_summary(make_batch(0), summary, warehouse.location, T1)
    assert collect_tuples(warehouse.read("t")) == [
        (D1, item, 1 + (item == 0)) for item in range(50)
    ]
    assert warehouse.snapshot().tables == ["t"]


def test_unpartitioned_summary_handles_null_keys_duplicates_and_empty_batch(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "100% of it"))
    summary = Summary(table="t", date="day", keys=("item",), sums={"units": "int"})
    march = date(2025, 3, 1)
    columns = {"day": "date", "item": "int", "units": "int"}
    store(warehouse, "t", columns, [(D1, None, 1), (None, None, 2), (march, 1, 4)])
    batch = [(D1, None, 8), (D1, None, 8), (None, None, 16), (None, 1, None)]

    for loaded_at, rows in {T1: batch, T2: [], T3: batch}.items():
        assert add_to_summary(
            table(spark, columns, rows), summary, warehouse.location, loaded_at
        )
    expected_totals = [(None, None, 34), (None, 1, 0), (D1, None, 33), (march, 1, 4)]
    assert collect_tuples(warehouse.read("t")) == expected_totals
    assert warehouse.snapshot().batches("t") == [T1, T2, T3]
    assert not warehouse.snapshot().folders("t", partitions=[])


def test_early_arriving_fact_is_released_once_when_its_member_arrives(spark, warehouse):
    def process_batch(loaded_at, customer_ids, *rows):
        ids = {"customer": customer_ids, "product": [101], "store": [201]}
        known_keys = {
            role: table(spark, {f"{role}_id": "bigint"}, zip(ids[role])) for role in ids
        }
        ready_df = hold_early_facts(
            sales(spark, *rows), known_keys, SALES, warehouse.location, loaded_at
        )
        return collect_tuples(ready_df, "customer_id", "loaded_at")

    assert process_batch(T1, [1], (1, 101, 201, D1, 1), (2, 101, 201, D1, 1)) == [
        (1, T1)
    ]
    assert process_batch(T2, [1, 2]) == process_batch(T2, [1, 2]) == [(2, T1)]
    assert process_batch(T3, [1, 2]) == []
    assert collect_tuples(
        warehouse.read(held_rows_table(SALES)), "customer_id", "released_at"
    ) == [(2, T2)]


def test_inferred_member_keeps_surrogate_key_and_is_backfilled_only_once(spark, loaded):
    def run_inference(load_times, *customers):
        sales_df = table(
            spark,
            SALES.staging_columns,
            [(9, 101, 201, D1, 1, ts) for ts in load_times],
        )
        customers_df = table(spark, CUSTOMERS.staging_columns, customers)
        infer_members(sales_df, customers_df, SALES, "customer", loaded.location)
        return collect_tuples(loaded.read("dim_customers").where("customer_id = 9"))

    assert run_inference([T2]) == [(4, 9, None, None, None, D2, OPEN_END_DATE, True)]
    late_customer = (9, "Noor", "Pune", None, T4)
    assert run_inference([T2, T3, T4], late_customer) == [
        (4, 9, "Noor", "Pune", None, D2, OPEN_END_DATE, True)
    ]
    early_sales_df = loaded.read("stg_sales_before_customer")
    assert collect_tuples(early_sales_df, "loaded_at", "customer_sk") == [
        (T2, 4),
        (T3, 4),
    ]

    erase_members(early_sales_df, CUSTOMERS, loaded.location, ["full_name"])
    assert run_inference([], late_customer) == [
        (4, 9, None, "Pune", None, D2, OPEN_END_DATE, True)
    ]
    assert collect_tuples(loaded.read("dim_customers_placeholders"), "full_name") == [
        (None,)
    ]
