from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from starkeep.jobs import maintenance
from starkeep.operators import checks, history
from starkeep.plans.inputs import read_table, open_working_warehouse
from starkeep.retail import AUDITED_PRODUCTS, CUSTOMERS, SALES
from tests.samples import D1, D2, PRIYA, RAVI, RAVI_MOVED, T1, T2, load
from tests.support import OPEN_END_DATE, table, collect_tuples


@pytest.fixture
def damaged(spark, awkward_dir):
    return open_working_warehouse(
        spark, awkward_dir, "dim_customers", "dim_products", "fact_sales"
    )


def find_orphaned_facts(warehouse) -> list[tuple]:
    facts = warehouse.read("fact_sales")
    customers = warehouse.read("dim_customers")
    return collect_tuples(
        checks.find_orphans(facts, customers, ["customer_sk"]), "sale_id"
    )


def test_history_repair_passes_audit_and_is_idempotent(spark, damaged):
    assert not history.audit(damaged.read("dim_customers"), CUSTOMERS).isEmpty()
    maintenance.repair_history(spark, CUSTOMERS, damaged.location)

    repaired = damaged.read("dim_customers")
    assert repaired.columns == list(CUSTOMERS.columns)
    assert history.audit(repaired.where("start_date IS NOT NULL"), CUSTOMERS).isEmpty()
    second_run = maintenance.repair_history(spark, CUSTOMERS, damaged.location)
    assert second_run.where("repaired").isEmpty()


def test_compaction_preserves_fact_to_customer_mapping(spark, damaged):
    def collect_customer_sales() -> list[tuple]:
        joined = damaged.read("fact_sales").join(
            damaged.read("dim_customers"), "customer_sk"
        )
        return collect_tuples(joined, "sale_id", "customer_id", "total_amount")

    before = collect_customer_sales()
    version_count = damaged.read("dim_customers").count()
    compacted = maintenance.compact_history(spark, CUSTOMERS, [SALES], damaged.location)

    removed_count = damaged.read(maintenance.key_map_table(CUSTOMERS)).count()
    assert 0 < removed_count == version_count - compacted.count()
    assert collect_customer_sales() == before


def test_archiving_is_idempotent_and_does_not_orphan_facts(spark, damaged):
    with damaged.begin() as txn:
        txn.replace("fact_sales", txn.read("fact_sales").where("sale_id < 150"))
    versions = collect_tuples(damaged.read("dim_customers"))
    orphans = find_orphaned_facts(damaged)
    for _ in range(2):
        maintenance.archive_versions(
            spark, CUSTOMERS, [SALES], damaged.location, date(2025, 1, 1)
        )

    archive = damaged.read(maintenance.archive_table(CUSTOMERS))
    assert not archive.isEmpty()
    assert (
        collect_tuples(damaged.read("dim_customers").unionByName(archive)) == versions
    )
    assert find_orphaned_facts(damaged) == orphans


def test_applying_backdated_changes_is_idempotent(spark, damaged, awkward_dir):
    change_log = read_table(spark, awkward_dir, "customer_change_log")
    first_run = maintenance.apply_backdated_changes(
        change_log, CUSTOMERS, damaged.location
    )
    second_run = maintenance.apply_backdated_changes(
        change_log, CUSTOMERS, damaged.location
    )

    assert not first_run.where("change_id IS NOT NULL").isEmpty()
    assert collect_tuples(second_run, *CUSTOMERS.columns) == collect_tuples(
        first_run, *CUSTOMERS.columns
    )
    with pytest.raises(ValueError, match="history already"):
        maintenance.backfill_history(change_log, CUSTOMERS, damaged.location)


def test_rolled_back_batch_can_be_reloaded_with_new_surrogate_keys(spark, warehouse):
    load(warehouse, CUSTOMERS, T1, RAVI)
    load(warehouse, CUSTOMERS, T2, RAVI_MOVED, PRIYA)
    maintenance.roll_back_loads(spark, CUSTOMERS, warehouse.location, D1)
    assert collect_tuples(warehouse.read("dim_customers")) == [
        (1, *RAVI, D1, OPEN_END_DATE, True)
    ]

    load(warehouse, CUSTOMERS, T2, PRIYA)
    assert collect_tuples(warehouse.read("dim_customers"))[1:] == [
        (4, *PRIYA, D2, OPEN_END_DATE, True)
    ]


def test_erasure_removes_pii_from_all_published_tables(spark, warehouse):
    load(warehouse, CUSTOMERS, T1, RAVI, PRIYA)
    load(warehouse, CUSTOMERS, T2, RAVI, RAVI_MOVED)
    members = table(spark, CUSTOMERS.business_key, [(1,), (1,), (99,)])
    maintenance.erase_members(
        members, CUSTOMERS, warehouse.location, ["full_name", "email"]
    )

    snapshot = warehouse.snapshot()
    snapshot_text = str(
        [snapshot.read(name).collect() for name in snapshot.tables]
    ).lower()
    assert "ravi" not in snapshot_text
    assert "priya" in snapshot_text and "hyderabad" in snapshot_text


def test_export_is_sorted_across_files_and_overwrites_previous_export(
    spark, strained, damaged
):
    for _ in range(2):
        maintenance.export_listing(spark, AUDITED_PRODUCTS, damaged.location)

    files = sorted(
        damaged.read(maintenance.listing_table(AUDITED_PRODUCTS)).inputFiles()
    )
    exported_ids = [
        (key,)
        for file in files
        for key in pq.read_table(file)["product_id"].to_pylist()
    ]
    assert len(files) > 1
    assert exported_ids == collect_tuples(damaged.read("dim_products"), "product_id")
