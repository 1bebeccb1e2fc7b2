"""Check that physical plans handle large and skewed inputs efficiently."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from starkeep import load_facts, load_snapshot
from starkeep.operators import relational, staging, type2
from starkeep.operators.facts import bind_current
from starkeep.operators.sequences import HOT_KEY_SETTING, Sequences
from starkeep.plans.dimensions.views import active_products_view
from starkeep.plans.facts.star import star_report
from starkeep.plans.reports.sales import top_products_by_store_city
from starkeep.retail import CUSTOMERS, SALES, STORES
from starkeep.sources.scratch import scratch_tables
from tests.samples import D1, RAVI_MOVED, T1, T2, T3, sales
from tests.support import configured, table, collect_tuples

ROWS = 60_000

# Lower Spark's size thresholds so that the small test data is treated as large.
SCALED_DOWN_CONF = {
    HOT_KEY_SETTING: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share the same `key`."""
    with configured(spark, SCALED_DOWN_CONF):
        yield spark.range(0, ROWS, 1, 16).withColumn(
            "key", expr("IF(id % 3 = 0, 0, id)")
        )


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_dimension_lookup_spreads_hot_key_across_tasks(skewed):
    def make_dimension(role: str) -> DataFrame:
        return skewed.selectExpr(
            f"id AS {role}_id",
            f"id AS {role}_sk",
            "true AS is_current",
            "1.00 AS price",
        )

    key_exprs = (f"key AS {name}" for name in SALES.business_keys)
    sales_df = skewed.selectExpr(
        *key_exprs, "hash(id) AS quantity", "xxhash64(id) AS receipt"
    )
    resolved_df = bind_current(
        sales_df, SALES, {role: make_dimension(role) for role in SALES.dimensions}
    )
    assert get_largest_task_share(resolved_df) < 0.1


def test_window_spreads_hot_key_across_tasks(skewed):
    sequences = Sequences.of(skewed, ["key"], ["id"])
    assert (
        get_largest_task_share(sequences.with_previous("before", col("id")).rows) < 0.1
    )


def test_small_batch_merge_does_not_shuffle_dimension(spark, capsys):
    versions_df = spark.range(ROWS).selectExpr(
        "id AS store_sk",
        "id AS store_id",
        "md5(string(id)) AS store_name",
        "'Oslo' AS city",
        "DATE '2020-01-01' AS start_date",
        "DATE '9999-12-31' AS end_date",
        "true AS is_current",
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    with configured(spark, broadcast_conf), scratch_tables(spark) as materialize:
        dimension_df = materialize(versions_df)
        batch_df = materialize(
            table(spark, STORES.staging_columns, [(7, "Kiosk", "Bergen", T1)])
        )
        changes_df = type2.find_changes(
            dimension_df, staging.get_accepted_rows(batch_df, STORES), STORES
        )
        assert "BroadcastHashJoin Inner BuildRight" in get_physical_plan(
            changes_df, capsys
        )

        changes_df = type2.key_changes(changes_df, STORES, ROWS, materialize).rows
        merge_plan = get_physical_plan(
            type2.apply_changes(dimension_df, changes_df, STORES), capsys
        )
        assert (
            "BroadcastHashJoin" in merge_plan and "hashpartitioning" not in merge_plan
        )


def test_derived_table_is_broadcast_only_below_size_threshold(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 1000)

    def get_join_plan(text_length: int) -> str:
        notes_df = spark.range(10).withColumn("note", lit("x" * text_length))
        joined_df = spark.range(99).join(relational.broadcast_if_small(notes_df), "id")
        return get_physical_plan(joined_df, capsys)

    assert "BroadcastHashJoin" in get_join_plan(1)
    assert "Broadcast" not in get_join_plan(500)


def test_filters_projections_and_limits_are_pushed_down(spark, awkward_dir, capsys):
    def get_report_plan(report) -> str:
        return get_physical_plan(report(spark, awkward_dir), capsys)

    assert "EqualTo(is_current,true)" in get_report_plan(active_products_view)
    assert "ReadSchema: struct<customer_sk:bigint,full_name:string>" in get_report_plan(
        star_report
    )
    assert "row_number(), 5, Partial" in get_report_plan(top_products_by_store_city)


@pytest.fixture
def writes(monkeypatch) -> list[SimpleNamespace]:
    """Record the physical plan and input files of every Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append(
            SimpleNamespace(plan=plan, files=" ".join(writer._df.inputFiles()))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def test_fact_load_writes_once_without_sorting_and_reads_only_current_versions(
    spark, loaded, writes
):
    load_snapshot(
        table(spark, CUSTOMERS.member_columns, [RAVI_MOVED]),
        CUSTOMERS,
        loaded.location,
        T2,
    )
    writes.clear()
    load_facts(
        sales(spark, (1, 101, 201, D1, 1), (2, 101, 201, D1, 1)),
        SALES,
        loaded.location,
        T3,
    )

    (fact_write,) = writes
    assert (
        "monotonically_increasing_id" in fact_write.plan
        and "rangepartitioning" not in fact_write.plan
    )
    assert (
        "standing=current" in fact_write.files
        and "standing=closed" not in fact_write.files
    )
    assert collect_tuples(loaded.read(SALES.rejects_table), "reason") == [
        ("customer_no_version",)
    ]


def test_snapshot_load_validates_once_and_rewrites_current_versions_once(
    spark, loaded, writes
):
    load_snapshot(
        table(spark, CUSTOMERS.member_columns, [RAVI_MOVED]),
        CUSTOMERS,
        loaded.location,
        T2,
    )

    assert sum("partial_max(struct(" in write.plan for write in writes) == 1
    assert sum("AS standing" in write.plan for write in writes) == 1
    assert not any(
        operator in write.plan
        for write in writes
        for operator in ("Cartesian", "NestedLoop", "Python")
    )
