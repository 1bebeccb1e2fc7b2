"""Tests for input volume, shuffle volume and per-task shuffle reads. All data is synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, spark_partition_id

from starkeep import BrokenConstraint, Warehouse, load_dimension
from starkeep.functions.dates import timestamp
from starkeep.jobs.corrections import backfill_lineage, correct_loads
from starkeep.jobs.facts import repartition_facts
from starkeep.jobs.maintenance import archive_versions
from starkeep.jobs.summaries import add_to_summary, initialize_summary
from starkeep.jobs.tables import declare_star_keys
from starkeep.learning.matching import match_new_records
from starkeep.operators.checks import find_duplicate_keys
from starkeep.operators.cubes import cube_with_distinct_count
from starkeep.operators.temporal import build_timeline
from starkeep.retail import CUSTOMERS, SALES
from starkeep.sources.inbox import Inbox
from starkeep.spec import Summary
from starkeep.streaming.facts import start_star_refresh
from tests.samples import D1, FIRST_STAR_BATCH, T1, T2, sales, make_star_batch
from tests.support import configured, collect_tuples

FACT_ROWS = 60_000
TASK_ROWS = 5_000
SCALED_DOWN_CONF = {
    "spark.starkeep.taskRows": TASK_ROWS,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    most_rows_sent_to_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for all Spark jobs started in the block, populated when the block exits."""
    metrics = WorkloadMetrics()
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        with configured(spark, SCALED_DOWN_CONF):
            yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            metrics.rows_read += task_metrics.inputMetrics().recordsRead()
            metrics.rows_shuffled += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics.bytes_shuffled += task_metrics.shuffleWriteMetrics().bytesWritten()
            shuffle_rows_read = task_metrics.shuffleReadMetrics().recordsRead()
            metrics.most_rows_sent_to_a_task = max(
                metrics.most_rows_sent_to_a_task, shuffle_rows_read
            )
    assert metrics.rows_read > 0


@pytest.fixture
def star(spark, warehouse) -> Warehouse:
    """Build a star schema with 50 members per dimension and facts referencing the 40 lowest keys.

    Each customer and store has two versions. Sale 0 has an orphaned customer key.
    """
    validity_exprs = (
        "IF(id % 2 = 0, DATE '2020-01-01', DATE '2024-01-01') AS start_date",
        "IF(id % 2 = 0, DATE '2024-01-01', DATE '9999-12-31') AS end_date",
        "id % 2 = 1 AS is_current",
    )
    facts_df = spark.range(0, FACT_ROWS, 1, 4).selectExpr(
        "id AS sale_id",
        "IF(id = 0, 777, id % 40) AS customer_sk",
        "id % 40 AS product_id",
        "id % 40 AS store_sk",
        "DATE '2024-06-01' AS sale_date",
    )
    with warehouse.begin() as txn:
        for entity in ("customer", "store"):
            key_exprs = (f"id AS {entity}_sk", f"id div 2 AS {entity}_id")
            txn.replace(
                f"dim_{entity}s",
                spark.range(0, 100, 1, 1).selectExpr(*key_exprs, *validity_exprs),
            )
        products_df = spark.range(0, 50, 1, 1).selectExpr(
            "id AS product_sk", "id AS product_id"
        )
        txn.replace("dim_products", products_df)
        txn.replace(SALES.table, facts_df)
    with warehouse.begin() as txn:
        declare_star_keys(txn, SALES)
        txn.set_mark(SALES.table, FACT_ROWS - 1)
    return warehouse


def test_archive_versions_does_not_shuffle_facts(spark, star):
    with measured(spark) as metrics:
        retained_df = archive_versions(spark, CUSTOMERS, [SALES], star.location, D1)
    assert retained_df.count() == 70
    assert metrics.rows_shuffled < FACT_ROWS / 10


def test_find_duplicate_keys_bounds_task_size_with_skewed_key(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id = 2 THEN 1 WHEN id > 5 OR id = 1 THEN id END AS key"
    df = spark.range(0, FACT_ROWS, 1, 4).selectExpr(key_expr, "id = 2 AS value")
    with measured(spark) as metrics:
        duplicates = collect_tuples(find_duplicate_keys(df, ["key"]))
    assert duplicates == [(0, FACT_ROWS // 3, 1, False), (1, 2, 2, True)]
    assert metrics.most_rows_sent_to_a_task < 2 * TASK_ROWS


def test_foreign_key_violation_counts_each_new_orphan_once_with_bounded_task_size(
    spark, star
):
    orphans_df = spark.range(FACT_ROWS, FACT_ROWS + 3).selectExpr(
        "id AS sale_id", "777L AS customer_sk"
    )
    with measured(spark) as metrics, pytest.raises(
        BrokenConstraint
    ) as exc_info, star.begin() as txn:
        txn.delete("dim_stores", col("store_sk") % 2 == 1)
        txn.delete("dim_customers", col("customer_sk").isin(1, 2))
        txn.append(SALES.table, orphans_df)
    assert exc_info.value.new_orphans == FACT_ROWS // 2 + FACT_ROWS // 40 + 3
    assert metrics.most_rows_sent_to_a_task < 2 * TASK_ROWS


def test_repartition_facts_validates_keys_once_with_bounded_task_size(spark, star):
    with measured(spark) as metrics:
        repartition_facts(spark, SALES, star.location)
    assert metrics.most_rows_sent_to_a_task < 2 * TASK_ROWS
    with measured(spark) as metrics:
        repartition_facts(spark, replace(SALES, by_month=True), star.location)
    assert star.snapshot().read(SALES.table, ["2024-06-01"]).count() == FACT_ROWS
    assert metrics.rows_shuffled < 3.2 * FACT_ROWS


def test_deleting_facts_does_not_shuffle_keys_of_unaffected_facts(spark, star):
    with star.begin() as txn:
        txn.append(SALES.table, spark.range(FACT_ROWS, FACT_ROWS + 10).toDF("sale_id"))
    with measured(spark) as metrics, star.begin() as txn:
        txn.delete(SALES.table, col("sale_id") >= FACT_ROWS + 5)
    assert star.read(SALES.table).count() == FACT_ROWS + 5
    assert metrics.rows_shuffled < FACT_ROWS / 10


def test_lineage_backfill_scans_once_and_correction_reads_only_affected_month(
    spark, star
):
    loaded_at = timestamp(T1) - expr("make_ym_interval(0, int(id % 20))")
    lineage_df = (
        spark.range(0, FACT_ROWS, 1, 2)
        .withColumn("loaded_at", loaded_at)
        .toDF("sale_id", "loaded_at")
    )
    with measured(spark) as backfill_metrics:
        backfill_lineage(lineage_df, SALES, star.location)
    with star.begin() as txn:
        txn.declare("dim_products", {"price": "decimal(10,2)"})
    corrections_df = sales(spark, (1, 1, 1, D1, 1)).withColumn(
        "replaces_load", timestamp(T1)
    )
    with measured(spark) as correction_metrics:
        assert correct_loads(corrections_df, SALES, star.location, T2)

    assert star.read(SALES.table).count() == FACT_ROWS - FACT_ROWS // 20 + 1
    assert backfill_metrics.rows_read == 2 * FACT_ROWS
    assert correction_metrics.rows_read < FACT_ROWS / 5


def test_build_timeline_bounds_partition_size_with_many_members(spark):
    versions_df = spark.range(0, 2 * TASK_ROWS, 1, 4).selectExpr(
        "id AS customer_sk",
        "id div 2 AS customer_id",
        "DATE '2024-01-01' + int(id % 2) AS start_date",
        "DATE '2024-01-02' + int(id % 2) AS end_date",
    )
    with configured(spark, SCALED_DOWN_CONF):
        timeline_df = build_timeline(versions_df, CUSTOMERS).withColumn(
            "task", spark_partition_id()
        )
        partition_counts = timeline_df.groupBy("task").count().collect()
    assert sum(count for _, count in partition_counts) == 2 * TASK_ROWS
    assert max(count for _, count in partition_counts) < TASK_ROWS / 2


def test_cube_distinct_count_bounds_task_size_with_skewed_key(spark):
    df = spark.range(0, FACT_ROWS, 1, 4).selectExpr(
        "IF(id % 7 < 2, -1, id div 4) AS member",
        "id % 2 AS a",
        "id % 3 AS b",
        "id % 5 AS c",
        "id",
    )
    sums = {"total": (col("id"), "bigint")}
    with measured(spark) as metrics:
        cube_rows = collect_tuples(
            cube_with_distinct_count(df, ("a", "b", "c"), sums, "member")
        )
    assert cube_rows == collect_tuples(
        df.cube("a", "b", "c").agg(F.sum("id"), count_distinct("member"))
    )
    assert metrics.most_rows_sent_to_a_task < TASK_ROWS


def test_star_refresh_reads_input_rows_once(spark, warehouse, tmp_path):
    streams = {}
    for name, df in make_star_batch(spark, **FIRST_STAR_BATCH).items():
        inbox = Inbox(
            spark, str(tmp_path / name), SALES.by_staging_table[name].staging_columns
        )
        inbox.deliver(df.withColumn("loaded_at", timestamp(T1)))
        streams[name] = inbox.stream()
    query = start_star_refresh(streams, SALES, warehouse.location)
    query.awaitTermination()

    assert collect_tuples(warehouse.read(SALES.table), "total_amount") == [
        (150,),
        (500,),
        (1500,),
    ]
    input_row_count = sum(map(len, FIRST_STAR_BATCH.values()))
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == input_row_count
    )


def test_batch_too_large_to_broadcast_shuffles_only_matching_versions(spark, warehouse):
    customers_df = spark.range(0, FACT_ROWS, 1, 4).selectExpr(
        "id AS customer_id", "string(id) AS full_name", "'Oslo' AS city", "'' AS email"
    )
    load_dimension(customers_df, CUSTOMERS, warehouse.location, T1)
    updates_df = customers_df.where("customer_id % 30 = 0").withColumn(
        "city", lit("Bergen")
    )
    with measured(spark) as metrics:
        load_dimension(updates_df, CUSTOMERS, warehouse.location, T2)

    version_counts = collect_tuples(
        warehouse.read(CUSTOMERS.table).groupBy("city", "is_current").count()
    )
    assert version_counts == [
        ("Bergen", True, 2000),
        ("Oslo", False, 2000),
        ("Oslo", True, 58_000),
    ]
    assert metrics.rows_shuffled < FACT_ROWS / 2


def test_summary_is_aggregated_and_written_with_one_shuffle(spark, warehouse):
    summary = Summary(
        table="totals", date="day", keys=("item",), sums={"units": "bigint"}
    )
    df = spark.range(0, FACT_ROWS, 1, 4).selectExpr(
        "DATE '2025-01-01' + int(id % 90) AS day", "id div 90 AS item", "1 AS units"
    )
    with measured(spark) as metrics:
        initialize_summary(df, summary, warehouse.location)
        add_to_summary(df.where("item = 0"), summary, warehouse.location, T1)

    summary_df = warehouse.read(summary.table)
    assert collect_tuples(summary_df.groupBy("units").count()) == [
        (1, FACT_ROWS - 90),
        (2, 90),
    ]
    assert (
        len(summary_df.inputFiles())
        <= max(13, spark.sparkContext.defaultParallelism) + 2
    )
    assert metrics.rows_shuffled < 2.1 * FACT_ROWS


def test_summary_update_scans_once_and_bounds_task_size_with_skewed_date(
    spark, warehouse
):
    summary = Summary(
        table="totals", date="day", keys=("item",), sums={"units": "bigint"}
    )
    df = spark.range(0, FACT_ROWS, 1, 4).selectExpr(
        "DATE '2025-01-01' + int(IF(id % 4 = 0, 0, id % 89)) AS day",
        "id AS item",
        "1 AS units",
    )
    initialize_summary(df, summary, warehouse.location)
    late_df = warehouse.begin().append("late", df.where("item < 90"))
    with measured(spark) as metrics:
        add_to_summary(late_df, summary, warehouse.location, T1)

    summary_df = warehouse.read(summary.table)
    assert collect_tuples(summary_df.groupBy("units").count()) == [
        (1, FACT_ROWS - 90),
        (2, 90),
    ]
    assert (
        metrics.rows_read < 1.1 * FACT_ROWS and metrics.rows_shuffled < 1.1 * FACT_ROWS
    )
    assert metrics.most_rows_sent_to_a_task < TASK_ROWS


def test_matching_does_not_shuffle_text_columns_once_per_blocking_key(spark):
    num_customers, email_bytes = 500, 1280
    hash_exprs = ", ".join(
        f"sha2(string(id * 10 + {i}), 512)" for i in range(email_bytes // 128)
    )
    versions_df = spark.range(0, num_customers, 1, 2).selectExpr(
        "id AS customer_id",
        "left(md5(string(id)), 8) AS full_name",
        "'Oslo' AS city",
        f"concat({hash_exprs}, '@example.com') AS email",
    )
    records_df = versions_df.withColumn(
        "customer_id", expr("IF(customer_id = 7, -7, customer_id)")
    )
    with measured(spark) as metrics:
        matches_df = match_new_records(records_df, versions_df, "customer_id")
        assert collect_tuples(matches_df, "customer_id", "matched_customer_id") == [
            (-7, 7)
        ]
    assert metrics.bytes_shuffled < 8 * num_customers * email_bytes
