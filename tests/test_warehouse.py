from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from starkeep import ConcurrentLoad, Warehouse
from starkeep.session import run_concurrently, get_shared_folder
from starkeep.sources.catalog import register_table_views
from starkeep.sources.warehouse import Partitioning
from tests.support import store, table, collect_tuples

NUMBERS_SCHEMA = {"n": "int"}


def test_writes_become_visible_atomically_on_publish(spark, warehouse):
    store(warehouse, "a", NUMBERS_SCHEMA, [(1,)])
    before = warehouse.snapshot()
    txn = warehouse.begin()
    txn.append("a", table(spark, NUMBERS_SCHEMA, [(2,)]))
    txn.replace("b", txn.read("a"))
    assert (warehouse.snapshot().tables, collect_tuples(warehouse.read("a"))) == (
        ["a"],
        [(1,)],
    )

    txn.publish()
    after = Warehouse(spark, warehouse.location).snapshot()
    assert (
        collect_tuples(after.read("a"))
        == collect_tuples(after.read("b"))
        == [(1,), (2,)]
    )
    assert collect_tuples(after.read_added("a", since=before)) == [(2,)]
    assert collect_tuples(before.read("a")) == [(1,)]


def test_partial_write_failure_publishes_nothing(spark, warehouse):
    store(warehouse, "a", NUMBERS_SCHEMA, [(1,)])
    failing_df = spark.range(9).select(
        expr("IF(id < 8, int(id), raise_error('lost'))").alias("n")
    )
    with pytest.raises(PySparkException, match="lost"), warehouse.begin() as txn:
        txn.replace("a", table(spark, NUMBERS_SCHEMA, [(2,)]))
        txn.append("a", failing_df)

    assert collect_tuples(warehouse.read("a")) == [(1,)]
    assert len(warehouse.unused_folders("a")) == 2


def test_rejects_second_publish_from_same_snapshot(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.append("a", table(spark, NUMBERS_SCHEMA, [(1,)]))
    second_txn.append("a", table(spark, NUMBERS_SCHEMA, [(2,)]))
    first_txn.publish()

    with pytest.raises(ConcurrentLoad):
        second_txn.publish()
    assert collect_tuples(warehouse.read("a")) == [(1,)]


def test_warehouse_is_readable_after_relocation_and_old_manifest_deletion(
    spark, warehouse, tmp_path
):
    store(warehouse, "a", NUMBERS_SCHEMA, [(1,)])
    for i in range(12):
        with warehouse.begin() as txn:
            txn.set_mark("count", i)
    new_location = (tmp_path / "warehouse").rename(tmp_path / "elsewhere")
    min((new_location / "_published").glob("[0-9]*")).unlink()

    moved_warehouse = Warehouse(spark, str(new_location))
    assert (
        collect_tuples(moved_warehouse.read("a")),
        moved_warehouse.snapshot().mark("count"),
    ) == ([(1,)], 11)
    assert moved_warehouse.unused_folders("a") == []


def test_partition_rewrite_preserves_other_partitions(spark, warehouse):
    partitioning = Partitioning("parity", expr("IF(n % 2 = 0, 'even', 'odd')"))
    with warehouse.begin() as txn:
        txn.replace("a", table(spark, NUMBERS_SCHEMA, [(1,), (2,), (3,)]), partitioning)
    even_dirs, odd_dirs = (
        warehouse.snapshot().folders("a", [name]) for name in ("even", "odd")
    )
    with warehouse.begin() as txn:
        txn.rewrite(
            "a", ["odd"], txn.read("a", ["odd"]).selectExpr("n * 10 AS n"), partitioning
        )

    assert collect_tuples(warehouse.read("a")) == [(2,), (10,), (30,)]
    assert set(even_dirs) < set(warehouse.snapshot().folders("a"))
    assert warehouse.unused_folders("a") == odd_dirs


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    store(warehouse, "a", NUMBERS_SCHEMA, [(1,)])
    with warehouse.begin() as txn:
        txn.append("a", table(spark, {"n": "int", "note": "string"}, [(2, "new")]))
        txn.declare("empty", NUMBERS_SCHEMA)
    register_table_views(warehouse, "widened")

    assert collect_tuples(spark.table("widened.a")) == [(1, None), (2, "new")]
    assert spark.table("widened.empty").dtypes == [("n", "int")]
    with pytest.raises(ValueError, match="other types"):
        warehouse.begin().declare("a", {"n": "string"})


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
