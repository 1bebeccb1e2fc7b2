from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from starkeep import load_facts
from starkeep.plans.definitions import read_sql_definition
from starkeep.plans.facts.star import star_report
from starkeep.plans.inputs import read_table
from starkeep.plans.streams.loads import stream_city_history
from starkeep.retail import CUSTOMERS, SALES, TABLES
from starkeep.sources.inbox import Inbox
from starkeep.spec import OnFault, Type1Dimension, text
from starkeep.streaming.dimensions import (
    start_dimension_load,
    start_latest_wins,
    start_change_history_load,
)
from starkeep.streaming.facts import start_fact_load, start_star_refresh
from starkeep.streaming.sink import start_load
from starkeep.streaming.waiting import start_late_member_join
from tests.samples import (
    ANIL,
    D1,
    D3,
    FIRST_STAR_BATCH,
    PRIYA,
    RAVI,
    RAVI_MOVED,
    T1,
    T2,
    T3,
    sales,
)
from tests.support import OPEN_END_DATE, assert_matches_sql, table, collect_tuples

EVENTS_SCHEMA = {"id": "int", "loaded_at": "timestamp_ntz"}
NAMES_DIMENSION = Type1Dimension(
    table="names",
    staging_table="new_names",
    business_key={"id": "int"},
    attributes=(text("name"),),
)


class InboxWriter(Inbox):
    """An Inbox that accepts rows as plain tuples."""

    def send(self, *rows: tuple) -> None:
        self.deliver(table(self._spark, self._columns, rows).coalesce(1))


@pytest.fixture
def feeder(spark, tmp_path):
    return lambda name, columns: InboxWriter(spark, str(tmp_path / name), columns)


def delete_last_checkpoint_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash between the warehouse commit and Spark's checkpoint commit."""
    last_commit = max((checkpoint_dir / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_rows_are_written_exactly_once_across_failures_and_restarts(
    warehouse, feeder, tmp_path
):
    def run_stream(process_batch) -> None:
        start_load(
            inbox.stream(), "copy", warehouse.location, process_batch
        ).awaitTermination()

    def append_batch(load, batch_df) -> None:
        load.append("events", batch_df)

    def append_batch_and_fail(load, batch_df) -> None:
        append_batch(load, batch_df)
        raise ConnectionError

    inbox = feeder("events", EVENTS_SCHEMA)
    inbox.send((1, T1), (1, T1))
    with pytest.raises(StreamingQueryException):
        run_stream(append_batch_and_fail)
    run_stream(append_batch)
    delete_last_checkpoint_commit(tmp_path / "warehouse" / "_streams" / "copy")
    inbox.send((2, T2))
    run_stream(append_batch)
    run_stream(append_batch)

    assert collect_tuples(warehouse.read("events")) == [(1, T1), (1, T1), (2, T2)]


def test_running_stream_processes_newly_arriving_rows(warehouse, feeder):
    inbox = feeder("events", {**EVENTS_SCHEMA, "name": "string"})
    stream_df = inbox.stream()
    query = start_latest_wins(
        stream_df, NAMES_DIMENSION, ["name"], warehouse.location, "0 seconds"
    )
    try:
        inbox.send((1, T2, "a"), (2, T1, "b"), (None, T1, "keyless"))
        query.processAllAvailable()
        inbox.send((1, T1, "late and old"), (2, T1, "c"), (2, T1, None))
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_tuples(warehouse.read("names")) == [(1, "a", T2), (2, "c", T1)]


def test_redelivered_batches_are_ignored_and_out_of_order_batches_quarantined(
    warehouse, feeder
):
    inbox = feeder("customers", CUSTOMERS.staging_columns)
    for rows in ([(*RAVI, T1), (*RAVI_MOVED, T3)], [(*RAVI, T1), (*PRIYA, T2)]):
        inbox.send(*rows)
        start_dimension_load(
            inbox.stream(), CUSTOMERS, warehouse.location
        ).awaitTermination()

    expected_versions = [
        (1, *RAVI, D1, D3, False),
        (2, *RAVI_MOVED, D3, OPEN_END_DATE, True),
    ]
    assert collect_tuples(warehouse.read("dim_customers")) == expected_versions
    assert collect_tuples(warehouse.read("dim_customers_quarantine")) == [
        (*PRIYA, T2, "out_of_order")
    ]


def test_rejected_batch_is_logged_and_does_not_block_stream(warehouse, feeder):
    strict_spec = replace(CUSTOMERS, on_fault=OnFault.REFUSE)
    inbox = feeder("customers", strict_spec.staging_columns)
    inbox.send((*RAVI, T1), (*RAVI, T1), (*PRIYA, T3))
    start_dimension_load(
        inbox.stream(), strict_spec, warehouse.location
    ).awaitTermination()

    assert collect_tuples(warehouse.read(strict_spec.table)) == [
        (1, *PRIYA, D3, OPEN_END_DATE, True)
    ]
    outcomes = collect_tuples(
        warehouse.read(strict_spec.log_table), "loaded_at", "outcome"
    )
    assert outcomes == [(T1, "rolled_back"), (T3, "committed")]


def test_change_history_is_independent_of_micro_batch_boundaries(
    spark, warehouse, feeder, awkward_dir
):
    log_df = read_table(spark, awkward_dir, "customer_change_log")
    inbox = feeder("log", TABLES["customer_change_log"])
    for remainder in (2, 0, 1):
        inbox.deliver(
            log_df.where((col("change_id") % 3 == remainder) | (col("change_id") < 99))
        )
        start_change_history_load(
            inbox.stream(), "stays", ["customer_id"], [text("city")], warehouse.location
        ).awaitTermination()

    assert_matches_sql(
        warehouse.read("stays"), read_sql_definition(stream_city_history), awkward_dir
    )


@pytest.mark.parametrize("order", ["smm", "msm", "mms"])
def test_late_member_join_is_independent_of_arrival_order(warehouse, feeder, order):
    def make_ts(days: int, microseconds: int = 0) -> datetime:
        return T3 + timedelta(days, microseconds=microseconds)

    sales_inbox = feeder("sales", EVENTS_SCHEMA)
    members_inbox = feeder("members", EVENTS_SCHEMA)
    sales_rows = [(key, make_ts(0)) for key in (1, 1, 2, 3, 4)]
    member_batches = [
        [(3, make_ts(-30, -1)), (1, make_ts(-30)), (1, make_ts(0))],
        [(2, make_ts(30)), (2, make_ts(30)), (3, make_ts(30, 1)), (None, make_ts(31))],
    ]
    for source in order:
        if source == "s":
            sales_inbox.send(*sales_rows)
        else:
            members_inbox.send(*member_batches.pop(0))
        start_late_member_join(
            sales_inbox.stream(),
            members_inbox.stream(),
            ["id"],
            timedelta(30),
            "waits",
            warehouse.location,
        ).awaitTermination()

    actual = collect_tuples(warehouse.read("waits"), "id", "seen_at")
    assert actual == [
        (1, make_ts(-30)),
        (1, make_ts(-30)),
        (2, make_ts(30)),
        (3, None),
        (4, None),
    ]


def test_sale_uses_dimension_version_current_at_processing_time(
    spark, warehouse, feeder
):
    def run_refresh() -> None:
        streams = {name: inbox.stream() for name, inbox in inboxes.items()}
        start_star_refresh(streams, SALES, warehouse.location).awaitTermination()

    specs = SALES.by_staging_table
    inboxes = {name: feeder(name, spec.staging_columns) for name, spec in specs.items()}
    for name, rows in FIRST_STAR_BATCH.items():
        inboxes[name].send((*rows[0], T2 if name == "stg_sales" else T1))
    run_refresh()
    inboxes["stg_customers"].send((1, "Ravi K.", None, None, T2))
    inboxes["stg_sales"].send((1, 101, 201, D1, 1, T2))
    run_refresh()

    report_df = star_report(spark, warehouse.location)
    assert [name for _, name in collect_tuples(report_df, "sale_id", "full_name")] == [
        "Ravi Kumar",
        "Ravi K.",
    ]


def test_each_part_of_split_batch_is_loaded_or_quarantined_once(warehouse, feeder):
    inbox = feeder("customers", CUSTOMERS.staging_columns)
    for row in [(*RAVI, T1), (*PRIYA, T1), (*RAVI_MOVED, T3), (*ANIL, T1), (*ANIL, T1)]:
        inbox.send(row)
        start_dimension_load(
            inbox.stream(), CUSTOMERS, warehouse.location
        ).awaitTermination()

    versions = collect_tuples(
        warehouse.read("dim_customers"), "customer_id", "start_date"
    )
    assert versions == [(1, D1), (1, D3), (2, D1)]
    assert collect_tuples(warehouse.read("dim_customers_quarantine")) == [
        (*ANIL, T1, "out_of_order")
    ]


def test_sales_are_loaded_exactly_once_across_streaming_and_batch_jobs(
    spark, loaded, feeder
):
    def get_quantities() -> list[int]:
        stored_dfs = (
            loaded.read(name).where("quantity > 9")
            for name in (SALES.table, SALES.rejects_table)
        )
        return sorted(
            quantity
            for df in stored_dfs
            for (quantity,) in collect_tuples(df, "quantity")
        )

    sale = (1, 101, 201, D1, 10)
    invalid_sale = (9, 101, 201, D1, 11)
    other_sale = (2, 102, 202, D1, 12)
    inbox = feeder("sales", SALES.staging_columns)
    for deliveries in (
        [[sale, invalid_sale], [sale, invalid_sale]],
        [[sale, invalid_sale], [sale]],
    ):
        for delivery in deliveries:
            inbox.send(*((*row, T2) for row in delivery))
        start_star_refresh(
            {"stg_sales": inbox.stream()}, SALES, loaded.location
        ).awaitTermination()
    assert get_quantities() == [10, 10, 11]

    assert not load_facts(
        sales(spark, sale, sale, invalid_sale), SALES, loaded.location, T2
    )
    assert load_facts(
        sales(spark, sale, sale, invalid_sale, other_sale), SALES, loaded.location, T2
    )
    second_inbox = feeder("again", SALES.staging_columns)
    second_inbox.send((*other_sale, T2))
    for _ in range(2):
        second_inbox.send((*other_sale, T3))
    start_fact_load(second_inbox.stream(), SALES, loaded.location).awaitTermination()
    assert get_quantities() == [10, 10, 11, 12, 12, 12]


@pytest.mark.parametrize("stored", ["names", "stays"])
def test_micro_batch_reads_and_rewrites_only_affected_buckets(
    warehouse, feeder, stored
):
    def run_stream() -> None:
        if stored == "names":
            query = start_latest_wins(
                inbox.stream(), NAMES_DIMENSION, [], warehouse.location
            )
        else:
            query = start_change_history_load(
                inbox.stream(), stored, ["id"], [text("name")], warehouse.location
            )
        query.awaitTermination()

    change_log_schema = {
        "name": "string",
        "change_id": "int",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
    }
    inbox = feeder("log", {**EVENTS_SCHEMA, **change_log_schema})
    inbox.send(*((key, T1, "old", key, T1, False) for key in range(40)))
    run_stream()
    initial_snapshot = warehouse.snapshot()
    (target_file,) = (
        initial_snapshot.read(stored)
        .where("id = 7")
        .select("_metadata.file_path")
        .first()
    )
    files = (
        Path(uri.removeprefix("file:"))
        for name in initial_snapshot.tables
        for uri in initial_snapshot.read(name).inputFiles()
    )
    other_files = {
        file: file.read_bytes()
        for file in files
        if file.parts[-3] != Path(target_file).parts[-3]
    }
    for file in other_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    inbox.send((7, T2, "new", 99, T2, False))
    run_stream()
    for file, content in other_files.items():
        file.write_bytes(content)

    assert (
        len(other_files) > 8
        and len(initial_snapshot.folders_added(stored, warehouse.snapshot())) == 1
    )
    assert collect_tuples(warehouse.read(stored).where("name = 'new'"), "id") == [(7,)]
    assert warehouse.read(stored).select("id").distinct().count() == 40
