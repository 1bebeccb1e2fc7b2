"""Tests for file parsing and ingestion. The malformed lines are synthetic test data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from starkeep import load_fact_backlog
from starkeep.jobs.ingest import ingest_files, reload_staging
from starkeep.operators.lines import parse_lines
from starkeep.retail import PRODUCT_FILES, SALES, SALES_FILES
from tests.samples import T1, T2
from tests.support import table, collect_tuples

SALES_LINES = {
    "1,2,3,2025-11-02,4": (1, 2, 3, date(2025, 11, 2), 4),
    " 007 , ,-3, 2024-02-29 23:59:59 ,": (7, None, -3, date(2024, 2, 29), None),
    "-9223372036854775808,,,,-2147483648": (-(2**63), None, None, None, -(2**31)),
    "9223372036854775808,,,,": "unreadable_customer_id",
    ',"2",,,': "unreadable_product_id",
    ",,+3,,": "unreadable_store_id",
    ",,,2025-02-29,": "unreadable_sale_date",
    ",,,2025-11-02 24:00:00,": "unreadable_sale_date",
    ",,,,1.0": "unreadable_quantity",
    ",,,,2147483648": "unreadable_quantity",
    "1,2,3,2025-11-02": "wrong_field_count",
    " ": "wrong_field_count",
}

PRODUCT_LINES = {
    '1,"Pan, 9"" wide", Kitchen ,"",,1.005': (
        1,
        'Pan, 9" wide',
        " Kitchen ",
        None,
        None,
        "1.01",
    ),
    '" 2 ",,,,,-0.005': (2, None, None, None, None, "-0.01"),
    "3,,,,,99999999.995": "decimal_overflow",
    "3,,,,, ": "unreadable_price",
    ",Pan,,,,1": "null_product_id",
    '4,9" pan,,,,1': "bad_quoting",
    '4,"Pan,,,,1': "bad_quoting",
    '4,"' + 'a""' * 50_000: "bad_quoting",
    "5,," + "🌿" * 51 + ",,,1": "over_long_text",
    "5" + "," * 50_000: "wrong_field_count",
}


def parse_to_dict(spark, feed, lines) -> dict:
    df = table(spark, {"raw_text": "string"}, zip([feed.header, "", *lines]))
    return {
        row.raw_text: row.reason
        or tuple(
            str(value) if isinstance(value, Decimal) else value for value in row[1:-1]
        )
        for row in parse_lines(df, feed).collect()
    }


def test_parses_sales_lines(spark):
    assert parse_to_dict(spark, SALES_FILES, SALES_LINES) == SALES_LINES


def test_parses_product_lines(spark):
    assert parse_to_dict(spark, PRODUCT_FILES, PRODUCT_LINES) == PRODUCT_LINES


def test_each_sales_file_is_ingested_once(spark, warehouse, tmp_path):
    def ingest(loaded_at) -> bool:
        return ingest_files(
            spark, str(landing_dir), SALES_FILES, warehouse.location, loaded_at
        )

    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    (landing_dir / "till 1+2.csv").write_text(
        f"{SALES_FILES.header}\r\n1,,,,1\r\n1,,,,1\r\nbad\r\n"
    )
    assert ingest(T1)
    assert not ingest(T1)
    assert not ingest(T2)
    (landing_dir / "late.csv").write_text("2,,,,5")
    assert ingest(T2)

    staged = collect_tuples(warehouse.read("stg_sales"), "file_name", "quantity")
    assert staged == [("late.csv", 5), ("till 1+2.csv", 1), ("till 1+2.csv", 1)]
    rejected = collect_tuples(warehouse.read(SALES_FILES.rejects_table))
    assert rejected == [("till 1+2.csv", T1, "bad", "wrong_field_count")]


def test_product_reload_overwrites_staging_and_retains_rejects(
    spark, warehouse, tmp_path
):
    for loaded_at, lines in {T1: "1,Pan,,,,1\nx,,,,,\n", T2: "2,Pot,,,,2\n"}.items():
        landing_dir = tmp_path / f"day-{loaded_at.day}"
        landing_dir.mkdir()
        (landing_dir / "products.csv").write_text(lines)
        assert reload_staging(
            spark, str(landing_dir), PRODUCT_FILES, warehouse.location, loaded_at
        )
    assert not reload_staging(
        spark, str(tmp_path / "day-1"), PRODUCT_FILES, warehouse.location, T1
    )

    assert collect_tuples(
        warehouse.read("stg_products"), "product_name", "loaded_at"
    ) == [("Pot", T2)]
    assert collect_tuples(warehouse.read(PRODUCT_FILES.rejects_table), "raw_text") == [
        ("x,,,,,",)
    ]


def test_new_files_with_reused_load_timestamp_are_loaded_once(spark, loaded, tmp_path):
    landing_dir = tmp_path / "delivery"
    landing_dir.mkdir()
    for name in ("first.csv", "second.csv"):
        (landing_dir / name).write_text("1,101,201,,7\n9,101,201,,7\n")
        assert ingest_files(spark, str(landing_dir), SALES_FILES, loaded.location, T2)
        assert load_fact_backlog(loaded.read("stg_sales"), SALES, loaded.location)
        assert not load_fact_backlog(loaded.read("stg_sales"), SALES, loaded.location)

    for name in (SALES.table, SALES.rejects_table):
        assert loaded.read(name).where("quantity = 7").count() == 2
