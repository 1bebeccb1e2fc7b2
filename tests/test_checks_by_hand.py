"""Edge-case tests for data quality checks and history operators: nulls, ties and boundaries."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starkeep import text
from starkeep.operators import changelog, checks, history, staging, type2
from starkeep.operators.cubes import cube_with_distinct_count
from starkeep.plans.quality.constraints import check_decimal_overflow
from starkeep.retail import SALES, STORES, TABLES
from tests.awkward import write_tables
from tests.samples import D1, D2, D3, D4, T1, T2, T3, T4
from tests.support import OPEN_END_DATE, configured, table, collect_tuples

STAGED_COLUMNS = {"id": "int", "name": "string", "loaded_at": "timestamp_ntz"}
CHANGE_LOG_COLUMNS = {
    "change_id": "bigint",
    **STORES.member_columns,
    "is_deleted": "boolean",
    "changed_at": "timestamp_ntz",
}


def test_null_counts(spark):
    staged = table(
        spark, STAGED_COLUMNS, [(None, "", T1), (None, "a", T1), (1, None, T2)]
    )
    assert collect_tuples(checks.count_nulls(staged, ["id", "name"])) == [
        ("id", T1, 2, 2, False),
        ("id", T2, 1, 0, True),
        ("name", T1, 2, 0, True),
        ("name", T2, 1, 1, False),
    ]


def test_duplicate_key_check_skips_null_keys_and_flags_conflicts(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, None),
        (1, None),
        (2, None),
        (2, ""),
        (2, ""),
        (3, "a"),
    ]
    duplicates = checks.find_duplicate_keys(
        table(spark, {"id": "int", "name": "string"}, rows), ["id"]
    )
    assert collect_tuples(duplicates) == [(1, 2, 1, False), (2, 3, 2, True)]


def test_length_check_counts_code_points_and_trailing_spaces(spark):
    staged = table(
        spark, STAGED_COLUMNS, [(1, "🌿🌿", T1), (2, "ab ", T1), (3, None, T1)]
    )
    assert collect_tuples(
        checks.find_length_violations(staged, {"name": 2}, ["id"])
    ) == [(2, "name", 2, 3)]


@pytest.mark.parametrize("ansi", [True, False])
def test_decimal_overflow_boundary_values(spark, tmp_path, ansi):
    # These lines are synthetic test data.
    lines = [
        "a,99999999.994",
        'a," -99999999.995 "',
        "1" * 20,
        "a,1e9",
        f"a,{'0' * 50}1",
        f'"a,{"9" * 50}',
    ]
    tables = {
        "landed_lines": [
            ("f", line_number, "products", T1, line)
            for line_number, line in enumerate(lines, 1)
        ],
        "dim_products": [(1, 1, None, None, Decimal(1), None, T1, T1)],
        "stg_sales": [
            (1, key, 1, D1, quantity, T2)
            for key in (1, 2)
            for quantity in (10**8 - 1, -(10**8), None)
        ],
    }
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_tuples(
            check_decimal_overflow(spark, write_tables(tmp_path, tables))
        ) == [
            ("price", T1, "f", 2, "-99999999.995", None, None, None),
            ("price", T1, "f", 6, "9" * 50, None, None, None),
            ("total_amount", T2, None, None, None, 1, -(10**8), -(10**8)),
        ]
        with pytest.raises(PySparkException, match="does not fit int"):
            staging.conform_to_schema(
                spark.range(2**31, 2**31 + 1), {"id": "int"}
            ).collect()


def test_duplicate_fact_count_excludes_lowest_id_in_each_group(spark):
    duplicated_fact = (1, 1, 1, D1, 1, Decimal(5))
    undated_fact = (None, 1, 1, None, 1, None)
    rows = [
        (9, *duplicated_fact),
        (2, *duplicated_fact),
        (4, *duplicated_fact),
        (3, 2, *duplicated_fact[1:]),
        (5, *undated_fact),
        (6, *undated_fact),
    ]
    facts = table(spark, TABLES["fact_sales"], [*rows, (7, 1, 1, 1, D2, 1, Decimal(5))])
    assert collect_tuples(checks.count_duplicate_facts_per_day(facts, SALES)) == [
        (None, 2, 1, 0, 6, 6),
        (D1, 4, 2, 10, 4, 9),
    ]


def test_text_profile(spark):
    names = [None, "", "  ", "a", "A ", " a", "\t"]
    staged = table(
        spark, STAGED_COLUMNS, [*((1, name, T1) for name in names), (1, None, T2)]
    )
    assert collect_tuples(checks.profile_text_columns(staged)) == [
        (T1, "name", 7, 1, 2, 2, 6, 4, 2),
        (T2, "name", 1, 1, 0, 0, 0, 1, None),
    ]


def test_cube_counts_distinct_members_in_every_subtotal(spark):
    columns = dict.fromkeys(["a", "b", "c", "member", "n"], "int")
    df = table(
        spark,
        columns,
        [(1, 1, 1, 7, 2), (2, 1, 1, 7, None), (1, 1, 1, 8, -5), (1, 1, 1, 7, 1)],
    )
    cube = cube_with_distinct_count(
        df, ("a", "b", "c"), {"total": (col("n"), "bigint")}, "member"
    )
    by_a = {None: (-2, 2), 1: (-2, 2), 2: (0, 1)}
    assert collect_tuples(cube) == [
        (a, b, c, *by_a[a]) for a in by_a for b in (None, 1) for c in (None, 1)
    ]


def test_current_state_ignores_stale_records_and_breaks_ties_by_id(spark):
    versions = table(
        spark,
        STORES.columns,
        [(key, key, "old", None, D2, OPEN_END_DATE, True) for key in (1, 2, 3)],
    )
    changes = [
        (1, 1, "stale", None, False, T1),
        (3, 2, None, "won", False, T2),
        (2, 2, "lost", None, False, T2),
    ]
    changes += [(4, 3, None, None, True, T3), (5, 4, "new", None, False, T1)]
    assert collect_tuples(
        changelog.get_current_state(
            versions, table(spark, CHANGE_LOG_COLUMNS, changes), STORES
        )
    ) == [
        (1, "old", None, None),
        (2, None, "won", 3),
        (4, "new", None, 5),
    ]


def test_daily_versions_use_latest_record_per_day_and_ignore_formatting_changes(spark):
    changes = [
        (1, 1, "early", None, False, T1),
        (2, 1, "Mall", None, False, T1),
        (3, 1, "MALL ", "", False, T2),
    ]
    changes += [
        (4, 1, None, None, True, T3),
        (5, 1, "Mall", None, False, T4),
        (6, None, "x", None, False, T1),
    ]
    versions = changelog.build_daily_versions(
        table(spark, CHANGE_LOG_COLUMNS, changes), STORES, deleted=col("is_deleted")
    )
    intervals = collect_tuples(
        versions, "change_id", "start_date", "end_date", "is_current"
    )
    assert intervals == [(2, D1, D3, False), (5, D4, OPEN_END_DATE, True)]


def test_untracked_attributes_update_all_versions_and_new_attributes_only_current(
    spark,
):
    spec = replace(STORES, attributes=(text("store_name", tracked=False), text("city")))
    rows = [
        (1, 1, "a", "x", D1, D2, False),
        (2, 1, "a", "y", D2, OPEN_END_DATE, True),
        (3, 2, "b", "x", D1, OPEN_END_DATE, None),
    ]
    versions = table(spark, spec.columns, rows)
    accepted = table(
        spark, spec.staging_columns, [(1, None, "z", T4), (1, "older", "z", T3)]
    )
    overwritten = type2.overwrite_untracked(versions, accepted, spec)
    assert collect_tuples(overwritten, "store_name", "city") == [
        (None, "x"),
        (None, "y"),
        ("b", "x"),
    ]

    floors = table(
        spark, {"store_id": "bigint", "floors": "int"}, [(1, 4), (2, 5), (9, 6)]
    )
    enriched = history.add_attributes(versions, floors, spec)
    assert collect_tuples(enriched, "store_sk", "floors") == [
        (1, None),
        (2, 4),
        (3, None),
    ]
