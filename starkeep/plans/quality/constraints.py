"""Checks that report violations of the warehouse's constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_multiply, when

from starkeep.functions.money import DECIMAL_OVERFLOW, overflows_money
from starkeep.functions.parsing import overflows_decimal, extract_last_field
from starkeep.jobs.tables import read_dimensions
from starkeep.operators import checks
from starkeep.operators.facts import AMOUNT_OVERFLOW
from starkeep.operators.relational import union_with_label, lookup_join, union_all
from starkeep.operators.views import get_active_rows
from starkeep.plans.inputs import open_tables, open_working_warehouse
from starkeep.retail import PRODUCT_FILES, PRODUCT_HISTORY, SALES, STAGING_WIDTHS
from starkeep.session import run_concurrently
from starkeep.spec import LOADED_AT, MONEY, REASON

STAGING_ID_COLUMNS = {
    spec.staging_table: spec.keys[0] for spec in SALES.dimensions.values()
}


def union_findings_by_table(findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table findings into one DataFrame with a leading `table_name` column."""
    return union_with_label(findings, "table_name")


def check_not_null(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Count null IDs per staging table, column and batch, and store the violating rows."""
    tables = open_tables(spark, data_dir)
    required = {table: [key] for table, key in STAGING_ID_COLUMNS.items()}
    required[SALES.staging_table] = list(SALES.business_keys)
    staged = {table: tables.read(table) for table in required}

    violations = {
        table: checks.find_null_violations(staged[table], required[table])
        for table in required
    }
    with open_working_warehouse(spark, data_dir, at=location).begin() as load:
        writes = (
            partial(load.replace, f"{table}_null_keys", violations[table])
            for table in required
        )
        run_concurrently(spark, *writes)
    return union_findings_by_table(
        {
            table: checks.count_nulls(staged[table], required[table])
            for table in required
        }
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs duplicated within a staged batch, either as exact copies or as conflicting rows."""
    tables = open_tables(spark, data_dir)

    def find_duplicates(table: str) -> DataFrame:
        staged = tables.read(table).withColumnRenamed(
            STAGING_ID_COLUMNS[table], "business_id"
        )
        return checks.find_duplicate_keys(staged, [LOADED_AT, "business_id"])

    return union_findings_by_table(
        {table: find_duplicates(table) for table in STAGING_ID_COLUMNS}
    )


def check_warehouse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys, and business keys with more than one current row."""
    tables = open_tables(spark, data_dir)

    def find_duplicates(df: DataFrame, key: str) -> DataFrame:
        duplicates = checks.find_duplicate_keys(
            df.select(col(key).alias("key_value")), ["key_value"]
        )
        return duplicates.select(
            lit(key).alias("column_name"), "key_value", "row_count"
        )

    findings = {
        SALES.table: find_duplicates(tables.read(SALES.table), SALES.surrogate_key)
    }
    for spec in (*SALES.dimensions.values(), PRODUCT_HISTORY):
        dim_df = tables.read(spec.table)
        duplicate_members = find_duplicates(get_active_rows(dim_df, spec), *spec.keys)
        findings[spec.table] = union_all(
            [find_duplicates(dim_df, spec.surrogate_key), duplicate_members]
        )
    return union_findings_by_table(findings)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and store foreign keys in the facts that match no dimension row."""
    tables = open_tables(spark, data_dir)
    dimensions = read_dimensions(tables, SALES)
    return checks.find_foreign_key_violations(
        tables.read(SALES.table), SALES, dimensions
    )


def check_declared_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged text values that exceed their column's declared width."""
    tables = open_tables(spark, data_dir)

    def find_violations(table: str) -> DataFrame:
        id_columns = [LOADED_AT, col(STAGING_ID_COLUMNS[table]).alias("business_id")]
        return checks.find_length_violations(
            tables.read(table), STAGING_WIDTHS[table], id_columns
        )

    return union_findings_by_table(
        {table: find_violations(table) for table in STAGING_ID_COLUMNS}
    )


def check_decimal_overflow(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store and return the landed prices and staged sale amounts that overflow their decimal type.

    Each violation is stored with the reason its load gives when rejecting it.
    """
    tables = open_tables(spark, data_dir)
    lines = tables.read("landed_lines").where(col("feed") == PRODUCT_FILES.name)
    prices = lines.select(
        LOADED_AT,
        "file_name",
        "line_no",
        extract_last_field(col("raw_text")).alias("price_text"),
    )
    sales = lookup_join(
        tables.read(SALES.staging_table),
        tables.read("dim_products"),
        ["product_id"],
        "inner",
    )
    amount = try_multiply("quantity", "price").alias("amount")
    amounts = sales.select(LOADED_AT, "product_id", "quantity", amount)
    findings = {
        "price": prices.where(overflows_decimal(col("price_text"), MONEY)),
        "total_amount": amounts.where(overflows_money(col("amount"))),
    }
    reason = when(col("column_name") == "price", DECIMAL_OVERFLOW).otherwise(
        AMOUNT_OVERFLOW
    )
    with open_working_warehouse(spark, data_dir, at=location).begin() as load:
        violations = union_with_label(findings, "column_name").withColumn(
            REASON, reason
        )
        return load.replace("oversized_decimals", violations).drop(REASON)
