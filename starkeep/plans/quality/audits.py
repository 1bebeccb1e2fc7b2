"""Audits that detect data quality issues caused by faulty feeds and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from starkeep.functions.compare import differs, state
from starkeep.operators import checks, history
from starkeep.operators.views import get_current_members
from starkeep.plans.inputs import open_tables, read_table
from starkeep.plans.quality.constraints import (
    STAGING_ID_COLUMNS,
    union_findings_by_table,
)
from starkeep.retail import CUSTOMERS, PRODUCT_HISTORY, PRODUCTS, SALES, STORES
from starkeep.spec import Type2Dimension


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the customer, store and product histories.

    Returns the members that have overlaps, gaps or invalid flags, or that do not have exactly one
    current row.
    """
    tables = open_tables(spark, data_dir)

    def audit_dimension(spec: Type2Dimension) -> DataFrame:
        invalid_members = history.audit(tables.read(spec.table), spec)
        return invalid_members.withColumnRenamed(spec.keys[0], "business_id")

    return union_findings_by_table(
        {
            spec.table: audit_dimension(spec)
            for spec in (CUSTOMERS, STORES, PRODUCT_HISTORY)
        }
    )


def doubled_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale dates with duplicate facts and the amount by which revenue is overstated."""
    return checks.count_duplicate_facts_per_day(
        read_table(spark, data_dir, SALES.table), SALES
    )


def staging_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded and distinct values per staging table, batch and text column."""
    tables = open_tables(spark, data_dir)
    return union_findings_by_table(
        {
            table: checks.profile_text_columns(tables.read(table))
            for table in STAGING_ID_COLUMNS
        }
    )


def product_dimension_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between the Type 1 dimension and the current Type 2 versions."""
    tables = open_tables(spark, data_dir)
    attribute_names = PRODUCTS.attribute_names
    type1_df = tables.read("dim_products").select(
        "product_id", struct(*attribute_names).alias("type1")
    )
    type2_df = get_current_members(
        tables.read("dim_product_history"), PRODUCT_HISTORY, *attribute_names
    )
    type2_df = type2_df.select("product_id", struct(*attribute_names).alias("type2"))

    finding = (
        when(col("type2").isNull(), "only_type1")
        .when(col("type1").isNull(), "only_type2")
        .when(
            state(PRODUCTS.attributes, "type1") != state(PRODUCTS.attributes, "type2"),
            "differs",
        )
    )
    in_both = col("type1").isNotNull() & col("type2").isNotNull()
    mismatch_flags = (
        when(in_both, differs(attribute, "type1", "type2")).alias(f"{label}_differs")
        for label, attribute in zip(
            ("name", "category", "price"), PRODUCTS.attributes, strict=True
        )
    )
    prices = (
        col(f"{side}.price").alias(f"{side}_price") for side in ("type1", "type2")
    )
    return (
        type1_df.join(type2_df, "product_id", "full")
        .select("product_id", finding.alias("finding"), *mismatch_flags, *prices)
        .where(col("finding").isNotNull())
    )
