"""Read-only plans that profile staged batches and preview the effect of loading them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    struct,
    when,
)

from starkeep.functions.compare import differs, state
from starkeep.functions.dates import day_of, month_start
from starkeep.functions.money import total
from starkeep.operators import checks, staging, type2
from starkeep.operators.relational import union_with_label
from starkeep.operators.views import get_current_members, get_active_rows
from starkeep.plans.inputs import open_tables, read_table
from starkeep.retail import AUDITED_PRODUCTS, CUSTOMERS, SALES
from starkeep.sources.catalog import register_view
from starkeep.spec import ACTION, LOADED_AT, Compare, Dimension

# Candidate change detection rules as (text, price) comparisons, from strictest to most lenient.
COMPARISON_RULES = {
    "exact": (Compare.EXACT, Compare.EXACT),
    "case_sensitive": (Compare.CASE_SENSITIVE_TEXT, Compare.EXACT),
    "type2": (Compare.TEXT, Compare.EXACT),
    "type1": (Compare.TEXT, Compare.NULL_AS_ZERO),
}


def clean_staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view `stg_products_clean`: every staged product, trimmed, with blanks as null."""
    staged_df = read_table(spark, data_dir, "stg_products").select(
        *AUDITED_PRODUCTS.staging_columns
    )
    return register_view(staging.clean_text(staged_df), "stg_products_clean")


def distinct_staged_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct store rows in each batch with their occurrence counts."""
    staged_df = read_table(spark, data_dir, "stg_stores")
    return staged_df.groupBy(*staged_df.columns).agg(count("*").alias("times_sent"))


def new_staged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged business keys with no current dimension row, and when each was first staged."""
    snapshot = open_tables(spark, data_dir)

    def find_new_keys(spec: Dimension) -> DataFrame:
        staged_df = (
            snapshot.read(spec.staging_table).groupBy(*spec.keys).agg(F.min(LOADED_AT))
        )
        current_keys_df = (
            get_active_rows(snapshot.read(spec.table), spec)
            .select(*spec.keys)
            .distinct()
        )
        return checks.find_orphans(staged_df, current_keys_df, spec.keys).toDF(
            "business_id", "first_staged_at"
        )

    return union_with_label(
        {spec.table: find_new_keys(spec) for spec in SALES.dimensions.values()},
        "table_name",
    )


def latest_staged_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged row for each customer, resolving conflicts deterministically."""
    latest_df = staging.get_latest_members(
        read_table(spark, data_dir, "stg_customers"), CUSTOMERS.keys
    )
    return latest_df.withColumnRenamed("conflicting", "had_conflict")


def change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as new, changed, unchanged, absent or conflict by its latest batch."""
    snapshot = open_tables(spark, data_dir)
    attribute_names = CUSTOMERS.attribute_names
    staged_df = staging.get_latest_members(
        snapshot.read("stg_customers"), CUSTOMERS.keys
    )
    staged_df = staged_df.select(
        "customer_id", "conflicting", struct(*attribute_names).alias("staged")
    )
    stored_df = get_current_members(
        snapshot.read("dim_customers"), CUSTOMERS, *attribute_names
    )
    stored_df = stored_df.select(
        "customer_id", "customer_sk", struct(*attribute_names).alias("stored")
    )

    is_changed = state(CUSTOMERS.attributes, "staged") != state(
        CUSTOMERS.attributes, "stored"
    )
    change_class = (
        when(col("staged").isNull(), "absent")
        .when(col("conflicting"), "conflict")
        .when(col("stored").isNull(), "new")
        .when(is_changed, "changed")
        .otherwise("unchanged")
    )
    is_comparable = ~col("conflicting") & col("stored").isNotNull()
    change_flags = (
        when(is_comparable, differs(attribute, "staged", "stored")).alias(
            f"{label}_changed"
        )
        for label, attribute in zip(
            ("name", "city", "email"), CUSTOMERS.attributes, strict=True
        )
    )
    joined_df = staged_df.join(stored_df, "customer_id", "full")
    return joined_df.select(
        "customer_id", "customer_sk", change_class.alias("change_class"), *change_flags
    )


def scd2_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 action per batch and customer: first version, new version or expiry only."""
    snapshot = open_tables(spark, data_dir)
    accepted_df = staging.get_accepted_rows(snapshot.read("stg_customers"), CUSTOMERS)
    changes_df = type2.find_changes(
        snapshot.read("dim_customers"), accepted_df, CUSTOMERS
    )
    return changes_df.select(LOADED_AT, "customer_id", ACTION, "superseded_at")


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged customer rows that the star schema load would quarantine, with reasons."""
    return staging.get_quarantined_rows(
        read_table(spark, data_dir, "stg_customers"), CUSTOMERS
    )


def comparison_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per batch, the staged rows of existing products that each rule flags as changed."""
    snapshot = open_tables(spark, data_dir)
    spec = AUDITED_PRODUCTS
    stored_struct = struct(*spec.attribute_names).alias("stored")
    stored_df = snapshot.read("dim_products").select("product_id", stored_struct)

    def is_changed(text_comparison: Compare, price_comparison: Compare) -> Column:
        attributes = [
            replace(
                attribute,
                compare=(
                    text_comparison
                    if attribute.data_type == "string"
                    else price_comparison
                ),
            )
            for attribute in spec.attributes
        ]
        return state(attributes) != state(attributes, "stored")

    change_counts = (
        count_if(is_changed(*rule)).alias(name)
        for name, rule in COMPARISON_RULES.items()
    )
    return (
        snapshot.read("stg_products")
        .join(stored_df, "product_id")
        .groupBy(LOADED_AT)
        .agg(count("*").alias("matched_rows"), *change_counts)
        .unpivot(
            [LOADED_AT, "matched_rows"],
            list(COMPARISON_RULES),
            "rule_name",
            "changed_rows",
        )
        .select(LOADED_AT, "rule_name", "matched_rows", "changed_rows")
    )


def sales_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's arrival lag in days and count the fact table months it affects.

    Percentiles are exact and are computed from row counts per batch and sale date.
    """
    lag, row_count = col("lag"), col("count")
    non_future_count = when(lag >= 0, row_count)
    batch_window = Window.partitionBy(LOADED_AT)

    def lag_percentile(percent: int) -> Column:
        return F.min(when(col("at_most") * 100 >= col("past_rows") * percent, lag))

    return (
        read_table(spark, data_dir, "stg_sales")
        .groupBy(LOADED_AT, "sale_date")
        .count()
        .withColumn("lag", datediff(day_of(LOADED_AT), "sale_date"))
        .withColumn("at_most", F.sum(non_future_count).over(batch_window.orderBy(lag)))
        .withColumn("past_rows", F.sum(non_future_count).over(batch_window))
        .groupBy(LOADED_AT)
        .agg(
            total(row_count).alias("staged_rows"),
            total(when(lag.isNull(), row_count)).alias("undated_rows"),
            total(when(lag < 0, row_count)).alias("future_rows"),
            lag_percentile(50).alias("median_lag"),
            lag_percentile(99).alias("p99_lag"),
            F.max(when(lag >= 0, lag)).alias("max_lag"),
            count_distinct(when(lag >= 0, month_start("sale_date"))).alias(
                "months_touched"
            ),
        )
    )
