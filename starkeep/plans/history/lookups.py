"""Point-in-time and historical queries on SCD Type 2 dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, when

from starkeep.functions.compare import state
from starkeep.functions.text import normalize_text
from starkeep.operators.relational import lookup_join
from starkeep.operators.sequences import Sequences
from starkeep.operators.temporal import get_versions_as_of
from starkeep.plans.inputs import read_table
from starkeep.retail import CUSTOMERS, PRODUCT_HISTORY
from starkeep.spec import END_DATE, START_DATE


def customers_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 12, 31)
) -> DataFrame:
    """Return the customer dimension as of `day`, with at most one version per customer."""
    versions = get_versions_as_of(
        read_table(spark, data_dir, "dim_customers"), CUSTOMERS, day
    )
    attribute_names = CUSTOMERS.attribute_names
    return versions.select(
        "customer_id", "customer_sk", *attribute_names, START_DATE, END_DATE
    )


def product_diff_between_dates(
    spark: SparkSession,
    data_dir: str,
    old_day: date = date(2024, 6, 30),
    new_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Return products added, removed or changed between two dates, ignoring reverted changes."""
    history = read_table(spark, data_dir, "dim_product_history")
    spec = PRODUCT_HISTORY
    version = struct("version_sk", *spec.attribute_names)
    old = get_versions_as_of(history, spec, old_day).select(
        "product_id", version.alias("old")
    )
    new = get_versions_as_of(history, spec, new_day).select(
        "product_id", version.alias("new")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(state(spec.attributes, "old") != state(spec.attributes, "new"), "changed")
    )
    value_columns = (
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("version_sk", "category", "price")
        for side in ("old", "new")
    )
    return (
        old.join(new, "product_id", "full")
        .select("product_id", change_type.alias("change_type"), *value_columns)
        .where(col("change_type").isNotNull())
    )


def customer_previous_and_latest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer version with the city before its last move and the latest city."""
    order_by = CUSTOMERS.version_order
    versions = read_table(spark, data_dir, "dim_customers").select(
        "customer_id", *order_by, "city"
    )
    city_changed = normalize_text("city") != normalize_text("before.city")
    with_previous_city = (
        Sequences.of(versions, ["customer_id"], order_by)
        .with_previous("before", struct("customer_sk", "city"))
        .with_carried("origin", when(city_changed, col("before")))
        .rows
    )
    latest_city = max_by("city", struct(*order_by)).alias("latest_city")
    latest_cities = versions.groupBy("customer_id").agg(latest_city)
    return lookup_join(with_previous_city, latest_cities, ["customer_id"]).select(
        "customer_sk",
        "customer_id",
        "city",
        col("origin.customer_sk").alias("previous_sk"),
        col("origin.city").alias("previous_city"),
        "latest_city",
    )
