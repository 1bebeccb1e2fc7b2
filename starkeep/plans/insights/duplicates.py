"""Entity resolution for customers stored under more than one customer ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from starkeep.functions.text import normalize_for_matching
from starkeep.jobs.dimensions import merge_into_dimension
from starkeep.learning.matching import match_new_records
from starkeep.operators.identity import resolve_identities, find_near_duplicates
from starkeep.operators.relational import lookup_join
from starkeep.operators.staging import (
    filter_by_load_times,
    get_latest_members,
    get_load_times,
)
from starkeep.operators.views import get_current_members
from starkeep.plans.inputs import open_tables, read_table, open_working_warehouse
from starkeep.retail import CUSTOMERS
from starkeep.session import checkpointed


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are transitively linked by current or past email addresses."""
    versions = read_table(spark, data_dir, "dim_customers").withColumn(
        "email", normalize_for_matching("email")
    )
    return resolve_identities(versions, "customer_id", "email")


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of current customers in the same city whose names are within edit distance 1."""
    text_columns = ("full_name", "city")
    customers = get_current_members(
        read_table(spark, data_dir, "dim_customers"), CUSTOMERS, *text_columns
    )
    customers = customers.withColumns(
        {name: normalize_for_matching(name) for name in text_columns}
    )
    pairs = find_near_duplicates(customers, "customer_id", "full_name", ["city"])
    return pairs.withColumnRenamed("distance", "name_distance")


def learned_customer_matching(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return the best-matching existing customer for each newly staged ID, with match evidence.

    `is_match` is true where the match score is at least `threshold`.
    """
    tables = open_tables(spark, data_dir)
    staged = get_latest_members(tables.read("stg_customers"), CUSTOMERS.keys)
    candidates = match_new_records(staged, tables.read("dim_customers"), "customer_id")
    return candidates.withColumn("is_match", col("match_score") >= threshold)


def customer_form_resolution(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Load manually entered forms, deduplicating them against existing customers.

    A form with a new ID takes the ID of its match if the score is at least `threshold`, both name
    and email agree, and no other form maps to that customer. This avoids merging relatives or
    different people with the same name.
    Returns the stored cross-reference table: each new ID, its candidate match, and the
    `resolved_customer_id` under which its forms were merged.
    """
    key = "customer_id"
    resolved_key = "resolved_customer_id"
    xref_table = "customer_form_matches"
    forms = read_table(spark, data_dir, "customer_forms")
    warehouse = open_working_warehouse(spark, data_dir, CUSTOMERS.table, at=location)
    with warehouse.begin() as load:
        pending_batches = load.new_batches(CUSTOMERS.table, get_load_times(forms))
        forms = filter_by_load_times(forms, *pending_batches)
        latest_forms = get_latest_members(forms, [key])
        candidates = checkpointed(
            match_new_records(latest_forms, load.read(CUSTOMERS.table), key)
        )

        fields_agree = expr("'different' NOT IN (name_agreement, email_agreement)")
        target_id = when(
            fields_agree & (col("match_score") >= threshold), col(f"matched_{key}")
        )
        with_target = candidates.withColumn("_claim", target_id)
        target_counts = (
            with_target.select("_claim")
            .union(latest_forms.select(key))
            .groupBy("_claim")
            .count()
        )
        xref = lookup_join(with_target, target_counts, ["_claim"]).select(
            *candidates.columns,
            when(col("count") == 1, col("_claim"))
            .otherwise(col(key))
            .alias(resolved_key),
        )
        resolved_forms = lookup_join(
            forms, load.append(xref_table, xref).select(key, resolved_key), [key]
        )
        merge_into_dimension(
            load,
            resolved_forms.withColumn(key, coalesce(resolved_key, key)),
            CUSTOMERS,
            pending_batches,
        )
    return warehouse.read(xref_table)
