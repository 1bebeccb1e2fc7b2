"""Reports on the customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lag,
    least,
    sequence,
)

from starkeep.functions.dates import month_end, month_index
from starkeep.functions.money import total
from starkeep.functions.text import normalize_text
from starkeep.operators.sequences import Sequences
from starkeep.operators.temporal import VALID_FROM, VALID_UNTIL, build_timeline
from starkeep.plans.inputs import read_table
from starkeep.retail import CUSTOMERS
from starkeep.spec import START_DATE


def customer_city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer moves per city pair, with first and last move dates, skipping blank cities."""
    versions = (
        read_table(spark, data_dir, "dim_customers")
        .select(
            "customer_id",
            *CUSTOMERS.version_order,
            normalize_text("city").alias("to_city"),
        )
        .where(col(START_DATE).isNotNull() & (col("to_city") != ""))
    )
    return (
        Sequences.of(versions, CUSTOMERS.keys, CUSTOMERS.version_order)
        .with_previous("from_city", col("to_city"))
        .rows.where(col("from_city") != col("to_city"))
        .groupBy("from_city", "to_city")
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            F.min(START_DATE).alias("first_move"),
            F.max(START_DATE).alias("last_move"),
        )
    )


def month_end_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city at each month end, and how many are new to the city that month.

    Customers are pre-aggregated by city and month range, and only these counts are exploded into
    months, so the cost does not scale with customers times months.
    """
    customers = read_table(spark, data_dir, "dim_customers")
    max_month = customers.agg(month_index(F.max(START_DATE))).scalar()
    first_month = col("first_month")
    last_month = col("last_month")
    month_ranges = build_timeline(customers, CUSTOMERS, ["city"]).select(
        "customer_id",
        normalize_text("city").alias("city"),
        month_index(VALID_FROM).alias("first_month"),
        least(month_index(VALID_UNTIL) - 1, max_month).alias("last_month"),
    )
    window = Window.partitionBy("customer_id").orderBy(first_month)
    same_city = lag("city").over(window) == col("city")
    stayed = (same_city & (lag(last_month).over(window) == first_month - 1)).eqNullSafe(
        True
    )
    return (
        month_ranges.where(first_month <= last_month)
        .withColumn("stayed", stayed)
        .groupBy("city", first_month, last_month, "stayed")
        .count()
        .withColumn("month", explode(sequence(first_month, last_month)))
        .groupBy(month_end(col("month")).alias("month_end"), "city")
        .agg(
            total("count").alias("customers"),
            total(expr("IF(month = first_month AND NOT stayed, count, 0)")).alias(
                "joined"
            ),
        )
    )
