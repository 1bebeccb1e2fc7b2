"""Reports on the product history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    sequence,
    trunc,
    unix_date,
)

from starkeep.functions.compare import all_not_null, state
from starkeep.functions.dates import month_start
from starkeep.operators.relational import lookup_join, union_all
from starkeep.operators.sequences import Sequences
from starkeep.operators.temporal import VALID_FROM, VALID_UNTIL, build_timeline
from starkeep.plans.inputs import open_tables, read_table
from starkeep.retail import PRODUCT_HISTORY
from starkeep.spec import START_DATE


def price_change_impact(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return each price change with the units sold in the `days` days before and after it.

    The change date counts towards the period after. Sales are pre-aggregated per product and day,
    so overlapping windows do not duplicate fact rows.
    """
    tables = open_tables(spark, data_dir)
    history = tables.read("dim_product_history")
    price_changes = (
        _with_previous_version(history)
        .where(
            col("before").isNotNull() & ~col("price").eqNullSafe(col("before.price"))
        )
        .selectExpr(
            "version_sk",
            "product_id",
            "start_date AS change_date",
            "before.price AS old_price",
            "price AS new_price",
        )
    )
    sales = tables.read("fact_sales").selectExpr(
        "product_id", "sale_date AS day", "quantity"
    )
    start_days = history.selectExpr("product_id", "start_date AS day")
    window = Window.partitionBy("product_id").orderBy(unix_date("day"))
    rolling_units = (
        union_all([sales, start_days])
        .where(all_not_null(["product_id", "day"]))
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("units"))
        .select(
            "product_id",
            col("day").alias("change_date"),
            F.sum("units").over(window.rangeBetween(-days, -1)).alias("units_before"),
            F.sum("units").over(window.rangeBetween(0, days - 1)).alias("units_after"),
        )
    )
    impact = lookup_join(
        price_changes, rolling_units, ["product_id", "change_date"], "inner"
    )
    return impact.fillna(0, ["units_before", "units_after"])


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-weighted list prices per product and quarter, up to the history's last change."""
    history = read_table(spark, data_dir, "dim_product_history")
    max_start_date = history.agg(F.max(START_DATE)).scalar()
    periods = (
        build_timeline(history, PRODUCT_HISTORY, ["price"])
        .withColumn("last_day", least(date_sub(VALID_UNTIL, 1), max_start_date))
        .where(col("price").isNotNull() & (col(VALID_FROM) <= col("last_day")))
    )
    quarters = sequence(
        trunc(VALID_FROM, "quarter"), "last_day", expr("INTERVAL 3 MONTHS")
    )
    first_day = greatest(VALID_FROM, "quarter_start")
    last_day = least("last_day", date_sub(add_months("quarter_start", 3), 1))
    days = datediff(last_day, first_day) + 1
    return (
        periods.withColumn("quarter_start", explode(quarters))
        .groupBy("product_id", "quarter_start")
        .agg(
            F.sum(days).alias("priced_days"),
            (F.sum(col("price") * days).cast("double") / F.sum(days)).alias(
                "avg_price"
            ),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def version_churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new product versions per month, broken down by the attributes they changed, if any."""
    versions = _with_previous_version(
        read_table(spark, data_dir, "dim_product_history")
    )
    current = state(PRODUCT_HISTORY.attributes)
    previous = col("before")
    labels = {
        "product_name": "name",
        "category": "category",
        "brand": "brand",
        "price": "price",
    }
    change_counts = (
        count_if(
            previous.isNotNull() & ~current[name].eqNullSafe(previous[name])
        ).alias(f"{label}_changes")
        for name, label in labels.items()
    )
    return versions.groupBy(month_start(START_DATE).alias("start_month")).agg(
        count("*").alias("versions"),
        count_if(previous.isNull()).alias("first_versions"),
        *change_counts,
        count_if(current == previous).alias("needless_versions"),
    )


def _with_previous_version(history: DataFrame) -> DataFrame:
    """Add the previous version's comparable attributes as `before`, dropping undated versions."""
    spec = PRODUCT_HISTORY
    ordered = Sequences.of(
        history.where(all_not_null([START_DATE])), spec.keys, spec.version_order
    )
    return ordered.with_previous("before", state(spec.attributes)).rows
