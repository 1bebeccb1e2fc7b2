"""Predicted attributes and forecasts from models trained on warehouse data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    try_divide,
    when,
)

from starkeep.functions.dates import day_of
from starkeep.functions.money import MONEY_SUM_TYPE
from starkeep.functions.text import normalize_text, normalize_for_matching
from starkeep.learning.categories import predict_labels
from starkeep.learning.demand import forecast_daily, compute_price_elasticity_stats
from starkeep.learning.lapse import score_churn
from starkeep.learning.segments import assign_segments
from starkeep.plans.inputs import open_tables, read_table
from starkeep.plans.reports.sales import (
    get_sales_with_category,
    join_sales_to_dimensions,
)
from starkeep.session import checkpointed
from starkeep.spec import CREATED_AT, START_DATE

MIN_SALES_FOR_ELASTICITY = 30


def learned_category_fill(
    spark: SparkSession, data_dir: str, trained_before: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict every product's category from its name.

    Labelled products created before `trained_before` form the 'train' split, and the rest form the
    'test' split used to evaluate the model. Products without a category form the 'fill' split,
    whose categories the model is meant to impute.
    """
    label = normalize_for_matching("category")
    split = (
        when(label.isNull(), "fill")
        .when(day_of(CREATED_AT) < lit(trained_before), "train")
        .otherwise("test")
    )
    products = read_table(spark, data_dir, "dim_products").select(
        "product_id", "product_name", split.alias("data_split"), label.alias("label")
    )
    train_df = products.where(col("data_split") == "train")
    predictions = predict_labels(
        products, train_df, "product_id", "product_name", "label"
    )
    return predictions.drop("product_name").withColumnRenamed(
        "prediction", "predicted_category"
    )


def learned_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the % change in quantity per 1% change in price."""
    tables = open_tables(spark, data_dir)
    sales = (
        tables.read("fact_sales")
        .withColumn("unit_price", F.round(try_divide("total_amount", "quantity"), 2))
        .where((col("quantity") > 0) & (col("unit_price") > 0))
    )
    categories = tables.read("dim_products").withColumn(
        "category", normalize_text("category")
    )
    # Round off floating-point noise, which depends on the order in which tasks finish.
    slope = F.round(try_divide(F.sum("xy"), F.sum("xx")), 12)
    has_enough_sales = F.sum("sale_count") >= MIN_SALES_FOR_ELASTICITY
    return (
        compute_price_elasticity_stats(sales, "product_id")
        .join(categories, "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("products"),
            F.sum("sale_count").alias("sale_count"),
            when(has_enough_sales, slope).alias("elasticity"),
        )
    )


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Forecast daily sales per category for the last `days` days, training on the earlier data."""
    daily_sales = checkpointed(
        get_sales_with_category(open_tables(spark, data_dir))
        .where(col("sale_date").isNotNull())
        .groupBy("category", col("sale_date").alias("day"))
        .agg(count("*").alias("sales"))
    )
    # With no sales there is no series to forecast, so the fallback date is arbitrary.
    first_day, last_day = (
        day or date(2000, 1, 1)
        for day in daily_sales.agg(F.min("day"), F.max("day")).first()
    )
    forecast = forecast_daily(
        daily_sales, "category", first_day, last_day - timedelta(days), days
    )
    return forecast.join(daily_sales, ["category", "day"], "left").select(
        "category",
        col("day").alias("sale_date"),
        coalesce("sales", lit(0)).alias("actual_sales"),
        col("forecast").alias("forecast_sales"),
    )


def learned_customer_lapse(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = date(2025, 4, 1),
    quiet_days: int = 91,
) -> DataFrame:
    """Score churn risk from the data available at `cut_off`; `lapsed` is the actual outcome.

    A customer whose earlier sales all reference later dimension versions was not a known buyer at
    the cutoff and scores 0.5.
    """
    sales = join_sales_to_dimensions(
        open_tables(spark, data_dir), customer=["customer_id", START_DATE]
    )
    purchases = sales.withColumnRenamed("sale_date", "day")
    known_at_cutoff = col(START_DATE) < lit(cut_off)
    return score_churn(purchases, "customer_id", known_at_cutoff, cut_off, quiet_days)


def learned_customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and spend (RFM); segment 1 has the lowest spend."""
    sales = join_sales_to_dimensions(
        open_tables(spark, data_dir), customer=["customer_id"]
    )
    customers = checkpointed(
        sales.where(col("sale_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_sale"),
            count("*").alias("sale_count"),
            greatest(F.sum("total_amount"), lit(0)).cast(MONEY_SUM_TYPE).alias("spend"),
        )
    )
    (latest_sale_date,) = customers.agg(F.max("last_sale")).first()
    recency = datediff(lit(latest_sale_date), "last_sale").alias("recency_days")
    features = customers.select("customer_id", recency, "sale_count", "spend")
    return assign_segments(features, ["recency_days", "sale_count", "spend"], segments)
