"""Daily demand forecasting and price elasticity estimation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    datediff,
    explode,
    get,
    lit,
    log,
    sequence,
    try_divide,
    var_pop,
)

# Exponential smoothing half-life: sales this many days old get half the weight in the level.
HALF_LIFE_DAYS = 28


def forecast_daily(
    daily_sales_df: DataFrame,
    series_col: str,
    first_day: date,
    last_day: date,
    horizon: int,
) -> DataFrame:
    """Forecast `sales` per `series_col` and `day` for the `horizon` days after `last_day`.

    Trains on rows from `first_day` to `last_day`, treating missing days as zero sales. Each
    forecast is the series' exponentially smoothed level times a weekday factor. The factors are
    pooled across all series, because a sparse series is too noisy to estimate its own.
    """
    training_df = daily_sales_df.where(
        col("day").between(lit(first_day), lit(last_day))
    )
    training_days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    sales_by_weekday = dict(
        training_df.groupBy(F.weekday("day")).sum("sales").collect()
    )
    mean_daily_sales = sum(sales_by_weekday.values()) / max(len(training_days), 1)
    # Smooth each weekday with one day of average sales, so that no factor is zero or undefined.
    weekday_factors = [
        (sales_by_weekday.get(weekday, 0) + mean_daily_sales)
        / (sum(day.weekday() == weekday for day in training_days) + 1)
        for weekday in range(7)
    ]
    exposure = sum(
        weekday_factors[day.weekday()] * 0.5 ** ((last_day - day).days / HALF_LIFE_DAYS)
        for day in training_days
    )

    # Decimal weights make the sum exact and therefore deterministic.
    age_days = datediff(lit(last_day), "day")
    weight = F.pow(lit(0.5), age_days / HALF_LIFE_DAYS).cast("decimal(13,12)")
    weighted_sales = F.sum(col("sales") * weight).cast("double")
    levels_df = training_df.groupBy(series_col).agg(
        try_divide(weighted_sales, lit(exposure)).alias("level")
    )
    forecast_days = sequence(
        lit(last_day + timedelta(1)), lit(last_day + timedelta(horizon))
    )
    forecast = col("level") * get(lit(weekday_factors), F.weekday("day"))
    return levels_df.withColumn("day", explode(forecast_days)).select(
        series_col, "day", forecast.alias("forecast")
    )


def compute_price_elasticity_stats(sales_df: DataFrame, product_col: str) -> DataFrame:
    """Compute the sums for regressing log quantity on log price, per product with multiple prices.

    `unit_price` and `quantity` must be positive. Both logarithms are centred on each product's
    means, so `sum(xy) / sum(xx)` gives the elasticity for any group of products, controlling for
    product fixed effects.
    """
    log_price = log("unit_price")
    log_quantity = log("quantity")
    row_count = count("*")
    return (
        sales_df.groupBy(product_col)
        .agg(
            row_count.alias("sale_count"),
            (covar_pop(log_price, log_quantity) * row_count).alias("xy"),
            (var_pop(log_price) * row_count).alias("xx"),
            (F.min("unit_price") < F.max("unit_price")).alias("repriced"),
        )
        .where("repriced")
        .drop("repriced")
    )
