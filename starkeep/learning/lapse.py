"""Customer churn prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    struct,
    when,
)

from starkeep.learning.logistic import fit_logistic_regression
from starkeep.session import checkpointed


def score_churn(
    purchases_df: DataFrame,
    customer_col: str,
    is_known: Column,
    cutoff_date: date,
    churn_window_days: int,
) -> DataFrame:
    """Score each existing customer's probability of no purchase in the next `churn_window_days`.

    `purchases_df` has one row per purchase, with its `day`. Only customers with a purchase before
    `cutoff_date` are scored. `lapse_score` uses only purchases before the cutoff that were known by
    then (`is_known`), and is 0.5 for customers with none. The model is trained on features as of
    `churn_window_days` earlier, so its labels are fully observed by the cutoff. `prior_sales` and
    `lapsed` are computed from all purchases and are intended for evaluating the scores.
    """
    age_days = datediff(lit(cutoff_date), "day")
    known_age_days = when(is_known & (age_days > 0), age_days)
    customers_df = checkpointed(
        purchases_df.groupBy(customer_col)
        .agg(
            count_if(age_days > 0).alias("prior_sales"),
            (count_if(age_days.between(1 - churn_window_days, 0)) == 0).alias("lapsed"),
            _aggregate_purchase_history(known_age_days, churn_window_days).alias("now"),
            _aggregate_purchase_history(
                known_age_days - churn_window_days, churn_window_days
            ).alias("earlier"),
        )
        .where("prior_sales > 0")
    )
    features = _build_features("earlier", churn_window_days)
    training_df = customers_df.where("earlier.purchases > 0").withColumns(features)
    training_df = training_df.withColumn("fell_silent", col("now.recent") == 0)
    probability = fit_logistic_regression(training_df, list(features), "fell_silent")

    score = when(col("now.purchases") > 0, probability).otherwise(0.5)
    scoring_df = customers_df.withColumns(_build_features("now", churn_window_days))
    return scoring_df.select(
        customer_col, "prior_sales", "lapsed", score.alias("lapse_score")
    )


def _aggregate_purchase_history(age_days: Column, recent_days: int) -> Column:
    """Aggregate purchases with a positive `age_days` into a struct of age and count statistics."""
    past_age_days = when(age_days > 0, age_days)
    return struct(
        F.min(past_age_days).alias("newest"),
        F.max(past_age_days).alias("oldest"),
        count(past_age_days).alias("purchases"),
        count_if(past_age_days <= recent_days).alias("recent"),
    )


def _build_features(history_col: str, recent_days: int) -> dict[str, Column]:
    recency_days, tenure_days, purchase_count, recent_count = (
        col(f"{history_col}.{name}")
        for name in ("newest", "oldest", "purchases", "recent")
    )
    # Smooth the rate with `recent_days`; otherwise a single purchase would imply daily purchases.
    purchase_rate = purchase_count / (tenure_days - recency_days + recent_days)
    return {
        "recency": log1p(recency_days),
        "tenure": log1p(tenure_days),
        "frequency": log1p(purchase_count),
        "recent_frequency": log1p(recent_count),
        "missed_purchases": log1p(purchase_rate * recency_days),
    }
