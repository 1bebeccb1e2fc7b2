"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from starkeep.session import checkpointed

# Round coefficients, since task completion order perturbs the last digits of a distributed fit.
_ROUNDING_DIGITS = 4


def fit_logistic_regression(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit on numeric `feature_cols` and return the probability that boolean `label_col` is true.

    Falls back to the Laplace-smoothed base rate unless the training data contains both classes.
    """
    numeric_cols = (col(name).cast("double") for name in (*feature_cols, label_col))
    training_df = checkpointed(training_df.select(*numeric_cols))
    class_counts = dict(training_df.groupBy(label_col).count().collect())
    if len(class_counts) < 2:
        return lit((class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2))

    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(labelCol=label_col, regParam=1e-3).fit(assembled_df)
    log_odds = lit(round(model.intercept, _ROUNDING_DIGITS))
    for name, coefficient in zip(
        feature_cols, model.coefficients.toArray(), strict=True
    ):
        log_odds += col(name).cast("double") * round(
            float(coefficient), _ROUNDING_DIGITS
        )
    return 1 / (1 + exp(-log_odds))
