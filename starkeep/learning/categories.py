"""Naive Bayes text classification implemented with joins and aggregations.

The model is a table of weights per word and label, so neither the vocabulary nor the label set has
to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    struct,
)

from starkeep.operators.relational import broadcast_if_small, lookup_join
from starkeep.session import checkpointed

# A word is used as a feature if P(label | word) exceeds P(label) by this margin for some label.
# Other words, such as common adjectives, would only add noise to the score of every label.
_MIN_INFORMATIVE_EXCESS = 0.1


def predict_labels(
    df: DataFrame, training_df: DataFrame, key_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Add a `prediction` column with the most likely training label given the words in `text_col`.

    A label is a candidate for a row if they share an informative word. Rows with no candidates get
    the most frequent label, or null if `training_df` is empty.
    """
    label_counts_df = checkpointed(training_df.groupBy(label_col).count())
    most_frequent_label = max_by(label_col, struct("count", label_col))
    num_examples, fallback_label = label_counts_df.agg(
        F.sum("count"), most_frequent_label
    ).first()
    priors_df = label_counts_df.select(
        label_col, (col("count") / (num_examples or 1)).alias("prior")
    )

    counts_df = (
        training_df.select(label_col, _explode_words(text_col))
        .groupBy(label_col, "word")
        .count()
    )
    counts_df = checkpointed(lookup_join(counts_df, priors_df, [label_col], "inner"))
    doc_freq_df = counts_df.groupBy("word").agg(F.sum("count").alias("uses"))
    excess_over_prior = col("count") / col("uses") - col("prior")
    informative_df = lookup_join(counts_df, doc_freq_df, ["word"], "inner").where(
        excess_over_prior >= _MIN_INFORMATIVE_EXCESS
    )
    # Log-likelihood ratio, smoothed with the prior, relative to a label never seen with the word.
    log_ratio = _fixed_point_log(1 + col("count") / col("prior"))
    model_df = checkpointed(
        counts_df.join(informative_df, "word", "left_semi").withColumn(
            "gain", log_ratio
        )
    )

    # Repartition by key before exploding the words, so scores are summed within each partition.
    df = df.repartition(key_col)
    top_label_df = (
        lookup_join(
            df.select(key_col, _explode_words(text_col)),
            broadcast_if_small(model_df),
            ["word"],
            "inner",
        )
        .groupBy(key_col, label_col)
        .agg((_fixed_point_log(F.max("prior")) + F.sum("gain")).alias("score"))
        .groupBy(key_col)
        .agg(max_by(label_col, struct("score", label_col)).alias("prediction"))
    )
    predictions_df = df.join(top_label_df, key_col, "left")
    return predictions_df.withColumn(
        "prediction", coalesce("prediction", lit(fallback_label))
    )


def _explode_words(text_col: str) -> Column:
    words = regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def _fixed_point_log(value: Column) -> Column:
    """Return the logarithm in integer millionths, so that sums are order-independent."""
    return floor(log(value) * 1_000_000)
