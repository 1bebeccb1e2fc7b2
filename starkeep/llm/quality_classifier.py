"""Interpretable quality classifier: a sparse ensemble of weighted rules over text statistics.

Based on RuleFit; see Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, pmod, xxhash64

from starkeep.llm.expressions import sigmoid
from starkeep.llm.signals import MEASURES, compute_text_signals
from starkeep.operators.relational import lookup_join
from starkeep.session import checkpointed

_SAMPLE_HASH_RANGE = 2**53


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a rule ensemble.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their id.
    Candidate rules are the decision paths of `trees` trees with maximum depth `depth`. `lasso` is
    the L1 regularization strength; larger values keep fewer rules.
    """

    max_examples: int = 50_000
    trees: int = 20
    depth: int = 3
    lasso: float = 0.002
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as `intercept` plus the weights of matching SQL rules."""

    intercept: float
    weights: dict[str, float]

    def score(self, signals: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score` >= 0.5) for each row."""
        terms = (
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        )
        log_odds = expr(" + ".join([f"{self.intercept!r}D", *terms]))
        scored_df = _build_features(signals).select(
            "doc_id", sigmoid(log_odds).alias("score")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and score the text of every row in `docs`.

    Returns `doc_id`, `score` and `predicted`, including for duplicate and null ids. Null and empty
    texts are scored with all features set to 0. Each text is read once, in full, and not shuffled.
    """
    signals = checkpointed(compute_text_signals(docs))
    return fit_rule_ensemble(signals, labels, config).score(signals)


def fit_rule_ensemble(
    signals: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> RuleEnsemble:
    """Extract rules from a small random forest, then select and weight them with the lasso.

    Null labels and ids are ignored. Multiple labels for an id are resolved by majority vote, with
    ties going to 1. If nothing separates the classes, the ensemble has no rules and predicts the
    smoothed base rate.
    """
    train_df = _sample_training_examples(signals, labels, config)
    n_positive, n_total = train_df.agg(count_if(col("label") == 1), count("*")).first()
    rules = (
        _extract_candidate_rules(train_df, config) if 0 < n_positive < n_total else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_total - n_positive + 1)), {})

    lasso = LogisticRegression(
        regParam=config.lasso,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = lasso.fit(_assemble_vectors(train_df, rules))
    weights = zip(rules, model.coefficients.toArray().round(6).tolist(), strict=True)
    return RuleEnsemble(
        round(model.intercept, 6), {rule: weight for rule, weight in weights if weight}
    )


def _build_features(signals: DataFrame) -> DataFrame:
    feature_exprs = (f"coalesce({sql}, 0D) AS {name}" for name, sql in MEASURES.items())
    return signals.selectExpr("doc_id", *feature_exprs)


def _sample_training_examples(
    signals: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample the labelled rows with the lowest id hashes, ordered independently of partitioning."""
    majority_labels = (
        labels.where(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((avg("quality") >= 0.5).cast("double").alias("label"))
    )
    sample_hash = pmod(xxhash64(lit(config.seed), "doc_id"), lit(_SAMPLE_HASH_RANGE))
    labelled_df = lookup_join(
        _build_features(signals), majority_labels, ["doc_id"], "inner"
    ).withColumn("draw", sample_hash)
    # Downsample first to bound the rows reaching the global limit, regardless of the task count.
    fraction = (2 * config.max_examples + 100) / max(labelled_df.count(), 1)
    sampled_df = labelled_df.where(col("draw") < fraction * _SAMPLE_HASH_RANGE)
    return checkpointed(
        sampled_df.orderBy("draw", *MEASURES).limit(config.max_examples)
    )


def _assemble_vectors(train_df: DataFrame, expressions: list[str]) -> DataFrame:
    values = expr(f"array({', '.join(expressions)})").cast("array<double>")
    return train_df.select(array_to_vector(values).alias("features"), "label")


def _extract_candidate_rules(train_df: DataFrame, config: TrainingConfig) -> list[str]:
    forest = RandomForestClassifier(
        numTrees=config.trees, maxDepth=config.depth, maxBins=128, seed=config.seed
    ).fit(_assemble_vectors(train_df, list(MEASURES)))
    paths = (
        path
        for tree in forest.trees
        for path in _iter_decision_paths(tree._call_java("rootNode"))
    )
    return sorted({" AND ".join(sorted(path)) for path in paths})


def _iter_decision_paths(
    node: JavaObject, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield the split conditions leading to each descendant of `node`.

    MLlib only exposes tree nodes in the JVM, so `node` is a Py4J object.
    """
    if node.numDescendants() == 0:
        return
    feature = list(MEASURES)[node.split().featureIndex()]
    threshold = node.split().threshold()
    for child, comparison in ((node.leftChild(), "<="), (node.rightChild(), ">")):
        path = (*prefix, f"{feature} {comparison} {threshold!r}D")
        yield path
        yield from _iter_decision_paths(child, path)
