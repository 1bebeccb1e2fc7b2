"""Weakly supervised quality filtering: rule votes are weighted by accuracies fit on the corpus."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from starkeep.llm.label_model import NO, LabelModel, fit_label_model, vote
from starkeep.llm.signals import MEASURES, compute_text_signals
from starkeep.session import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fitting collects one count per vote pattern to the driver, up to 3**MAX_RULES rows.
MAX_RULES = 12


class Rule(NamedTuple):
    """A labeling function defined by two SQL predicates over `signals.MEASURES` or the raw counts.

    The rule abstains when neither predicate holds.
    """

    name: str
    good: str
    bad: str


RULES = (
    Rule(
        "word_length",
        "word_length BETWEEN 3 AND 10",
        "word_length NOT BETWEEN 2.5 AND 12",
    ),
    Rule("symbols", "symbols_per_word <= 0.05", "symbols_per_word > 0.1"),
    Rule(
        "sentences",
        "stops_per_word BETWEEN 0.02 AND 0.3",
        "stops_per_word NOT BETWEEN 0.005 AND 0.6",
    ),
    Rule(
        "exclamations", "exclamations_per_word <= 0.05", "exclamations_per_word > 0.2"
    ),
    Rule("letters", "letter_share >= 0.88", "letter_share < 0.75"),
    Rule("capitals", "capital_share <= 0.15", "capital_share > 0.4"),
    Rule(
        "letterless_words",
        "letterless_word_share <= 0.1",
        "letterless_word_share > 0.2",
    ),
    Rule(
        "stop_words",
        "stop_word_share >= 0.1",
        "stop_word_share < 0.05 AND n_words >= 30",
    ),
    Rule("repeated_phrases", "repeat_word_share <= 0.25", "repeat_word_share > 0.45"),
    Rule("repeated_lines", "dup_line_share <= 0.2", "dup_line_share > 0.4"),
    Rule("vocabulary", "vocabulary_richness >= 0.8", "vocabulary_richness < 0.7"),
)


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Evaluate every document using rules whose accuracies are learned from `docs` without labels.

    Returns one row per input row, including duplicate and null ids, with the counts from
    `compute_text_signals` and the columns added by `apply_rules`. Null and empty texts fail the
    base checks, and empty input gives an empty result. Each text is read once, in full, and not
    shuffled.
    """
    signals = checkpointed(compute_text_signals(docs))
    return apply_rules(signals, rules, fit_rules(signals, rules), min_probability)


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's accuracy on good and on bad documents from all rows of `signals`."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules, not {len(rules)}")
    pattern_counts = _with_votes(signals, rules).groupBy("votes").count().collect()
    # Each rule targets one kind of defect, so it rarely rejects good text but misses much bad text.
    initial_model = LabelModel(0.8, (0.97,) * len(rules), (0.3,) * len(rules))
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, initial_model
    )


def apply_rules(
    signals: DataFrame,
    rules: Sequence[Rule],
    model: LabelModel,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add a fitted label model's predictions to `signals`.

    - `base_failed`: under `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` in repeated trigrams
    - `kept`: not `base_failed`, and `quality_probability` is at least `min_probability`
    - `quality_probability`: the posterior probability that the document is good
    - `objections`: the names of the rules that voted against the document; it may still be kept
    """
    votes = [col("votes")[i] for i in range(len(rules))]
    failed_rules = (
        when(rule_vote == NO, rule.name)
        for rule_vote, rule in zip(votes, rules, strict=True)
    )
    scored_df = _with_votes(signals, rules).withColumns(
        {
            "base_failed": _fails_base_checks(),
            "quality_probability": model.probability(votes),
        }
    )
    return scored_df.select(
        *signals.columns,
        "base_failed",
        (~col("base_failed") & (col("quality_probability") >= min_probability)).alias(
            "kept"
        ),
        "quality_probability",
        array_compact(array(*failed_rules)).alias("objections"),
    )


def _with_votes(signals: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    features_df = signals.withColumns(
        {name: expr(sql) for name, sql in MEASURES.items()}
    )
    votes = (vote(expr(rule.good), expr(rule.bad)) for rule in rules)
    return features_df.withColumn("votes", array(*votes))


def _fails_base_checks() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
