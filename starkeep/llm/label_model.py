"""Estimate the accuracy of labelers that vote or abstain, using only their agreement.

This is the latent class model of Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm" (1979). The model treats items with the same votes identically,
so Spark counts the vote patterns across the whole input and the fit needs only these counts.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from starkeep.llm.expressions import sigmoid

YES, NO, ABSTAIN = 1, -1, 0

# Real labelers are not independent. Capping accuracy stops any one from overriding all the others.
_MAX_ACCURACY = 0.98
# Pseudo-count given to the initial model, which stabilizes the fit on small inputs.
_PRIOR_WEIGHT = 10.0
_MOST_STEPS, _TOLERANCE = 1000, 1e-9


def vote(yes: Column | None = None, no: Column | None = None) -> Column:
    """Return NO if `no` is true, else YES if `yes` is true, else ABSTAIN. Null counts as false."""
    yes, no = (
        lit(False) if condition is None else condition for condition in (yes, no)
    )
    return when(no, NO).when(yes, YES).otherwise(ABSTAIN)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeler's per-class accuracy when it does not abstain."""

    prior: float
    accuracy_on_positives: tuple[float, ...]
    accuracy_on_negatives: tuple[float, ...]

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that an item with these votes is positive."""
        log_odds = lit(_logit(self.prior))
        for label, (yes_llr, no_llr) in zip(
            votes, self._evidence().T.tolist(), strict=True
        ):
            log_odds += (
                when(label == YES, yes_llr).when(label == NO, no_llr).otherwise(0.0)
            )
        return sigmoid(log_odds)

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Compute `probability` for each row of a vote matrix."""
        yes_llr, no_llr = self._evidence()
        log_odds = (
            _logit(self.prior) + (patterns == YES) @ yes_llr + (patterns == NO) @ no_llr
        )
        return 1 / (1 + np.exp(-log_odds))

    def _evidence(self) -> np.ndarray:
        """Return each labeler's log-likelihood ratio (LLR) for YES (row 0) and NO (row 1)."""
        tpr, tnr = np.array([self.accuracy_on_positives, self.accuracy_on_negatives])
        return np.log([tpr / (1 - tnr), (1 - tpr) / tnr])


def fit_label_model(
    counts: Mapping[tuple[int, ...], int],
    initial_model: LabelModel,
    *,
    symmetric: bool = False,
) -> LabelModel:
    """Refine `initial_model` by expectation-maximization on the item count of each vote pattern.

    With `symmetric`, each labeler has one accuracy for both classes and the prior stays fixed,
    which suits labelers that rarely vote on the same item. Returns `initial_model` if `counts` is
    empty.
    """
    if not counts:
        return initial_model
    patterns = np.array(sorted(counts))
    item_counts = np.array([counts[pattern] for pattern in sorted(counts)], dtype=float)
    initial_accuracy = np.array(
        [initial_model.accuracy_on_positives, initial_model.accuracy_on_negatives]
    )

    model = initial_model
    posteriors = initial_model.posteriors(patterns)
    for _ in range(_MOST_STEPS):
        positives = item_counts * posteriors
        negatives = item_counts * (1 - posteriors)
        num_correct = np.array(
            [positives @ (patterns == YES), negatives @ (patterns == NO)]
        )
        num_votes = np.array([positives, negatives]) @ (patterns != ABSTAIN)
        prior = (positives.sum() + _PRIOR_WEIGHT * initial_model.prior) / (
            item_counts.sum() + _PRIOR_WEIGHT
        )
        if symmetric:
            num_correct = num_correct.sum(axis=0)
            num_votes = num_votes.sum(axis=0)
            prior = initial_model.prior
        accuracy = (num_correct + _PRIOR_WEIGHT * initial_accuracy) / (
            num_votes + _PRIOR_WEIGHT
        )
        accuracy = accuracy.clip(1 - _MAX_ACCURACY, _MAX_ACCURACY)
        # Ignore a worse-than-chance labeler instead of inverting it, to prevent label switching.
        accuracy /= np.minimum(accuracy.sum(axis=0), 1)

        model = LabelModel(float(prior), *map(tuple, accuracy.tolist()))
        prev_posteriors = posteriors
        posteriors = model.posteriors(patterns)
        if np.abs(posteriors - prev_posteriors).max() < _TOLERANCE:
            break
    return model


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
