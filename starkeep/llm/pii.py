"""Detect and redact PII with weak supervision, using only built-in Spark functions.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
each. Expectation-maximization estimates each labeler's reliability for each pattern, and its
posteriors serve as soft labels for a logistic span classifier. The classifier also uses span shape
features, so it can score spans on which all labelers abstain. Base spans (well-formed email
addresses, IP addresses, card numbers and international phone numbers) are always reported.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from starkeep.llm.expressions import (
    nested_literal,
    document_text,
    let,
    prefix_scan,
    sigmoid,
)
from starkeep.llm.label_model import YES, LabelModel, fit_label_model
from starkeep.llm.pii_finders import DETECTORS, PII_KINDS, PiiDetector

LABELERS = ("regex", "gazetteer", "context")

_PRIOR_RELIABILITIES = (0.9, 0.75, 0.85)
_CONTEXT_CHARACTERS = 32
# Classifier features in addition to the votes: matches on the span and on the preceding text.
_SPAN_FEATURE_PATTERNS = (".{24}", "[ .-]", "[A-Za-z][0-9]")
_CONTEXT_FEATURE_PATTERNS = (r"[:=]\W{0,3}$", r"(?:^|[.?!\n])\s*$")
_NUM_FEATURES = (
    len(LABELERS) + len(_SPAN_FEATURE_PATTERNS) + len(_CONTEXT_FEATURE_PATTERNS) + 1
)
_RIDGE, _NEWTON_STEPS = 0.01, 30


@dataclass(frozen=True, eq=False)
class SpanClassifier:
    """Holds labeler `reliabilities` and a row of feature `weights` for each of `DETECTORS`."""

    reliabilities: tuple[LabelModel, ...]
    weights: np.ndarray
    min_probability: float = 0.6

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a non-null text, as described in `find_personal_data`."""
        weights = nested_literal(self.weights.round(9).tolist(), "array<array<double>>")
        kinds = lit([detector.kind for detector in DETECTORS])

        def score_candidate(candidate: Column) -> Column:
            terms = zip_with(
                candidate["features"], weights[candidate["finder"]], lambda x, w: x * w
            )
            return struct(
                kinds[candidate["finder"]].alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "is_base")),
                sigmoid(aggregate(terms, lit(0.0), lambda acc, x: acc + x)).alias(
                    "probability"
                ),
            )

        def is_accepted(span: Column) -> Column:
            return span["is_base"] | (span["probability"] >= self.min_probability)

        def null_if_redundant(span: Column, prev_end: Column) -> Column:
            return when(span["is_base"] | (span["end"] > prev_end), span)

        accepted = F.filter(
            transform(sort_array(_find_candidate_spans(text)), score_candidate),
            is_accepted,
        )
        return _present(
            let(
                accepted, lambda spans: _map_with_previous_end(spans, null_if_redundant)
            )
        )


def fit_span_classifier(
    docs: DataFrame, min_probability: float = 0.6
) -> SpanClassifier:
    """Fit a span classifier on all candidate spans in `docs`, without ground-truth labels.

    Both the label model and the classifier treat candidates with the same features identically, so
    Spark aggregates them and fewer than 10,000 counts are collected for any corpus. If there are no
    candidates to train on, the classifier reports only base spans.
    """
    candidates_df = docs.select(
        inline_outer(_find_candidate_spans(document_text()))
    ).dropna()
    count_rows = sorted(candidates_df.groupBy("finder", "features").count().collect())
    detector_ids = np.array([row["finder"] for row in count_rows], int)
    features = np.array([row["features"] for row in count_rows], int).reshape(
        -1, _NUM_FEATURES
    )
    counts = np.array([row["count"] for row in count_rows], float)

    initial_model = LabelModel(0.5, _PRIOR_RELIABILITIES, _PRIOR_RELIABILITIES)
    votes = features[:, : len(LABELERS)]
    soft_labels = np.zeros(len(counts))
    reliabilities = []
    for detector_id in range(len(DETECTORS)):
        mask = detector_ids == detector_id
        pattern_counts = Counter()
        for pattern, count in zip(votes[mask].tolist(), counts[mask], strict=True):
            pattern_counts[tuple(pattern)] += count
        reliabilities.append(
            fit_label_model(pattern_counts, initial_model, symmetric=True)
        )
        soft_labels[mask] = reliabilities[-1].posteriors(votes[mask])

    weights = _fit_weights(
        detector_ids, features, soft_labels, counts * votes.any(axis=1)
    )
    return SpanClassifier(tuple(reliabilities), weights, min_probability)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return `doc_id` and PII `spans` for each row of `docs`, including duplicate and null ids.

    A span has a `kind`, a `start` and an exclusive `end` in code points, `is_base` and the
    classifier's `probability`. Spans are sorted by start, longest first. Base spans of different
    kinds may overlap; any other span is dropped if it is contained in another. Null and empty texts
    have no spans, and an empty table produces an empty result. Texts are searched in full and not
    shuffled.
    """
    return docs.select("doc_id", classifier.spans(document_text()).alias("spans"))


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a tag like `[EMAIL]`, keeping all rows and columns.

    Overlapping spans share the first span's tag. Rows without spans, including those with null
    text, are unchanged. In redacted rows, `length_column` is set to the new character count if
    `docs` has that column.
    """

    def redact(text: Column, spans: Column) -> Column:
        # `substring` scans from the start on each call, which is quadratic with many spans.
        def redact_through_last_span(characters: Column) -> Column:
            def render_gap_and_tag(span: Column, prev_end: Column) -> Column:
                def get_char_or_tag(i: Column) -> Column:
                    tag = concat(lit("["), upper(span["kind"]), lit("]"))
                    return when(i < span["start"], characters[i]).otherwise(tag)

                pieces = transform(sequence(prev_end, span["start"]), get_char_or_tag)
                return when(span["start"] >= prev_end, array_join(pieces, ""))

            return array_join(_map_with_previous_end(spans, render_gap_and_tag), "")

        suffix = substr(text, array_max(spans["end"]) + 1)
        return when(
            size(spans) > 0,
            concat(let(split(text, ""), redact_through_last_span), suffix),
        )

    redacted_text = let(
        document_text(),
        lambda text: let(classifier.spans(text), lambda spans: redact(text, spans)),
    )
    row, new_text = col("row"), col("cleaned")
    updated_row = row.withField("text", coalesce(new_text, row["text"]))
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, coalesce(length(new_text), row[length_column])
        )
    staged_df = docs.select(struct("*").alias("row"), redacted_text.alias("cleaned"))
    return staged_df.select(updated_row.alias("row")).select("row.*")


def format_spans_by_kind(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end`, in `PII_KINDS` order and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        entry = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            array_position(lit(list(PII_KINDS)), span["kind"]),
            span["start"],
            entry.alias("entry"),
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")


def _find_candidate_spans(text: Column) -> Column:
    """Return all detectors' candidates as structs that sort by start, longest and base first."""
    prefilters = list(dict.fromkeys(detector.needs for detector in DETECTORS))

    def run_detectors(bound_text: Column, prefilter_hits: Column) -> Column:
        candidates = (
            when(
                prefilter_hits[prefilters.index(detector.needs)],
                _find_detector_spans(bound_text, i, detector),
            )
            for i, detector in enumerate(DETECTORS)
        )
        return flatten(_present(array(*candidates)))

    return let(
        text,
        lambda t: let(
            array(*map(t.rlike, prefilters)), lambda hits: run_detectors(t, hits)
        ),
    )


def _find_detector_spans(
    text: Column, detector_id: int, detector: PiiDetector
) -> Column:
    """Return one detector's candidates, or null. Offsets are derived from match and gap lengths."""

    def build_candidate(match: Column, end: Column, context: Column) -> Column:
        flags = [
            *map(match.rlike, _SPAN_FEATURE_PATTERNS),
            *map(context.rlike, _CONTEXT_FEATURE_PATTERNS),
            lit(True),
        ]
        votes = (
            detector.regex(match),
            detector.gazetteer(match),
            detector.context(context),
        )
        return let(
            array(*votes, *(flag.cast("int") for flag in flags)),
            lambda features: struct(
                (end - length(match)).alias("start"),
                (-end).alias("longer_first"),
                lit(detector_id).alias("finder"),
                end.alias("end"),
                ((features[0] == YES) & detector.is_base).alias("is_base"),
                features.alias("features"),
            ),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate_at(end: Column, i: Column) -> Column:
            context = right(gaps[i], lit(_CONTEXT_CHARACTERS))
            candidate = let(context, lambda ctx: build_candidate(matches[i], end, ctx))
            return when(length(matches[i]) >= detector.min_length, candidate)

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return _present(
            transform(prefix_scan(offset_deltas, operator.add), build_candidate_at)
        )

    def locate_if_matched(matches: Column) -> Column:
        gaps = split(text, detector.pattern)
        return when(size(matches) > 0, let(gaps, lambda g: locate_matches(matches, g)))

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_if_matched)


def _map_with_previous_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func` to each span and the maximum preceding end. Spans must be sorted by start."""
    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: transform(
            spans, lambda span, i: func(span, coalesce(get(max_ends, i - 1), lit(0)))
        ),
    )


def _present(items: Column) -> Column:
    return F.filter(items, lambda x: x.isNotNull())


def _fit_weights(
    detector_ids: np.ndarray,
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit a ridge logistic regression using Newton's method.

    Each detector has its own weights on top of shared vote weights, so a PII kind that is rare or
    absent in the training data is scored by its votes.
    """
    interactions = (
        np.eye(len(DETECTORS))[detector_ids][:, :, None] * features[:, None, :]
    )
    design = np.hstack(
        [
            features[:, : len(LABELERS)],
            interactions.reshape(-1, len(DETECTORS) * _NUM_FEATURES),
        ]
    )
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (counts * (predicted - soft_labels)) + _RIDGE * coefs
        hessian = (design.T * (counts * predicted * (1 - predicted))) @ design
        coefs -= np.linalg.solve(hessian + _RIDGE * np.eye(len(coefs)), gradient)
    weights = coefs[len(LABELERS) :].reshape(len(DETECTORS), _NUM_FEATURES)
    weights[:, : len(LABELERS)] += coefs[: len(LABELERS)]
    return weights
