from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from starkeep.llm.label_model import LabelModel, fit_label_model
from starkeep.llm.quality_classifier import (
    TrainingConfig,
    classify_quality,
    fit_rule_ensemble,
)
from starkeep.llm.quality_rules import RULES, fit_rules, evaluate_quality
from starkeep.llm.signals import compute_text_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    junk,
    make_documents_from_texts,
    get_executed_plan,
    prose,
    split_words,
)
from tests.support import table, collect_tuples

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}
BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_on_edge_case_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a b a b",
        "ab c d a bc d",
        *map(junk, range(4)),
    ]
    texts += [prose(1, 100_000), "spam " * 100_000, "x" * 500_000]
    results = collect_sorted_by_id(
        compute_text_signals(
            add_conflicting_columns(make_documents_from_texts(spark, texts))
        )
    )
    assert [tuple(row[name] for name in BASE_FEATURES) for row in results] == list(
        map(base_counts, texts)
    )


def test_signals_are_computed_without_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        compute_text_signals(
            spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


@pytest.mark.parametrize("symmetric", [False, True])
def test_label_model_recovers_accuracies_without_ground_truth(symmetric):
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    initial_model = LabelModel(0.7 if symmetric else 0.5, (0.7,) * 5, (0.7,) * 5)
    model = fit_label_model(
        Counter(map(tuple, votes.tolist())), initial_model, symmetric=symmetric
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_positives == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_negatives == pytest.approx(accuracies, abs=0.02)


def test_rules_drop_junk_and_tolerate_single_failed_rule(spark):
    unsupported_language_text = prose(1, lang="ru")
    texts = [*map(prose, range(200)), *map(junk, range(40)), unsupported_language_text]
    results = collect_sorted_by_id(
        evaluate_quality(make_documents_from_texts(spark, texts))
    )
    assert [row["kept"] for row in results] == [True] * 200 + [False] * 40 + [True]
    assert results[-1]["objections"] == ["stop_words"]
    assert sum(not row["base_failed"] for row in results[200:240]) == 30


def test_rules_keep_every_document_in_clean_corpus(spark):
    assert all(
        row["kept"]
        for row in evaluate_quality(
            make_documents_from_texts(spark, map(prose, range(60)))
        ).collect()
    )


def test_baseline_filter_handles_boundary_values_and_edge_case_rows(spark):
    distinct_words = [f"w{i}" for i in range(75)]
    half_repeated = " ".join(distinct_words + distinct_words[:25])
    rows = [
        (1, prose(1, 49)),
        (2, prose(1, 50)),
        (3, half_repeated),
        (4, f"{half_repeated} w25"),
    ]
    rows += [(5, None), (5, None), (None, "")]
    results = collect_sorted_by_id(
        evaluate_quality(add_conflicting_columns(documents(spark, rows)))
    )
    assert [row["base_failed"] for row in results] == [
        True,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert not any(row["kept"] for row in results if row["base_failed"])
    assert evaluate_quality(make_documents_from_texts(spark, [])).collect() == []


def test_fit_rules_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        fit_rules(compute_text_signals(make_documents_from_texts(spark, [])), RULES * 2)


def test_rule_ensemble_trained_on_bounded_sample_generalizes_to_unseen_documents(spark):
    texts = [junk(i // 3) if i % 3 == 0 else prose(i) for i in range(420)]
    signals_df = compute_text_signals(make_documents_from_texts(spark, texts)).cache()
    labels_df = table(spark, LABEL_COLUMNS, [(i, int(i % 3 > 0)) for i in range(300)])
    config = TrainingConfig(max_examples=200, trees=8)
    ensemble = fit_rule_ensemble(signals_df, labels_df, config)

    held_out_rows = collect_sorted_by_id(ensemble.score(signals_df))[300:]
    assert [row["predicted"] for row in held_out_rows] == [
        int(i % 3 > 0) for i in range(300, 420)
    ]
    assert any(" AND " in rule for rule in ensemble.weights)
    assert not re.search(
        "Python|UDF|Exchange", get_executed_plan(ensemble.score(signals_df))
    )
    assert fit_rule_ensemble(signals_df.repartition(5), labels_df, config) == ensemble
    signals_df.unpersist()


def test_single_class_training_data_scores_edge_case_rows_at_base_rate(spark):
    docs = add_conflicting_columns(
        documents(spark, [(1, None), (1, None), (2, ""), (None, prose(1, 20_000))])
    )
    labels_df = table(
        spark, LABEL_COLUMNS, [(2, 1), (2, 0), (1, None), (None, 0), (9, 0)]
    )
    results = collect_tuples(classify_quality(docs, add_conflicting_columns(labels_df)))
    assert results == [(doc_id, pytest.approx(2 / 3), 1) for doc_id in (None, 1, 1, 2)]
    assert (
        classify_quality(make_documents_from_texts(spark, []), labels_df).collect()
        == []
    )


def test_identical_texts_with_conflicting_labels_produce_no_rules(spark):
    labels_df = table(spark, LABEL_COLUMNS, [(0, 0), (1, 1)])
    result_df = classify_quality(
        make_documents_from_texts(spark, ["a", "a"]), labels_df
    )
    assert collect_tuples(result_df) == [(0, 0.5, 1), (1, 0.5, 1)]
