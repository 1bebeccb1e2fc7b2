from __future__ import annotations

import numpy as np
import pytest

from starkeep.llm.language import (
    HypervectorSpace,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    make_documents_from_texts,
    get_executed_plan,
    prose,
)

LANGUAGES = ("de", "en", "ru")


@pytest.fixture(scope="module")
def training(spark):
    rows = [(i, prose(i, 100, LANGUAGES[i % 3]), LANGUAGES[i % 3]) for i in range(45)]
    return add_conflicting_columns(
        documents(
            spark, [*rows, (50, prose(1), None), (51, None, "fr"), (52, "12", "xx")]
        )
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    space = HypervectorSpace(dimensions=128, seed=3)

    def rotate_letter_vector(letter: str, shift_bytes: int) -> np.ndarray:
        return np.roll(
            1 - 2 * np.unpackbits(space.letter_bits(letter)).astype(int),
            8 * shift_bytes,
        )

    trigrams = [" ab", "abc", "bc ", " é ", " ab", "ab "]
    expected = sum(
        rotate_letter_vector(a, 2)
        * rotate_letter_vector(b, 1)
        * rotate_letter_vector(c, 0)
        for a, b, c in trigrams
    )
    profiles = space.profiles([(0, "ABc, 12 É\nab"), (1, "")], 2)
    assert profiles.tolist() == [expected.tolist(), [0] * 128]


def test_profile_does_not_truncate_very_long_text():
    text = f"{prose(1, 1000, 'de')} "
    short_profile, long_profile = HypervectorSpace().profiles(
        [(0, text), (1, text * 300)], 2
    )
    assert np.array_equal(300 * short_profile, long_profile)


def test_identifies_language_of_unseen_documents(spark, model):
    assert model.languages == LANGUAGES
    texts = [prose(100 + i, 12, LANGUAGES[i % 3]) for i in range(300)]
    predictions_df = identify_languages(
        make_documents_from_texts(spark, texts).coalesce(1), model
    )
    assert [row["lang_pred"] for row in collect_sorted_by_id(predictions_df)] == list(
        LANGUAGES
    ) * 100
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        fit_language_model(training.repartition(5)).prototypes, model.prototypes
    )


def test_edge_case_rows_are_undetermined_or_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀 ́"),
        (4, "ελληνικά γράμματα μόνο"),
        (5, prose(70)),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, rows[-1], (None, prose(71, lang="de"))])
    )
    predictions = collect_sorted_by_id(identify_languages(docs, model))
    assert [tuple(row)[1:] for row in predictions[:3]] == [("und", 0)] * 3
    assert (
        predictions[3]["lang_pred"] in LANGUAGES and 0 <= predictions[3]["score"] < 0.1
    )

    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [5, 5, None]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_by_language(docs, model, ["de"]))
    ] == [None]


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    same_text_docs = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    predictions = identify_languages(
        same_text_docs, fit_language_model(same_text_docs)
    ).collect()
    assert {tuple(row)[1:] for row in predictions} == {("a", 1)}
    untrained_model = fit_language_model(make_documents_from_texts(spark, []))
    assert {
        tuple(row)[1:]
        for row in identify_languages(same_text_docs, untrained_model).collect()
    } == {("und", 0)}
    assert (
        identify_languages(
            make_documents_from_texts(spark, []), untrained_model
        ).collect()
        == []
    )
