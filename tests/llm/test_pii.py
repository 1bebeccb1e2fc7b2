"""All names, addresses, numbers and credentials in this file are synthetic test data."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starkeep.llm import pii
from starkeep.llm.pii_finders import DETECTORS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    add_conflicting_columns,
    documents,
    make_documents_from_texts,
    get_executed_plan,
    prose,
)


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_card(text: str) -> bool:
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


BASELINE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text: str | None) -> str:
    return ",".join(
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASELINE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def redact_texts(spark, texts: list) -> list:
    docs = make_documents_from_texts(spark, texts)
    return [
        row["text"]
        for row in collect_sorted_by_id(
            pii.redact_personal_data(docs, pii.fit_span_classifier(docs))
        )
    ]


def test_baseline_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "😀",
        "\n",
    ]
    fragments += [
        "1.2.3.4",
        "4111 1111 1111 1111",
        "4222222222222",
        "+1 (555) 010-0199",
        "é",
        "x",
    ]
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=14)) for _ in range(1500)),
    ]
    docs = add_conflicting_columns(make_documents_from_texts(spark, texts))
    spans_df = pii.find_personal_data(docs, pii.fit_span_classifier(docs))
    formatted_spans = pii.format_spans_by_kind(
        F.filter("spans", lambda span: span["is_base"])
    )
    assert [
        row[1]
        for row in collect_sorted_by_id(spans_df.select("doc_id", formatted_spans))
    ] == list(map(base_spans, texts))


def test_classifier_detects_additional_pii_without_false_positives(spark):
    expected_redactions = {
        "Dear Quennell Orvandy, thanks": "Dear [NAME], thanks",
        "Ask Jane Smith about it": "Ask [NAME] about it",
        "call (212) 555-0142 today": "call [PHONE] today",
        "mail jo [at] example [dot] org": "mail [EMAIL]",
        "SSN 512-34-9876": "SSN [NATIONAL_ID]",
        f'token = "{"0a1b" * 10}"': 'token = "[SECRET]"',
        "she lives at 12 Imaginary Street now": "she lives at [ADDRESS] now",
    }
    non_pii_texts = [
        "under the Apache License and the General Public License",
        f"commit {'0a1b' * 10} fixed it",
        "order 000-12-3456 and invoice 1234567890123456",
        "version 300.1.2.3 came out in 2019 Annual Report",
    ]
    assert redact_texts(spark, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_labeler_that_disagrees_with_others_gets_low_estimated_accuracy(spark):
    texts = [
        "card 4111111111111111",
        "order 4111111111111111",
        "card 1111111111111111",
    ] * 40
    classifier = pii.fit_span_classifier(make_documents_from_texts(spark, texts))
    card_index = [detector.kind for detector in DETECTORS].index("card")
    regex_accuracy, gazetteer_accuracy, context_accuracy = classifier.reliabilities[
        card_index
    ].accuracy_on_positives
    assert min(regex_accuracy, gazetteer_accuracy) > 0.9 and context_accuracy < 0.6


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    text = "😀 +4222222222222 or +1 (212) 555-0142,a@example.com"
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, prose(1))]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    redacted_df = pii.redact_personal_data(
        docs, pii.fit_span_classifier(docs), "n_chars"
    )
    assert redacted_df.dtypes == docs.dtypes
    redacted_text = "😀 [PHONE] or [PHONE],[EMAIL]"
    expected = [(redacted_text, len(redacted_text))] * 2 + [
        (None, -1),
        ("", -1),
        (prose(1), -1),
    ]
    assert [
        (row["text"], row["n_chars"]) for row in collect_sorted_by_id(redacted_df)
    ] == expected


def test_redacts_very_long_texts_without_stack_overflow_or_quadratic_time(spark):
    non_pii_texts = [
        "7" * 300_000,
        "1 " * 100_000,
        "x" * 300_000 + "@",
        "+1" + " " * 100_000,
    ]
    texts = [*non_pii_texts, "a@b" + ".c" * 100_000, "é a@example.com " * 20_000]
    assert redact_texts(spark, texts) == [
        *non_pii_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_untrained_classifier_finds_baseline_spans_without_python_udf_or_shuffle(spark):
    classifier = pii.fit_span_classifier(make_documents_from_texts(spark, []))
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "concat('Dear Jane Smith 9.9.9.', id) AS text"
    )
    redacted_df = pii.redact_personal_data(docs, classifier)
    assert redacted_df.first()["text"] == "Dear Jane Smith [IP]"
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(redacted_df))
    assert (
        pii.find_personal_data(
            make_documents_from_texts(spark, []), classifier
        ).collect()
        == []
    )
