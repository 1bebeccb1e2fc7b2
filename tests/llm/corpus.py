"""Sample documents and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}

SYLLABLES = {
    "en": "th er in an re on at en nd ing ion sh wh ly ed".split(),
    "de": "sch ein ung keit ver ge ch lich pf tz ü ö ß ber au".split(),
    "ru": "ст но то на ен ов ни ра во ко ть ый ща".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to in is that it for was".split(),
    "de": "der die und den von zu das mit".split(),
    "ru": "и в не на что с по".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "a a a a a a",
    "same line\nsame line\n\n\nsame line \nsame line",
    "no break em space\u0085next  two   three\n\n \nend  ",
    "😀 emoji 👩‍👩‍👧 é ÉCOLE İstanbul ΣΟΦΟΣ 漢字かな \x00 \x1c nul",
    "it's we'll THEY'RE 'tis 12345 ٣٤ ½ <|endoftext|> #*$%&|<> ﻿",
    "1234 5678 !!!",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    words lines marks windows votes size copies key row score spans fingerprint group weight target
    text_hash hashes cleaned it label rank start token_ids digest license n_words _part
""".split() + ["a.b", "odd `name`"]


def prose(seed: int, count: int = 120, lang: str = "en") -> str:
    """Generate `count` synthetic words, grouped into sentences."""
    rng, sentences = random.Random(seed), []
    for start in range(0, count, 10):
        words = [
            (
                rng.choice(FUNCTION_WORDS[lang])
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
            )
            for _ in range(min(10, count - start))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, filling in null for an omitted `lang` or `source`."""
    return table(spark, COLUMNS, [(*row, None, None)[:4] for row in rows])


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row["doc_id"] is None, row["doc_id"]))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
