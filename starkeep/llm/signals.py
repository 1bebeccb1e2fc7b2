"""Statistics of whole texts, in built-in functions only. Both quality operators judge by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    transform,
)

from starkeep.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    document_text,
    words,
)

# The most common function words of English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the of and to in a is that it for was on with as be by at this from are or an not have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    le la les de des du et un une en est que qui dans pour pas sur par au avec
    el los las y del se por con no una su para es al lo como
""".split()

# What rules and models see: each measure as SQL over the counts. It is null for an empty text.
MEASURES = {
    "log_words": "ln(n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "stops_per_word": "try_divide(n_sentence_marks, n_words)",
    "exclamations_per_word": "try_divide(n_exclamations, n_words)",
    "letter_share": "try_divide(n_letters, word_chars)",
    "capital_share": "try_divide(n_capitals, n_letters)",
    "letterless_word_share": "try_divide(n_letterless_words, n_words)",
    "stop_word_share": "try_divide(n_stop_words, n_words)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    # Herdan's C: unlike the share of distinct words, it barely falls with the length of a text.
    "vocabulary_richness": "try_divide(ln(n_distinct_words), ln(n_words))",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """One row of counts for each row of `docs`, with its `doc_id`. A null text counts as empty.

    - `n_words`, `n_distinct_words`, `n_stop_words`, `n_letterless_words`: words, split at blanks
    - `word_chars`, `n_letters`, `n_capitals`: code points in words
    - `n_symbols`, `n_sentence_marks`, `n_exclamations`: characters of `#*$%&|<>`, `.?!` and `!`
    - `n_lines`: lines with a word; `n_dup_lines`: those of them that equal an earlier line
    - `n_repeat_words`: words inside a three-word window that the text holds twice or more

    Nothing is shuffled, and a text of n words costs n log n.
    """
    text, split, marks, lines = map(col, ("text", "words", "marks", "lines"))
    parts = docs.select("doc_id", document_text().alias("text")).withColumn(
        "words", words(text)
    )
    parts = parts.withColumn("windows", _sorted_word_trigrams(split)).withColumns(
        {
            # What is left without small letters is short, and cheap to count classes in.
            "marks": regexp_replace(text, rf"[\p{{Ll}}{WHITESPACE_CHARS}]+", ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            "word_chars": length(concat_ws("", split)),
        }
    )
    letterless = (
        rf"[{WHITESPACE_CHARS}][^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
    )
    counts = {
        "n_words": size(split),
        "word_chars": col("word_chars"),
        "n_symbols": _count_matching_chars(marks, "#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(split)),
        "n_stop_words": size(F.filter(split, lambda word: word.isin(STOP_WORDS))),
        "n_letterless_words": regexp_count(concat(lit(" "), text), lit(letterless)),
        "n_letters": col("word_chars") - _count_matching_chars(marks, r"^\p{L}\p{M}"),
        "n_capitals": _count_matching_chars(marks, r"\p{Lu}"),
        "n_sentence_marks": _count_matching_chars(marks, ".?!"),
        "n_exclamations": _count_matching_chars(marks, "!"),
    }
    return parts.select(
        "doc_id", *(it.cast("long").alias(name) for name, it in counts.items())
    )


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"[{character_class}]+", ""))


def _sorted_word_trigrams(split: Column) -> Column:
    """Each three-word window with its place. The last two end in nulls, so they equal no other."""
    count = size(split)
    windows = arrays_zip(split, F.slice(split, 2, count), F.slice(split, 3, count))
    places = sequence(lit(1), count)
    return sort_array(arrays_zip(windows.alias("window"), places.alias("place")))


def _count_words_in_repeats(windows: Column) -> Column:
    def follows_its_like(i: Column) -> Column:
        return get(windows, i)["window"] == get(windows, i - 1)["window"]

    def covered(i: Column) -> Column:
        return array(
            *(windows[i - back]["place"] + step for back in (0, 1) for step in range(3))
        )

    repeats = F.filter(sequence(lit(1), size(windows)), follows_its_like)
    return size(array_distinct(flatten(transform(repeats, covered))))
