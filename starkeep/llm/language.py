"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter is
a random vector of +1 and -1. A trigram binds its three letters by multiplying their vectors, each
rotated by its position. A profile bundles (sums) the trigrams of a text, and a document is assigned
the language whose profile has the highest cosine similarity to its own.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from starkeep.llm.expressions import document_text
from starkeep.llm.tasks import Batches, map_batches, configure_arrow_batch_size
from starkeep.session import checkpointed

UNDETERMINED = "und"

# Limits the size of the prototypes, which are collected to the driver and sent to every task.
MAX_LANGUAGES = 2000

_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 1024
# This limit also keeps every partial sum exactly representable as a float32 integer.
_CHARACTER_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class HypervectorSpace:
    """A space of random letter vectors. Cosine similarity noise is about 1 / sqrt(`dimensions`)."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 8:
            raise ValueError("dimensions must be a multiple of 8, and at least 64")

    def profiles(
        self, texts: Iterable[tuple[int, str]], num_profiles: int
    ) -> np.ndarray:
        """Build `num_profiles` profiles from `(profile index, text)` pairs.

        Each letter or combining mark is lowercased and forms the center of one trigram. Any other
        adjacent character, and either end of the text, is treated as a space.
        """
        sums = np.zeros((num_profiles, self.dimensions))
        profile_ids, windows, buffered_chars = [], [], 0
        for profile_id, text in texts:
            padded = f" {text} "
            for start in range(0, len(text), _CHARACTER_BATCH_SIZE):
                profile_ids.append(profile_id)
                windows.append(padded[start : start + _CHARACTER_BATCH_SIZE + 2])
                buffered_chars += len(windows[-1])
                if buffered_chars >= _CHARACTER_BATCH_SIZE:
                    self._bundle(sums, profile_ids, windows)
                    profile_ids, windows, buffered_chars = [], [], 0
        if windows:
            self._bundle(sums, profile_ids, windows)
        return sums

    def letter_bits(self, letter: str) -> np.ndarray:
        """Return a letter's vector as packed bits (1 means -1). Hashing supports any script."""
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(digest, np.uint8)

    def _bundle(
        self, sums: np.ndarray, profile_ids: list[int], windows: list[str]
    ) -> None:
        """Add the windows' trigrams to `sums`, binding each distinct trigram only once."""
        alphabet, trigrams, row_indices = _encode_trigrams(profile_ids, windows)
        pair_keys, pair_counts = np.unique(
            trigrams * len(sums) + row_indices, return_counts=True
        )
        trigrams, row_indices = np.divmod(pair_keys, len(sums))
        is_new = np.diff(trigrams, prepend=-1) > 0
        col_indices = (np.cumsum(is_new) - 1) % _TRIGRAM_BATCH_SIZE

        letter_vectors = np.array([self.letter_bits(letter) for letter in alphabet])
        left, middle, right = (
            np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)
        )
        for start, stop in pairwise(
            [*np.flatnonzero(is_new)[::_TRIGRAM_BATCH_SIZE], len(pair_keys)]
        ):
            batch = slice(start, stop)
            a, b, c = np.unravel_index(
                trigrams[batch][is_new[batch]], (len(alphabet),) * 3
            )
            sign_bits = np.unpackbits(left[a] ^ middle[b] ^ right[c], axis=1).astype(
                np.float32
            )
            counts = np.zeros((len(sums), len(sign_bits)), np.float32)
            counts[row_indices[batch], col_indices[batch]] = pair_counts[batch]
            sums += counts.sum(axis=1, keepdims=True) - 2 * (counts @ sign_bits)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A nearest-prototype classifier with one unit vector for each of the sorted `languages`."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, as described in `identify_languages`."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._nearest(texts.fill_null(""))

        return arrow_udf(predict_batch, "lang_pred string, score double")(text)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        row_indices = np.flatnonzero(has_letter & bool(self.languages))
        for start in range(0, len(row_indices), _TEXT_BATCH_SIZE):
            batch = row_indices[start : start + _TEXT_BATCH_SIZE]
            profiles = self.space.profiles(
                enumerate(texts.take(batch).to_pylist()), len(batch)
            )
            # Round off floating-point noise, which depends on a row's position in the matrix.
            cosines = (_l2_normalize(profiles) @ self.prototypes.T).round(9)
            best_indices[batch], scores[batch] = cosines.argmax(axis=1), cosines.max(
                axis=1
            ).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageModel:
    """Fit one prototype per non-null `lang` by bundling the full text of all its documents.

    Each task pre-aggregates its own rows, so a dominant language causes no skew. A language whose
    texts have no letters is skipped, and an empty table produces a model with no languages.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            texts = zip(
                languages.indices.to_pylist(),
                (text.as_py() for text in batch["text"]),
                strict=True,
            )
            profiles = space.profiles(texts, len(languages.dictionary)).astype(np.int64)
            for language, profile in zip(
                languages.dictionary.to_pylist(), profiles, strict=True
            ):
                sums[language] = sums.get(language, 0) + profile
        for language, profile in sums.items():
            if profile.any():
                columns = {
                    "lang": [language] * len(profile),
                    "place": np.arange(len(profile)),
                }
                yield pa.record_batch({**columns, "value": profile})

    labeled_df = docs.select(
        col("lang").cast("string"), document_text().alias("text")
    ).dropna()
    partial_df = map_batches(
        labeled_df, aggregate_partition, "lang string, place long, value long"
    )
    totals_df = checkpointed(
        partial_df.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    )
    if totals_df.count() > MAX_LANGUAGES * space.dimensions:
        raise ValueError(f"The column lang names more than {MAX_LANGUAGES} languages")
    table = totals_df.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    prototypes = table["value"].to_numpy().reshape(-1, space.dimensions).astype(float)
    return LanguageModel(
        space, tuple(table["lang"].unique().to_pylist()), _l2_normalize(prototypes)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row of `docs`, based only on its full text.

    The score is the cosine similarity to the nearest prototype, or 0 if that is negative; ties go
    to the first language. A text that is null or has no letters gets `und` with score 0, as does
    every text if the model has no languages. Duplicate and null ids pass through. Does not shuffle.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("it")).select(
        "doc_id", "it.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep the rows predicted to be in one of `languages` (default: all languages in the model).

    Rows must score at least `min_score` and are returned unchanged. Text in an unknown script
    scores near the noise level of the hypervector space.
    """
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    prediction = _predict_language(docs, model)
    return docs.where(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    return model.predict(document_text())


def _encode_trigrams(
    profile_ids: list[int], windows: list[str]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the windows' alphabet (space first), the encoded trigrams and their profile indices.

    Each trigram is encoded as an integer in base `len(alphabet)`.
    """
    code_points = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    distinct_points = np.flatnonzero(np.bincount(code_points))
    normalized_chars = [
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in map(chr, distinct_points)
    ]
    alphabet, alphabet_indices = np.unique(
        [" ", *normalized_chars], return_inverse=True
    )
    index_by_code_point = np.zeros(distinct_points[-1] + 1, np.int64)
    index_by_code_point[distinct_points] = alphabet_indices[1:]
    letters = index_by_code_point[code_points]

    lengths = np.array([len(window) for window in windows])
    is_middle, ends = letters > 0, np.cumsum(lengths)
    is_middle[ends - lengths] = is_middle[ends - 1] = False
    trigrams = (letters[:-2] * len(alphabet) + letters[1:-1]) * len(alphabet) + letters[
        2:
    ]
    return (
        alphabet.tolist(),
        trigrams[is_middle[1:-1]],
        np.repeat(profile_ids, lengths)[is_middle],
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
