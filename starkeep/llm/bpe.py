"""Byte-level BPE in Spark expressions, applying ranked merges to the bytes of distinct words.

The most frequent words are encoded once for the whole corpus, into a small lookup table in shared
storage that every task reads. All other words are encoded within their document's partition. Only
word counts are shuffled, never texts or token ids.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    ceil,
    col,
    crc32,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    replace,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
    zip_with,
)
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from starkeep.llm.chunks import SPLIT_PATTERN, Chunks, split_into_chunks, lookup_indices
from starkeep.llm.expressions import nested_literal, document_text, let
from starkeep.llm.tasks import Batches, map_batches, resolve_filesystem
from starkeep.session import checkpointed, new_scratch_path
from starkeep.sources.files import HadoopFileSystem

# With at most one token id per byte, each lookup table entry takes under 180 bytes.
_MAX_COMMON_WORD_LENGTH = 32
_COMMON_WORDS_PER_FILE = 100_000
# Spark map lookups are linear scans, so the rank map is split into this many hash buckets.
_RANK_BUCKETS = 2**14
# While merging, each token id is one four-byte UTF-8 character. These sort in id order, and a
# substring search can only match whole characters, so `replace` can apply a merge.
_FIRST_SYMBOL, _SYMBOL_BYTES = 0x10000, 4


class Vocabulary:
    """The byte strings of a trained BPE vocabulary. A piece's rank is also its token id."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(pieces)
        ranks = {piece: rank for rank, piece in enumerate(pieces)}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a piece for each of the 256 bytes"
            )
        symbols = {piece: chr(_FIRST_SYMBOL + rank) for piece, rank in ranks.items()}
        self._byte_symbols = "".join(symbols[bytes([byte])] for byte in range(256))
        # Map each mergeable pair to the merged piece's symbol, followed by the pair itself.
        self._rank_map: list[dict[str, str]] = [{} for _ in range(_RANK_BUCKETS)]
        for piece in (piece for piece in ranks if len(piece) > 1):
            pair = "".join(symbols[part] for part in _find_merge_pair(piece, ranks))
            self._rank_map[zlib.crc32(pair.encode()) % _RANK_BUCKETS][pair] = (
                symbols[piece] + pair
            )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a tiktoken rank file, which has one base64-encoded piece and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls([pieces.get(rank, b"") for rank in range(max(pieces) + 1)])

    def rank_map(self, spark: SparkSession) -> Column:
        """Return the merge lookup table used by `fold`.

        It is a scalar subquery over a one-row table, since a plain literal would add megabytes to
        every printed plan. Lambdas must reference it through a column, which Spark inlines if it
        is used only once.
        """
        buckets = [list(bucket.items()) for bucket in self._rank_map]
        literal = pa.array([buckets], pa.list_(pa.map_(pa.binary(), pa.string())))
        return spark.createDataFrame(pa.table({"literal": literal})).scalar()

    def fold(self, word: Column, rank_map: Column) -> Column:
        """Encode one non-empty binary word as token ids.

        Each step applies the best-ranked merge to all its occurrences, left to right. `aggregate`
        cannot exit early, so two are nested, which lets a finished word skip entire inner loops.
        """
        all_bytes = bytes(range(256)).decode("latin-1")
        unmerged = translate(
            F.decode(word, "ISO-8859-1"), all_bytes, self._byte_symbols
        )
        max_steps = least(length(word), lit(len(self.pieces)))
        iterations = array_repeat(lit(0), ceil(sqrt(max_steps)).cast("int"))

        def inner_step(state: Column, _: Column) -> Column:
            return when(state["done"], state).otherwise(
                _merge_best_pair(state["symbols"], rank_map)
            )

        def outer_step(state: Column, _: Column) -> Column:
            return when(state["done"], state).otherwise(
                aggregate(iterations, state, inner_step)
            )

        merged = aggregate(iterations, _state(unmerged, done=False), outer_step)[
            "symbols"
        ].cast("string")
        return transform(
            split(merged, ""), lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = 2**20
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row of `docs`, including duplicate and null ids.

    A word is a match of `SPLIT_PATTERN`; there are no special tokens. Null and empty texts produce
    no tokens, and an empty table gives an empty result. Texts and words are never truncated.
    `max_common_words` limits the lookup table that every task reads, and only affects performance.
    """
    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    rank_columns = {"ranks": vocabulary.rank_map(docs.sparkSession)}

    def encode_word(word: Column) -> Column:
        return vocabulary.fold(word, col("ranks"))

    common_words = _find_common_words(texts, max_common_words).withColumns(rank_columns)
    common_words = common_words.select(
        "word", encode_word(col("word").cast("binary")).alias("ids")
    )
    lookup_dir = new_scratch_path(docs.sparkSession, "common-words")
    lookup_dir = HadoopFileSystem(docs.sparkSession, lookup_dir).qualified(lookup_dir)
    common_words.write.parquet(lookup_dir)

    def encode_common_words(batches: Batches) -> Batches:
        filesystem, path = resolve_filesystem(lookup_dir)
        lookup_table = pq.read_table(path, filesystem=filesystem, use_threads=False)
        known_words = lookup_table["word"].cast(pa.large_string()).combine_chunks()
        known_ids = lookup_table["ids"].cast(pa.list_(pa.int32())).combine_chunks()
        return (_encode_known_words(batch, known_words, known_ids) for batch in batches)

    def fill_gaps(rare_ids: Column) -> Column:
        def append_rare_ids(run: Column, gap: Column) -> Column:
            return when(gap.isNull(), array(run)).otherwise(array(run, rare_ids[gap]))

        return flatten(zip_with("runs", "gaps", append_rare_ids))

    schema = (
        "doc_id long, runs array<array<int>>, gaps array<int>, rare_words array<binary>"
    )
    partially_encoded = map_batches(texts, encode_common_words, schema).withColumns(
        rank_columns
    )
    token_ids = flatten(let(transform("rare_words", encode_word), fill_gaps))
    return partially_encoded.select("doc_id", token_ids.alias("token_ids"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the `decoded` column with the concatenated pieces of `token_ids`.

    It is null if `token_ids` is null. An unknown or null token id decodes to the bytes of U+FFFD.
    """
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    # Spark concatenates in linear time only for strings; the cast leaves the bytes unchanged.
    piece_lookup = nested_literal(base64_pieces, "array<binary>").cast("array<string>")
    pieces = transform("token_ids", lambda token_id: get(piece_lookup, token_id))
    return encoded.withColumn(
        "decoded", array_join(pieces, "", "\ufffd").cast("binary")
    )


def _find_merge_pair(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Recover the two pieces that training merged into `piece` by replaying better-ranked merges.

    Since every multi-byte piece has such a pair, a merge never enables a better-ranked one.
    Applying a merge to all occurrences at once therefore gives the same ids as one at a time.
    """
    parts = [bytes([byte]) for byte in piece]
    piece_rank = ranks[piece]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, piece_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= piece_rank:
            raise ValueError(f"No merges lead to {piece!r}, so these are not BPE ranks")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _merge_best_pair(symbols: Column, rank_map: Column) -> Column:
    def lookup_merge(pair: Column) -> Column:
        return rank_map[crc32(pair).bitwiseAND(_RANK_BUCKETS - 1).cast("int")][pair]

    def apply_merge(best_merge: Column) -> Column:
        merged = replace(
            symbols.cast("string"), best_merge.substr(2, 2), best_merge.substr(1, 1)
        )
        final_state = _state(symbols, done=True)
        return when(best_merge.isNull(), final_state).otherwise(
            _state(merged, done=False)
        )

    positions = F.sequence(lit(1), length(symbols), lit(_SYMBOL_BYTES))
    merges = transform(
        positions, lambda pos: lookup_merge(substring(symbols, pos, 2 * _SYMBOL_BYTES))
    )
    return let(array_min(merges), apply_merge)


def _state(symbols: Column, *, done: bool) -> Column:
    return struct(symbols.cast("binary").alias("symbols"), lit(done).alias("done"))


def _find_common_words(texts: DataFrame, max_words: int) -> DataFrame:
    """Return up to `max_words` of the most frequent short words, using a histogram to avoid a sort."""

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            words = _pretokenize(batch["text"])
            frequencies = np.bincount(words.sequence, minlength=len(words.distinct))
            is_short = (
                pc.binary_length(words.distinct).to_numpy() <= _MAX_COMMON_WORD_LENGTH
            )
            batch_counts = pa.record_batch(
                {"word": words.distinct.cast(pa.string()), "uses": frequencies}
            )
            yield batch_counts.filter(is_short)

    partial_counts = map_batches(
        texts.select("text"), count_words, "word string, uses long"
    )
    repeated_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
    )
    binned_words = checkpointed(
        repeated_words.select("word", floor(8 * log2("uses")).alias("grade"))
    )
    num_selected, cutoff_bin = 0, -1
    for frequency_bin, bin_size in sorted(
        binned_words.groupBy("grade").count().collect(), reverse=True
    ):
        if num_selected + bin_size > max_words:
            cutoff_bin = frequency_bin
            break
        num_selected += bin_size
    common_words = binned_words.where(col("grade") > cutoff_bin).select("word")
    return checkpointed(
        common_words.repartition(1 + num_selected // _COMMON_WORDS_PER_FILE)
    )


def _pretokenize(texts: pa.Array) -> Chunks:
    """Split texts by `SPLIT_PATTERN`, running it only on distinct chunks that are not plain words."""
    chunks = split_into_chunks(texts)
    is_word = pc.utf8_is_alpha(pc.ascii_ltrim(chunks.distinct, " ")).to_numpy(
        zero_copy_only=False
    )
    is_word &= ~pc.starts_with(chunks.distinct, "  ").to_numpy(zero_copy_only=False)
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    non_word_chunks = chunks.distinct.filter(~is_word).to_pylist()
    matches = [
        [match for match, _ in splitter.pre_tokenize_str(chunk)]
        for chunk in non_word_chunks
    ]

    plain_words = chunks.distinct.filter(is_word)
    plain_words = pa.ListArray.from_arrays(np.arange(len(plain_words) + 1), plain_words)
    original_order = np.argsort(np.argsort(~is_word, kind="stable"), kind="stable")
    words_per_chunk = pa.concat_arrays(
        [plain_words, pa.array(matches, plain_words.type)]
    ).take(original_order)
    dict_encoded = words_per_chunk.values.dictionary_encode()
    sequence, offsets = chunks.expand(
        pa.ListArray.from_arrays(words_per_chunk.offsets, dict_encoded.indices)
    )
    return Chunks(dict_encoded.dictionary, sequence, offsets[chunks.first])


def _encode_known_words(
    batch: pa.RecordBatch, known_words: pa.Array, known_ids: pa.Array
) -> pa.RecordBatch:
    """Encode the known words of each text as `runs` of token ids.

    Consecutive runs are separated by one unknown word, whose index in `rare_words` is in `gaps`.
    """
    words = _pretokenize(batch["text"])
    known_indices = lookup_indices(words.distinct, known_words)
    token_ids, token_offsets = words.expand(
        known_ids.take(pa.array(known_indices, mask=known_indices < 0))
    )

    gap_positions = np.flatnonzero((known_indices < 0)[words.sequence])
    gap_offsets = np.searchsorted(gap_positions, words.first)
    row_indices = np.arange(len(gap_offsets))
    runs = pa.ListArray.from_arrays(
        np.sort(token_offsets[np.concatenate([words.first, gap_positions])]), token_ids
    )

    gap_rows = np.repeat(row_indices[:-1], np.diff(gap_offsets))
    stride = len(words.distinct) + 1
    rare_keys, inverse = np.unique(
        gap_rows * stride + words.sequence[gap_positions], return_inverse=True
    )
    rare_offsets = np.searchsorted(rare_keys, row_indices * stride)
    rare_words = words.distinct.take(rare_keys % stride).cast(pa.binary())
    rare_indices = (inverse - rare_offsets[gap_rows]).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "runs": pa.ListArray.from_arrays(gap_offsets + row_indices, runs),
            "gaps": pa.ListArray.from_arrays(gap_offsets, rare_indices),
            "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
        }
    )
