"""Split a batch of texts into chunks that a byte-level tokenizer can encode independently.

Such a tokenizer splits a text by `SPLIT_PATTERN` and encodes each match separately. Most matches
repeat frequently, so it is faster to find them with vectorised operations and encode each once.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The pre-tokenization pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLANK = 1
_NO_BLANK = 2
_LETTER = 4
_NO_LETTER = 8
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_lead_byte(byte: int) -> int:
    """Return the character class flags that can be determined from a UTF-8 lead byte."""
    if byte >= 128:
        return 0 if byte in _WHITESPACE_LEAD_BYTES else _NO_BLANK
    whitespace_flag = _BLANK if chr(byte) in string.whitespace else _NO_BLANK
    return whitespace_flag | (
        _LETTER if chr(byte) in string.ascii_letters else _NO_LETTER
    )


_BYTE_FLAGS = bytes(map(_classify_lead_byte, range(256)))


class Chunks(NamedTuple):
    """The dictionary-encoded chunks of a batch of texts.

    Text i is the concatenation of `distinct[j]` for j in `sequence[first[i]:first[i + 1]]`.
    """

    distinct: pa.Array
    sequence: np.ndarray
    first: np.ndarray

    def expand(self, lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Replace each chunk j with `lists[j]`; return the flattened values and per-chunk offsets."""
        expanded = lists.take(self.sequence)
        return expanded.values.to_numpy(), expanded.offsets.to_numpy()


def lookup_indices(values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in `dictionary`, or -1. Hashes only `values`, the smaller side."""
    value_indices = pc.index_in(dictionary, value_set=values).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    indices[value_indices[value_indices >= 0]] = np.flatnonzero(value_indices >= 0)
    return indices


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split non-null texts at positions where `SPLIT_PATTERN` always splits, regardless of context.

    These are before a whitespace character that is followed by non-whitespace, and between a letter
    and a following non-letter.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = data.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]

    flags = np.frombuffer(data.to_pybytes().translate(_BYTE_FLAGS), np.uint8)
    current_flags, next_flags = flags[:-1], flags[1:]
    is_start = np.zeros(len(flags) + 1, bool)
    is_start[:-2] = ((current_flags & _BLANK) > 0) & ((next_flags & _NO_BLANK) > 0)
    # Don't split before a text's final whitespace byte: the byte after it belongs to the next text.
    is_start[offsets - 1] = False
    is_start[1:-1] |= ((current_flags & _LETTER) > 0) & ((next_flags & _NO_LETTER) > 0)
    is_start[offsets] = True

    starts = np.flatnonzero(is_start)
    chunks = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data
    )
    chunks = chunks.dictionary_encode()
    return Chunks(
        chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
