"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each.

See Vigna, "Quasi-Succinct Indices" (2013). The low bits of each value are stored verbatim. The
value at index i with high bits h sets bit h + i of a bit vector, so decoding it is a select query
for the i-th set bit. The position of every 256th set bit is sampled to speed up that search.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IIB3x"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**30 unsigned integers.

    The layout is little-endian: a header (value count, bit vector length and number of low bits),
    the 32-bit select samples, the low bits, then the bit vector.
    """
    values = values.astype(np.uint64)
    if len(values) >= 2**30 or np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano takes fewer than 2**30 values, in ascending order")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

    low = np.empty((count, low_width), np.uint8)
    for bit in range(low_width):
        low[:, bit] = (values >> bit) & 1
    positions = (values >> low_width).astype(np.int64) + np.arange(count)
    high = np.zeros((max_value >> low_width) + count, np.uint8)
    high[positions] = 1

    header = struct.pack(_HEADER_FORMAT, count, len(high), low_width)
    samples = positions[::_SAMPLE_INTERVAL].astype("<u4")
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (low, high))
    return b"".join([header, samples.tobytes(), *packed])


class EliasFanoSequence:
    """Random access to the output of `encode`, without decoding the whole sequence."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._high_bits, self._low_width = struct.unpack_from(
            _HEADER_FORMAT, encoded
        )
        self._samples = np.frombuffer(
            encoded, "<u4", _ceil_div(self._count, _SAMPLE_INTERVAL), _HEADER_BYTES
        )
        bits = np.frombuffer(encoded, np.uint8)[_HEADER_BYTES + self._samples.nbytes :]
        self._low, self._high = np.split(
            bits, [_ceil_div(self._count * self._low_width, 8)]
        )

    def __len__(self) -> int:
        return self._count

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices [`start`, `stop`), clamping `stop` to the sequence length."""
        stop = min(stop, self._count)
        if start >= stop:
            return np.empty(0, np.uint64)
        start_sample, offset = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = _ceil_div(stop, _SAMPLE_INTERVAL)
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else self._high_bits
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self._high, start_bit, stop_bit))[offset:][
                : stop - start
            ]
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64)

        width = self._low_width
        low = _unpack_bits(self._low, start * width, stop * width).reshape(
            stop - start, width
        )
        return (high << width) | (low @ (1 << np.arange(width, dtype=np.uint64)))


def _unpack_bits(packed: np.ndarray, start_bit: int, stop_bit: int) -> np.ndarray:
    unpacked = np.unpackbits(
        packed[start_bit // 8 : _ceil_div(stop_bit, 8)], bitorder="little"
    )
    return unpacked[start_bit % 8 :][: stop_bit - start_bit]


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)
