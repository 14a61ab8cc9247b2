"""Elias-Fano encoding: stores n sorted integers up to u in about n * (2 + log2(u / n)) bits.

The low bits of each value are stored verbatim. Value i also sets bit `high part + i` of a bit
vector, so its high part is recovered by selecting the i-th set bit. The position of every 256th set
bit is sampled, and a select scans forward from the preceding sample.

Layout (little-endian): the count, low bits per value and bit vector size in bytes as three uint32,
followed by the select samples as uint32, the low bits and the bit vector.
"""

import struct

import numpy as np

_HEADER_FORMAT = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SAMPLE_INTERVAL = 256


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("values must not decrease")
    count = len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(
        np.uint8
    )
    bit_positions = (values >> width).astype(np.int64) + np.arange(count)
    vector = np.packbits(np.bincount(bit_positions), bitorder="little")
    sections = (
        bit_positions[::_SAMPLE_INTERVAL].astype("<u4"),
        np.packbits(low_bits, bitorder="little"),
        vector,
    )
    return b"".join([struct.pack(_HEADER_FORMAT, count, width, len(vector)), *sections])


class EliasFano:
    """Zero-copy, random-access reader for the sequence encoded at the start of `buffer`."""

    def __init__(self, buffer: bytes | memoryview):
        self._count, self._width, vector_bytes = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        num_samples = -(-self._count // _SAMPLE_INTERVAL)
        low_bytes = -(-self._count * self._width // 8)
        low_offset = _HEADER_BYTES + 4 * num_samples
        self._samples = np.frombuffer(buffer, "<u4", num_samples, _HEADER_BYTES)
        self._low = np.frombuffer(buffer, np.uint8, low_bytes, low_offset)
        self._vector = np.frombuffer(
            buffer, np.uint8, vector_bytes, low_offset + low_bytes
        )
        self.nbytes = low_offset + low_bytes + vector_bytes

    def __len__(self) -> int:
        return self._count

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [`start`, `stop`), reading only the nearby bits."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start}:{stop} is outside {self._count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        high_bits = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        bits = _unpack_bits(self._low, start * self._width, stop * self._width).astype(
            np.uint64
        )
        low_bits = bits.reshape(stop - start, self._width) << np.arange(
            self._width, dtype=np.uint64
        )
        return high_bits << self._width | low_bits.sum(axis=1, dtype=np.uint64)

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in [`start`, `stop`)."""
        start_sample, skip = divmod(start, _SAMPLE_INTERVAL)
        end_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._vector)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self._vector, start_bit, end_bit))[
                skip : skip + stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
