"""NumPy and Arrow steps that run inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 << 20

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _SCRAMBLE_1, _SCRAMBLE_2 = (
    np.uint64(odd)
    for odd in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about `BATCH_BYTES` in `column`."""
    for batch in batches:
        begins = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, stop in pairwise(
            [*find_run_starts(begins // BATCH_BYTES), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... afresh for each of some consecutive stretches."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def build_list_array(
    lengths: np.ndarray | list[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """`values` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


class Vocabulary(NamedTuple):
    """Texts as their `distinct` words, each position's word `codes` and each text's `offsets`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.ListArray) -> "Vocabulary":
        """Index one list of words per text."""
        coded = words.flatten().dictionary_encode()
        offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        return cls(coded.dictionary, coded.indices.to_numpy(), offsets)

    def spell(self, ids: pa.ListArray) -> pa.ListArray:
        """Given the ids of each distinct word, those of each text in order of position."""
        placed = ids.take(self.codes)
        return pa.ListArray.from_arrays(
            placed.offsets.take(self.offsets), placed.values
        )


def mix(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of two 64-bit values, which depends on their order."""
    mixed = left * _GOLDEN + np.asarray(right, np.uint64)
    mixed ^= mixed >> 30
    mixed *= _SCRAMBLE_1
    mixed ^= mixed >> 27
    mixed *= _SCRAMBLE_2
    mixed ^= mixed >> 31
    return mixed


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit fingerprint of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of every `width` consecutive hashes, built in log(width) doubling steps."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        hashes = mix(hashes[:-step], hashes[step:] + np.uint64(covered))
    return hashes


def hash_for_bucketing(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, good for choosing a bucket but not for proving equality."""
    if not len(strings):
        return np.empty(0, np.uint64)
    _, bounds, content = strings.buffers()
    offsets = np.frombuffer(bounds, np.int32, len(strings) + 1, 4 * strings.offset)
    letters = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    weights = mix(np.arange(1, 65, dtype=np.uint64), 0)[
        positions_within_segments(lengths) & 63
    ]
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weights * letters)])
    return mix(np.diff(running[offsets - offsets[0]]), lengths)


def is_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Like `numpy.isin`, by hashing instead of sorting."""
    return pc.is_in(pa.array(values), pa.array(wanted)).to_numpy(zero_copy_only=False)
