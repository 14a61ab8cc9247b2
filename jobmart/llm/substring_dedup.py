"""Remove substrings that also occur in an earlier document, using fixed-size blocks as anchors.

1. Index. Split each document into non-overlapping blocks of half a window. Any duplicate span at
   least one window long contains a complete block of the original document.
2. Probe. Look up every rolling half-window in that index. A block matched from any position other
   than its own is an anchor.
3. Extend. Expand each hit left and right into all windows that contain it, and match each extension
   to the earliest document that contains it. Merge consecutive matches into a maximal duplicate
   span. Hits on the same block are never compared pairwise, so the cost per occurrence is the same
   whether a passage appears in two documents or in a third of the corpus.

Word sequences are compared by fingerprint. Two extensions must share both a 64-bit key and an
independently hashed shard, so the false positive rate is about 1 in 10^13 per window at any corpus
size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobmart.llm.arrays import (
    is_in,
    mix,
    lengths_to_offsets,
    positions_within_segments,
    hash_windows,
    hash_words,
)
from jobmart.llm.bundles import (
    BUNDLE_BYTES,
    MESSAGE_SCHEMA,
    get_group_id,
    reply_to_messages,
    bundle_texts,
    gather,
    scatter,
    iter_bundle_texts,
)

_REPEAT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "first_doc_id": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "text": pa.string(),
        "repeats": pa.list_(_REPEAT_TYPE),
    }
)

# A probe packs a 30-bit hash above two flag bits. Collisions only add extensions that never match.
_IS_BLOCK, _SEEN_TWICE, _FLAG_BITS = 1, 2, 2
_EXTENSION_DTYPE = np.dtype([("key", np.uint64), ("doc_id", np.int64)])


def drop_duplicate_substrings(
    docs: DataFrame, window: int = 50, bundle_bytes: int = BUNDLE_BYTES
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, `text` (the remaining words
    joined by single spaces) and `repeats` (half-open word ranges, each with the `first_doc_id`
    containing it). Duplicates are detected against the original input. Duplicates within a document
    or between rows with the same ID are kept. Rows with a null ID are excluded from matching on
    both sides. Null text is treated as empty.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    bundles = bundle_texts(docs, bundle_bytes)
    build_windows = partial(_Windows, window=window, shards=bundles.count)
    anchors = reply_to_messages(
        bundles.ask(lambda rows: build_windows(rows).probes()), _find_anchors
    )
    extensions = bundles.receive(
        anchors,
        lambda rows, replies: build_windows(rows).extensions(replies),
        MESSAGE_SCHEMA,
    )
    matches = reply_to_messages(extensions, _find_earliest)
    return bundles.receive(
        matches,
        lambda rows, replies: build_windows(rows).without_repeats(replies),
        _RESULT_SCHEMA,
    )


class _Windows:
    """Rolling fingerprints for one bundle, indexed by word position across its documents."""

    def __init__(self, bundle: pa.Table, window: int, shards: int):
        self.bundle = bundle.sort_by("doc_id")
        self.window = window
        self.block = (window + 1) // 2
        self.shards = shards
        hashes = [hash_words(text.split()) for text in iter_bundle_texts(self.bundle)]
        lengths = np.array([len(word_hashes) for word_hashes in hashes])
        self.offsets = lengths_to_offsets(lengths)
        self.doc_ids = self.bundle["doc_id"].fill_null(0).to_numpy()
        is_eligible = self.bundle["doc_id"].is_valid().to_numpy() & (lengths >= window)
        positions = positions_within_segments(lengths)
        self.aligned = positions % self.block == 0
        self.words_left = (
            np.repeat(lengths * is_eligible, lengths) - positions
        ).astype(np.int32)
        self.halves = hash_windows(np.concatenate(hashes), self.block)

    def probes(self) -> pa.Table:
        """Emit one probe per distinct half-window, flagging blocks and in-bundle duplicates."""
        starts, codes = self._half_windows()
        unique_codes, counts = np.unique(codes, return_counts=True)
        is_block = is_in(unique_codes, codes[self.aligned[starts]])
        probes = (
            unique_codes | is_block * _IS_BLOCK | (counts > 1) * _SEEN_TWICE
        ).astype(np.uint32)
        return scatter(get_group_id(self.bundle), unique_codes >> 32, probes)

    def extensions(self, anchors: pa.Table) -> pa.Table:
        """Emit each distinct window containing a hit, with its smallest `doc_id` in this bundle."""
        shards, anchor_codes = gather(anchors, np.uint32)
        starts, codes = self._half_windows()
        hits = starts[is_in(codes, shards.astype(np.int64) << 32 | anchor_codes)]
        contains_hit = np.zeros(len(self.words_left), bool)
        for offset in range(self.window - self.block + 1):
            contains_hit[hits[hits >= offset] - offset] = True
        starts = np.flatnonzero(contains_hit & (self.words_left >= self.window))
        keys, first_indices = np.unique(self._keys(starts), return_index=True)
        records = np.rec.fromarrays(
            [keys, self._owners(starts[first_indices])], dtype=_EXTENSION_DTYPE
        )
        return scatter(
            get_group_id(self.bundle),
            self._shards(starts[first_indices]),
            np.asarray(records),
        )

    def without_repeats(self, matches: pa.Table) -> pa.Table:
        """Return this bundle's deduplicated texts, given the earliest document per extension."""
        starts, first_ids = self._repeated_windows(gather(matches, _EXTENSION_DTYPE)[1])
        bounds = np.searchsorted(starts, self.offsets)
        rows = []
        for i, text in enumerate(iter_bundle_texts(self.bundle)):
            doc_slice = slice(bounds[i], bounds[i + 1])
            repeats = self._maximal_repeats(
                starts[doc_slice] - self.offsets[i], first_ids[doc_slice]
            )
            words, kept_words, cursor = text.split(), [], 0
            for start, end, _ in repeats:
                kept_words += words[cursor:start]
                cursor = end
            kept_words += words[cursor:]
            deduped_text = b" ".join(kept_words).decode(errors="replace")
            rows.append(
                (len(words), len(words) - len(kept_words), deduped_text, repeats)
            )
        return pa.table(
            [self.bundle["doc_id"], *map(list, zip(*rows))], schema=_RESULT_SCHEMA
        )

    def _repeated_windows(self, matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self.words_left >= self.window)
        match_indices = pc.index_in(
            pa.array(self._keys(starts)), pa.array(matches["key"])
        )
        starts = starts[match_indices.is_valid().to_numpy(zero_copy_only=False)]
        first_ids = matches["doc_id"][match_indices.drop_null().to_numpy()]
        is_duplicate = first_ids < self._owners(starts)
        return starts[is_duplicate], first_ids[is_duplicate]

    def _maximal_repeats(
        self, starts: np.ndarray, first_ids: np.ndarray
    ) -> list[tuple]:
        if not len(starts):
            return []
        breaks = np.flatnonzero(
            (np.diff(starts) > 1) | (first_ids[1:] != first_ids[:-1])
        )
        run_starts = np.append(0, breaks + 1)
        run_ends = np.append(breaks, len(starts) - 1)
        columns = (
            starts[run_starts],
            starts[run_ends] + self.window,
            first_ids[run_starts],
        )
        return list(zip(*(column.tolist() for column in columns)))

    def _half_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return half-window start positions and codes packing a shard ID above a 32-bit probe."""
        starts = np.flatnonzero(self.words_left >= self.block)
        hashes = self.halves[starts]
        probes = hashes.astype(np.uint32) << _FLAG_BITS
        return starts, ((hashes >> 32) % self.shards << 32 | probes).astype(np.int64)

    def _keys(self, starts: np.ndarray) -> np.ndarray:
        return mix(self.halves[starts], self.halves[starts + self.window - self.block])

    def _shards(self, starts: np.ndarray) -> np.ndarray:
        shard_hashes = mix(
            ~self.halves[starts + self.window - self.block], self.halves[starts]
        )
        return (shard_hashes % self.shards).astype(np.int32)

    def _owners(self, starts: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.offsets, starts, "right") - 1]


def _find_anchors(parcels: pa.Table) -> pa.Table:
    """Probe one shard of the block index and reply to each bundle with its anchor probes."""
    senders, probes = gather(parcels, np.uint32)
    codes = probes >> _FLAG_BITS << _FLAG_BITS
    hits = np.flatnonzero(is_in(codes, codes[probes & _IS_BLOCK > 0]))
    _, block_indices = np.unique(codes[hits], return_inverse=True)
    occurrences = np.bincount(block_indices, np.where(probes[hits] & _SEEN_TWICE, 2, 1))
    hits = hits[occurrences[block_indices] > 1]
    return scatter(get_group_id(parcels), senders[hits], codes[hits])


def _find_earliest(parcels: pa.Table) -> pa.Table:
    """Reply to each extension with the smallest `doc_id` in the corpus that contains it."""
    senders, extensions = gather(parcels, _EXTENSION_DTYPE)
    keys, key_indices = np.unique(extensions["key"], return_inverse=True)
    min_doc_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_indices, extensions["doc_id"])
    matches = extensions.copy()
    matches["doc_id"] = min_doc_ids[key_indices]
    return scatter(get_group_id(parcels), senders, matches)
