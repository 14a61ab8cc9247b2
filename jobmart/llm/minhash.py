"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Assign each document to the posting list of every (coordinate, value) pair in its signature, and
   compute the length of each list.
3. Apply prefix filtering: two signatures that collide in `t` of `k` coordinates share one of their
   `k - t + 1` shortest lists, so only those are indexed. This skips the long lists produced by
   common phrases.
4. Within the indexed lists, count collisions on all coordinates using a sketch stored with each
   posting. Pairs that reach the match threshold form candidate clusters.
5. Within each cluster, verify the candidate pairs against their full shingle sets.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
)

from jobmart.llm.arrays import (
    build_list_array,
    mix,
    lengths_to_offsets,
    find_run_starts,
    split_text_batches,
    hash_windows,
    hash_words,
)
from jobmart.llm.bundles import (
    Bundles,
    get_group_id,
    reply_to_messages,
    compute_bundle_count,
    gather,
    scatter,
)
from jobmart.llm.corpus import (
    doc_id,
    salted_join,
    semi_join_deduplicated,
    materialize,
    select_texts,
)
from jobmart.llm.linking import components, link_within_groups

_SHINGLE_BATCH_SIZE = 2048
_SHINGLES_PER_MEMBER = 512
_LOW_BIT_OF_NIBBLES = np.uint64(0x1111111111111111)
_LIST_LENGTH_DTYPE = np.dtype([("list", np.uint64), ("length", np.uint32)])
_POSTING_TYPE = pa.struct({"group": pa.int64(), "cells": pa.int64()})
_PREFIX_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "sketch": pa.binary(), "groups": pa.list_(_POSTING_TYPE)}
)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and search parameters for near-duplicate detection.

    A document's shingles are its distinct n-grams of `shingle_words` words, with A-Z lowercased; a
    shorter document is a single shingle. Documents match when their Jaccard similarity is at least
    `similarity`. A pair exactly at that threshold is missed with probability at most `miss_rate`,
    and more similar pairs far less often. `cell_size` is the number of documents compared in one
    block; it never affects the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.similarity <= 1
            or self.coordinates % 16
        ):
            raise ValueError(
                "needs shingle_words >= 1, similarity in (0, 1], coordinates in 16s"
            )
        if self.match_threshold < 1:
            raise ValueError("too few coordinates for this similarity and miss rate")

    @property
    def match_threshold(self) -> int:
        """The highest collision threshold that keeps the false negative rate within `miss_rate`."""
        k, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of `text` as 64-bit hashes in ascending order."""
        words = hash_words(text.lower().split())
        hashes = np.sort(hash_windows(words, min(self.shingle_words, len(words))))
        return hashes[find_run_starts(hashes)]

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes a set's signature: its minimum shingle per permutation."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            1 << 32, size=(2, self.coordinates, 1), dtype=np.uint32
        )
        multipliers |= 1

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            signature = shingles[:0]
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                candidates = np.concatenate(
                    [signature, shingles[start : start + _SHINGLE_BATCH_SIZE]]
                )
                ranks = multipliers * candidates.astype(np.uint32)
                ranks += offsets
                signature = candidates[ranks.argmin(axis=1)]
            return signature

        return compute_signature

    def colliding(self, members: pa.Table) -> PairPredicate:
        """Return a predicate that checks whether pairs reach the match threshold.

        Sketches may overcount collisions but never undercount them.
        """
        sketches = _unpack_matrix(members["sketch"])
        max_mismatches = self.coordinates - self.match_threshold

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diff_bits = sketches.take(left, axis=0) ^ sketches.take(right, axis=0)
            diff_bits |= diff_bits >> 2
            diff_bits |= diff_bits >> 1
            return (
                np.bitwise_count(diff_bits & _LOW_BIT_OF_NIBBLES).sum(axis=1)
                <= max_mismatches
            )

        return is_candidate

    def confirmed(self, members: pa.Table) -> PairPredicate:
        """Return a predicate that checks the match threshold, then the exact Jaccard similarity."""
        is_candidate = self.colliding(members)
        sets = [
            np.frombuffer(packed, np.uint64)
            for packed in members["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)

        # A shingle unique within its tile cannot overlap. This bound prunes most near misses.
        tile_shingles = np.concatenate(sets) ^ np.repeat(
            members["tile"].to_numpy().view("u8"), sizes
        )
        _, inverse, doc_freq = np.unique(
            tile_shingles, return_inverse=True, return_counts=True
        )
        max_overlap = np.add.reduceat(
            doc_freq[inverse] > 1, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )

        def meets_similarity(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (total_size - overlap) * threshold.numerator
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            total_sizes = sizes[left] + sizes[right]
            matches = meets_similarity(
                np.minimum(max_overlap[left], max_overlap[right]), total_sizes
            )
            matches[matches] = is_candidate(left[matches], right[matches])
            for pair in np.flatnonzero(matches):
                overlap = np.intersect1d(
                    sets[left[pair]], sets[right[pair]], assume_unique=True
                )
                matches[pair] = meets_similarity(len(overlap), total_sizes[pair])
            return matches

        return is_match


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and that document is kept. A null
    text, or one without words, has no shingles and no matches. Rows that share an id are treated as
    one document with the matches of all its texts. A row with a null id is never matched and is
    kept with a null component.
    """
    texts = select_texts(docs)
    signatures = materialize(_compute_signatures(texts, minhash), "signatures")
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    by_digest = eligible.groupBy("set_digest")
    distinct_sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
    )

    prefixes = materialize(
        _build_prefix_groups(distinct_sets, signatures.count(), minhash), "prefixes"
    )
    postings = prefixes.withColumn("load", lit(1 / minhash.cell_size))
    sizes = eligible.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    clusters = link_within_groups(postings, minhash.colliding).join(sizes, "doc_id")
    candidates = materialize(
        _with_shingle_sets(texts, clusters, minhash), "candidate-sets"
    )
    verified_edges = link_within_groups(candidates, minhash.confirmed)

    canonical = by_digest.agg(
        F.min("doc_id").alias("component"), count("*").alias("copies")
    )
    duplicates = salted_join(
        eligible, canonical.filter("copies > 1"), "set_digest", "doc_id"
    )
    labels = components(
        verified_edges.unionByName(duplicates.select("doc_id", "component"))
    )
    component = coalesce("component", "doc_id")
    return signatures.join(labels, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row of `docs` per component, with all columns. Rows with a null id are all kept."""
    canonical = find_near_duplicates(docs, minhash).filter(
        "kept AND doc_id IS NOT NULL"
    )
    return semi_join_deduplicated(docs, canonical, doc_id=doc_id()).union(
        docs.filter(col("doc_id").isNull())
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute_signature = minhash.signer()
        for batch in split_text_batches(batches):
            sets = [
                minhash.shingles(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "signature": [
                        compute_signature(shingles).tobytes() for shingles in sets
                    ],
                }
            )

    schema = "doc_id long, n_shingles long, set_digest binary, signature binary"
    return texts.mapInArrow(hash_partition, schema)


def _build_prefix_groups(
    signatures: DataFrame, max_docs: int, minhash: MinHash
) -> DataFrame:
    """Return each document's `sketch` and `groups`, its non-singleton prefix posting lists."""
    num_bundles = compute_bundle_count(
        signatures.sparkSession, 16 * minhash.coordinates * max_docs
    )
    bundle = pmod(xxhash64("set_digest"), lit(num_bundles)).cast("int").alias("bundle")
    bundles = Bundles(signatures.select(bundle, "doc_id", "signature"), num_bundles)
    prefix_length = minhash.coordinates - minhash.match_threshold + 1

    def compute_list_ids(rows: pa.Table) -> np.ndarray:
        return mix(_unpack_matrix(rows["signature"]), np.arange(minhash.coordinates))

    def count_local_postings(rows: pa.Table) -> pa.Table:
        list_ids, lengths = np.unique(compute_list_ids(rows), return_counts=True)
        # Range-partition by list id so that the replies come back in ascending list id order.
        shards = ((list_ids >> 32) * num_bundles >> 32).astype(np.int32)
        partial_counts = np.asarray(
            np.rec.fromarrays([list_ids, lengths], dtype=_LIST_LENGTH_DTYPE)
        )
        return scatter(get_group_id(rows), shards, partial_counts)

    def merge_counts(messages: pa.Table) -> pa.Table:
        senders, partial_counts = gather(messages, _LIST_LENGTH_DTYPE)
        _, inverse = np.unique(partial_counts["list"], return_inverse=True)
        lengths = np.bincount(inverse, partial_counts["length"]).astype(np.int64)
        return scatter(get_group_id(messages), senders, lengths[inverse])

    def select_prefixes(rows: pa.Table, replies: pa.Table) -> pa.Table:
        list_ids = compute_list_ids(rows)
        _, inverse = np.unique(list_ids.ravel(), return_inverse=True)
        lengths = gather(replies, np.int64)[1][inverse].reshape(list_ids.shape)
        shortest = np.argsort(lengths, axis=1, kind="stable")[:, :prefix_length]
        list_ids, lengths = (
            np.take_along_axis(matrix, shortest, axis=1)
            for matrix in (list_ids, lengths)
        )
        is_shared = lengths > 1
        fields = [
            list_ids[is_shared].view(np.int64),
            -(-lengths[is_shared] // minhash.cell_size),
        ]
        groups = build_list_array(
            is_shared.sum(axis=1),
            pa.StructArray.from_arrays(fields, type=_POSTING_TYPE),
        )
        sketches = [
            _build_sketch(signature) for signature in _unpack_matrix(rows["signature"])
        ]
        return pa.table([rows["doc_id"], sketches, groups], schema=_PREFIX_SCHEMA)

    return bundles.receive(
        reply_to_messages(bundles.ask(count_local_postings), merge_counts),
        select_prefixes,
        _PREFIX_SCHEMA,
    )


def _with_shingle_sets(
    texts: DataFrame, clusters: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the full `shingles` of each clustered document, with its cluster as its only group."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compute_signature = minhash.signer()
        for batch in split_text_batches(batches):
            sets = [
                minhash.shingles(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "group": batch["component"],
                    "sketch": [
                        _build_sketch(compute_signature(shingles)) for shingles in sets
                    ],
                    "shingles": [shingles.tobytes() for shingles in sets],
                    "cells": batch["cells"],
                }
            )

    def estimate_load(n_shingles: Column) -> Column:
        slots = greatest(n_shingles / _SHINGLES_PER_MEMBER, lit(1.0))
        return least(slots / minhash.cell_size, lit(0.5))

    num_cells = ceil(F.sum(estimate_load(col("n_shingles")))).alias("cells")
    cell_counts = clusters.groupBy("component").agg(num_cells)
    members = salted_join(
        clusters.select("doc_id", "component"), cell_counts, "component", "doc_id"
    )
    schema = "doc_id long, group long, sketch binary, shingles binary, cells long"
    shingled = texts.join(members, "doc_id").mapInArrow(shingle_partition, schema)
    return shingled.filter(length("shingles") > 0).select(
        "doc_id",
        "sketch",
        "shingles",
        estimate_load(length("shingles") / 8).alias("load"),
        array(struct("group", "cells")).alias("groups"),
    )


def _build_sketch(signature: np.ndarray) -> bytes:
    """Pack a four-bit hash of each signature coordinate into bytes."""
    nibbles = (mix(signature, np.arange(len(signature))) & 15).astype(np.uint8)
    return (nibbles[::2] << 4 | nibbles[1::2]).tobytes()


def _unpack_matrix(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint64).reshape(
        len(packed), -1
    )
