"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

MLlib runs inference one document at a time, which dominates training time. Here each task runs
vectorized NumPy inference on blocks of documents, and Spark aggregates the counts by term. Priors,
learning rates and random draws match MLlib's `LDA`, so the same seed gives the same topics in both.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from jobmart.functions.expressions import aliased_exprs
from jobmart.models.features import active_feature_indices

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.51

_START_SHAPE = 100.0
_TOLERANCE = 1e-3
_TERMS_AT_ONCE = 1 << 15
_BYTES_POOLED = 16 << 20


def topic_mixes(vectors: DataFrame, topics: int, passes: int, seed: int) -> DataFrame:
    """Fit LDA on sparse binary `features` and replace that column with the topic mixture `mix`.

    Each pass reads all rows and resamples them with replacement, so pass a table or a checkpoint.
    """
    spark = vectors.sparkSession
    documents = vectors.select(
        active_feature_indices("features").alias("slots"),
        *aliased_exprs(part="spark_partition_id()", id="monotonically_increasing_id()"),
    )
    num_partitions = documents.rdd.getNumPartitions()
    initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(vectors.limit(1))
    counts = initial_model.topicsMatrix().toArray()

    # Skip the first random value, which MLlib used to seed the initial topics.
    rng, step = spark._jvm.java.util.Random(seed), 0
    rng.nextLong()
    for _ in range(passes):
        batch = documents.sample(True, 1.0, rng.nextLong())
        if batch.isEmpty():
            continue
        step, base_seed = step + 1, rng.nextLong()
        initial_mixes = np.array(
            [
                _initial_topic_mix(spark, topics, base_seed + partition_id)
                for partition_id in range(num_partitions)
            ]
        )
        learning_rate = (LEARNING_OFFSET + step) ** -LEARNING_DECAY
        counts = (1 - learning_rate) * counts + learning_rate * (
            _expected_counts(batch, counts, initial_mixes) + 1 / topics
        )

    broadcast_weights = spark.sparkContext.broadcast(_term_weights(counts))
    initial_mix = _initial_topic_mix(
        spark, topics, initial_model._java_obj.oldLocalModel().seed()
    )

    def infer(slots: pa.Array) -> pa.Array:
        mixes = _infer_topic_mixes(
            slots, broadcast_weights.value, np.tile(initial_mix, (len(slots), 1))
        )
        mixes /= mixes.sum(1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(slots) + 1) * topics, mixes.ravel()
        )

    mix = arrow_udf(infer, "array<double>")(active_feature_indices("features"))
    return vectors.withColumn("mix", mix).drop("features")


def _initial_topic_mix(spark: SparkSession, topics: int, seed: int) -> list[float]:
    """Sample a near-uniform topic mixture to initialise inference."""
    distributions = spark._jvm.breeze.stats.distributions
    rand_basis = distributions.RandBasis(
        spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    )
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_ints[0], seed_ints[1] = np.array([seed], ">i8").view(">i4").tolist()
    rand_basis.generator().setSeed(seed_ints)
    gamma = distributions.Gamma(_START_SHAPE, 1 / _START_SHAPE, rand_basis)
    return [gamma.draw() for _ in range(topics)]


def _expected_counts(
    documents: DataFrame, counts: np.ndarray, initial_mixes: np.ndarray
) -> np.ndarray:
    """Compute the expected term-topic counts in `documents` given the current `counts` (E-step)."""
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(
        _term_weights(counts)
    )
    topic_columns = [f"topic_{topic}" for topic in range(counts.shape[1])]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_weights.value.shape[::-1])
        for batch in _coalesce_batches(batches):
            _, first_indices, sample_counts = np.unique(
                batch["id"], return_index=True, return_counts=True
            )
            unique_docs = batch["slots"].take(first_indices)
            mixes = _infer_topic_mixes(
                unique_docs,
                broadcast_weights.value,
                initial_mixes[batch["part"].to_numpy()[first_indices]],
            )
            for rows, terms in _bucket_by_length(unique_docs):
                topic_weights = _exp_digamma(mixes[rows])
                scaled_counts = (
                    _inverse_likelihoods(
                        _gather_term_weights(terms, broadcast_weights.value),
                        topic_weights,
                    )
                    * sample_counts[rows, None]
                )
                for topic_sums, topic_weight in zip(sums, topic_weights.T):
                    np.add.at(
                        topic_sums,
                        terms.ravel(),
                        (scaled_counts * topic_weight[:, None]).ravel(),
                    )
        active_terms = np.flatnonzero(sums[:, :-1].any(0))
        yield pa.record_batch(
            [
                active_terms,
                *sums[:, active_terms] * broadcast_weights.value[active_terms].T,
            ],
            names=["slot", *topic_columns],
        )

    schema = ", ".join(["slot long", *(f"{name} double" for name in topic_columns)])
    try:
        totals = (
            documents.mapInArrow(compute_partial_counts, schema)
            .groupBy("slot")
            .sum(*topic_columns)
            .toArrow()
        )
    finally:
        broadcast_weights.destroy()
    slots, *counts_by_topic = (column.to_numpy() for column in totals.columns)
    expected = np.zeros(counts.shape)
    expected[slots] = np.column_stack(counts_by_topic)
    return expected


def _term_weights(counts: np.ndarray) -> np.ndarray:
    """Compute the term-topic weight matrix, with a trailing zero row for the padding index."""
    weights = np.zeros((len(counts) + 1, counts.shape[1]))
    for topic, topic_counts in enumerate(counts.T):
        weights[:-1, topic] = _exp_digamma(topic_counts) / _exp_digamma(
            topic_counts.sum(keepdims=True)
        )
    return weights


def _gather_term_weights(terms: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Look up the weights for a block's terms, with shape (documents, topics, terms)."""
    return term_weights.take(terms, 0).swapaxes(1, 2)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about `_BYTES_POOLED` bytes, since larger batches give fuller blocks."""
    for first_batch in batches:
        buffer = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _BYTES_POOLED
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _bucket_by_length(slots: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of similar-length documents as (row indices, term matrix padded with -1)."""
    lengths = slots.value_lengths().to_numpy()
    terms = np.append(slots.flatten().to_numpy(), -1)
    offsets = lengths.cumsum() - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        positions = np.arange(max(lengths[pending[0]], 1))
        rows = pending[: max(_TERMS_AT_ONCE // len(positions), 1)]
        pending = pending[len(rows) :]
        yield rows, terms[
            np.where(
                positions < lengths[rows, None], offsets[rows, None] + positions, -1
            )
        ]


def _infer_topic_mixes(
    slots: pa.Array, term_weights: np.ndarray, initial_mixes: np.ndarray
) -> np.ndarray:
    """Update each document's topic mixture until it converges.

    A few documents need far more iterations than the rest. Unconverged documents are repeatedly
    regrouped into new blocks so that stragglers don't keep a whole block iterating.
    """
    mixes = initial_mixes.copy()
    unconverged = np.ones(len(initial_mixes), bool)
    while len(pending := np.flatnonzero(unconverged)):
        for block_indices, terms in _bucket_by_length(slots.take(pending)):
            rows = pending[block_indices]
            block_weights = np.ascontiguousarray(
                _gather_term_weights(terms, term_weights)
            )
            mixes[rows], unconverged[rows] = _update_until_half_converged(
                block_weights, mixes[rows]
            )
    return mixes


def _update_until_half_converged(
    block_weights: np.ndarray, mixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until at least half the block converges; return its mixtures and unconverged mask."""
    topics = mixes.shape[1]
    unconverged = np.ones(len(mixes), bool)
    uniform = np.full(topics, 1 / topics)
    while 2 * np.count_nonzero(unconverged) > len(mixes):
        topic_weights = _exp_digamma(mixes)
        updated = (
            topic_weights
            * (
                block_weights
                @ _inverse_likelihoods(block_weights, topic_weights)[:, :, None]
            )[:, :, 0]
            + 1 / topics
        )
        np.copyto(updated, mixes, where=~unconverged[:, None])
        mixes, unconverged = updated, np.abs(updated - mixes) @ uniform > _TOLERANCE
    return mixes, unconverged


def _inverse_likelihoods(
    block_weights: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Return the reciprocal of each term's likelihood under its document's topic weights."""
    likelihood = (topic_weights[:, None] @ block_weights)[:, 0]
    likelihood += 1e-100
    return np.reciprocal(likelihood, out=likelihood)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) using the asymptotic series at x + 6 and six recurrence steps in pairs."""
    shifted, pair_product = x + 6, x * (x + 5)
    inverse_square = 1 / (shifted * shifted)
    series = inverse_square * (-1 / 12)
    for coefficient in (691 / 32760, -1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12):
        series += coefficient
        series *= inverse_square
    series -= 0.5 / shifted + (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    return shifted * np.exp(series)
