"""Tests that blockwise LDA inference matches MLlib's per-document inference."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array

from jobmart.models import dirichlet, topics
from jobmart.models.dirichlet import topic_mixes
from jobmart.models.features import build_hashing_tf
from jobmart.workspace import checkpoint
from tests.helpers import settings, table


def one_by_one(vectors, count, passes, seed):
    model = LDA(
        k=count,
        maxIter=passes,
        subsamplingRate=1.0,
        learningOffset=0.01,
        optimizeDocConcentration=False,
        seed=seed,
    ).fit(vectors)
    topic_distribution = vector_to_array("topicDistribution").alias("mix")
    return model.transform(vectors).select("advert", topic_distribution)


def generate_word_lists(num_docs):
    # Synthetic tokens drawn from three topics.
    rng = random.Random(15)
    samples = (rng.sample(range(30), rng.randint(1, 12)) for _ in range(num_docs))
    return [[f"t{n % 3}w{word}" for word in words] for n, words in enumerate(samples)]


@pytest.mark.parametrize("size", [1, 200])
def test_topic_distributions_match_mllib(spark, monkeypatch, size):
    monkeypatch.setattr("jobmart.models.dirichlet._TERMS_AT_ONCE", 100)
    docs_df = spark.createDataFrame(
        enumerate(generate_word_lists(size)), "advert int, terms array<string>"
    )
    vectors = checkpoint(
        build_hashing_tf(90, 1024).transform(docs_df.repartition(3)).drop("terms")
    )
    actual, expected = (
        [row.mix for row in sorted(fit(vectors, 4, 5, 1).collect())]
        for fit in (topic_mixes, one_by_one)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_top_term_weights_match_without_mllib_iterations(spark, monkeypatch):
    rows = [
        {"record_id": n, "job_id": str(n), "job_description": " ".join(words)}
        for n, words in enumerate(generate_word_lists(200))
    ]
    jobs_df = table(spark, "job_records", rows)
    original_fit = LDA.fit

    def fit_term_weights():
        return {
            (t.topic, t.rank): t.weight
            for t in topics.fit_topics(jobs_df, 3).terms.collect()
        }

    def fit_expecting_zero_iterations(estimator, vectors):
        assert estimator.getMaxIter() == 0
        return original_fit(estimator, vectors)

    with monkeypatch.context() as patch:
        patch.setattr(LDA, "fit", fit_expecting_zero_iterations)
        actual = fit_term_weights()
    monkeypatch.setattr(topics, "topic_mixes", one_by_one)
    assert len(actual) == 30 and actual == pytest.approx(fit_term_weights(), rel=1e-6)


def hash_terms(spark, word_lists):
    docs_df = spark.createDataFrame(
        enumerate(word_lists), "advert int, terms array<string>"
    )
    return checkpoint(
        build_hashing_tf(90, 1024).transform(docs_df.coalesce(1)).drop("terms")
    )


def test_block_utilisation_stays_high_with_slowly_converging_documents(
    spark, monkeypatch
):
    # Synthetic tokens with no topic structure, so that some documents converge slowly.
    rng, block_size = random.Random(16), 50
    vectors = hash_terms(
        spark, [[f"w{n}" for n in rng.sample(range(90), 10)] for _ in range(3000)]
    )
    update_count, doc_count = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_exp_digamma = dirichlet._exp_digamma

    def exp_digamma_spy(params):
        if params.ndim == 2:
            update_count.add(1)
            doc_count.add(len(params))
        return original_exp_digamma(params)

    monkeypatch.setattr(dirichlet, "_TERMS_AT_ONCE", 10 * block_size)
    monkeypatch.setattr(dirichlet, "_exp_digamma", exp_digamma_spy)
    assert len(topic_mixes(vectors, 4, 1, 1).collect()) == 3000
    assert doc_count.value / update_count.value > 0.7 * block_size


def test_topic_distributions_are_independent_of_arrow_batch_buffering(
    spark, monkeypatch
):
    vectors = hash_terms(spark, generate_word_lists(200))
    expected = [row.mix for row in sorted(one_by_one(vectors, 4, 2, 1).collect())]
    monkeypatch.setattr(dirichlet, "_BYTES_POOLED", 2000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = [row.mix for row in sorted(topic_mixes(vectors, 4, 2, 1).collect())]
    np.testing.assert_allclose(actual, expected, atol=1e-7)
