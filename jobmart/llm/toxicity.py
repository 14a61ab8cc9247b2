"""Score toxicity categories with a chain of linear classifiers.

Each classifier takes the text features plus the probabilities predicted by the preceding
classifiers. Training uses out-of-fold probabilities, so each classifier learns how reliable the
upstream predictions are on unseen texts.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    col,
    lit,
    xxhash64,
    zip_with,
)

from jobmart.llm.arrays import (
    Vocabulary,
    build_list_array,
    mix,
    hash_for_bucketing,
    find_run_starts,
    split_text_batches,
)
from jobmart.llm.corpus import doc_id, text_or_empty, select_texts
from jobmart.llm.lasso import LinearModel, Presence, fit_lasso, sigmoid
from jobmart.operators.dedup import keep_first_per_key
from jobmart.operators.shaping import with_column_no_pushdown

_FEATURE_BITS = 22
_TWIN = 1
_STEM_LENGTHS = (4, 5, 6, 7)
_PUNCTUATION = string.punctuation + "‘’“”«»„¡¿…–—"


class CategoryClassifier(NamedTuple):
    """The model and decision threshold for one category."""

    category: str
    model: LinearModel
    threshold: float


def train_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = 10_000,
    folds: int = 3,
    penalty: float = 1.0,
    seed: int = 0,
) -> list[CategoryClassifier]:
    """Train one classifier per category. `labels` has `doc_id` and a 0/1 column for each category.

    Training uses the full text of a seeded sample of at most `max_training_rows` labelled
    documents. A null label excludes the document from that category, and conflicting labels
    resolve to 1. Each threshold minimises the out-of-fold error count. A category with no positive
    examples never flags a document.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    features, label_matrix = _training_sample(
        docs, labels, categories, max_training_rows, seed
    )
    fold_ids = np.arange(features.size) % folds
    upstream_probs = np.empty((features.size, 0))
    chain = []
    for category, targets in zip(categories, label_matrix.T):
        has_label = ~np.isnan(targets)
        oof_log_odds = np.zeros(features.size)
        for fold in range(folds):
            model = fit_lasso(
                features,
                upstream_probs,
                targets,
                has_label & (fold_ids != fold),
                penalty,
            )
            oof_log_odds = np.where(
                fold_ids == fold, model.log_odds(features, upstream_probs), oof_log_odds
            )
        model = fit_lasso(features, upstream_probs, targets, has_label, penalty)
        chain.append(
            CategoryClassifier(
                category,
                model,
                _best_threshold(oof_log_odds[has_label], targets[has_label]),
            )
        )
        upstream_probs = np.column_stack([upstream_probs, sigmoid(oof_log_odds)])
    return chain


def score_toxicity(docs: DataFrame, chain: Sequence[CategoryClassifier]) -> DataFrame:
    """Return each document's `doc_id` with a `CATEGORY_score` and a `CATEGORY` flag per category.

    Scores the full text without a shuffle. Null or empty text is scored as having no text features.
    """
    scored = with_column_no_pushdown(
        select_texts(docs), "scores", _predict_probabilities(chain)
    )
    columns = []
    for index, classifier in enumerate(chain):
        score = col("scores")[index]
        columns.append(score.alias(f"{classifier.category}_score"))
        columns.append((score > classifier.threshold).alias(classifier.category))
    return scored.select("doc_id", *columns)


def drop_toxic(
    docs: DataFrame, chain: Sequence[CategoryClassifier], categories: Sequence[str]
) -> DataFrame:
    """Drop rows that `score_toxicity` flags in any of `categories`, leaving the rest unchanged."""
    if unknown := set(categories) - {classifier.category for classifier in chain}:
        raise ValueError(f"the chain has no link for {sorted(unknown)}")
    thresholds = [
        classifier.threshold if classifier.category in categories else 1.0
        for classifier in chain
    ]
    within_threshold = zip_with(
        _predict_probabilities(chain),
        lit(thresholds),
        lambda score, threshold: score <= threshold,
    )
    return docs.filter(array_min(within_threshold))


def _predict_probabilities(chain: Sequence[CategoryClassifier]) -> Column:
    model_features = np.concatenate([classifier.model.features for classifier in chain])

    def predict(texts: pa.Array) -> pa.Array:
        results = [np.empty(0)]
        for batch in split_text_batches([pa.record_batch([texts], ["text"])]):
            features = _extract_features(batch["text"], model_features)
            scores = np.empty((features.size, 0))
            for classifier in chain:
                scores = np.column_stack(
                    [scores, sigmoid(classifier.model.log_odds(features, scores))]
                )
            results.append(scores.ravel())
        return build_list_array(
            np.full(len(texts), len(chain)), np.concatenate(results)
        )

    return arrow_udf(predict, "array<double>")(text_or_empty())


def _extract_features(
    texts: pa.Array, allowed_features: np.ndarray | None = None
) -> Presence:
    """Hash each word, its stems and its last character, optionally filtering by `allowed_features`.

    Stems generalise across word forms, and last characters capture writing style. A feature that
    repeats within a text also sets a paired feature whose index differs by one bit, which helps
    distinguish abuse from a passing mention.
    """
    words = Vocabulary.of(pc.ascii_split_whitespace(texts))
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    feature_specs = [
        (0, normalized, 1),
        (1, pc.utf8_slice_codeunits(words.distinct, -1), 1),
    ]
    feature_specs += [
        (2, pc.utf8_slice_codeunits(normalized, 0, length), length)
        for length in _STEM_LENGTHS
    ]
    rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets)) << _FEATURE_BITS
    pairs = []
    for feature_type, tokens, min_length in feature_specs:
        features = (
            mix(hash_for_bucketing(tokens), feature_type) >> (64 - _FEATURE_BITS)
        ).astype(np.int64)
        is_eligible = pc.utf8_length(tokens).to_numpy() >= min_length
        if allowed_features is not None:
            is_eligible &= np.isin(
                features | _TWIN, allowed_features | _TWIN, kind="table"
            )
        token_mask = is_eligible[words.codes]
        pairs.append(rows[token_mask] | features[words.codes[token_mask]])
    pairs = np.sort(np.concatenate(pairs))
    run_starts = find_run_starts(pairs)
    repeated_starts = run_starts[np.diff(run_starts, append=len(pairs)) > 1]
    pairs = np.sort(np.concatenate([pairs[run_starts], pairs[repeated_starts] ^ _TWIN]))
    rows, features = np.divmod(pairs[find_run_starts(pairs)], 1 << _FEATURE_BITS)
    return Presence(rows, features.astype(np.int32), len(texts))


def _training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    seed: int,
) -> tuple[Presence, np.ndarray]:
    """Return the features and labels (NaN for null) of the sampled texts, in a seeded order."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            presence = _extract_features(batch["text"])
            features = build_list_array(
                np.bincount(presence.rows, minlength=presence.size), presence.features
            )
            yield batch.select(["draw", "truth"]).append_column("features", features)

    texts = select_texts(docs)
    label_array = array(
        *(F.max(col(name).cast("boolean")).cast("double") for name in categories)
    )
    sampled_labels = (
        labels.groupBy(doc_id())
        .agg(label_array.alias("truth"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    labelled = keep_first_per_key(
        texts.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"]
    )
    schema = "draw long, truth array<double>, features array<int>"
    sample = labelled.mapInArrow(featurize, schema).toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    ranks = np.argsort(order).astype(np.min_scalar_type(max_rows))
    rows = np.repeat(ranks, pc.list_value_length(sample["features"]).to_numpy())
    features, targets = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "truth")
    )
    return (
        Presence(rows, features, len(sample)),
        targets.reshape(-1, len(categories))[order],
    )


def _best_threshold(log_odds: np.ndarray, labels: np.ndarray) -> float:
    """Return the threshold with the fewest errors, preferring 0.5; 1.0 if no label is positive."""
    if not labels.any():
        return 1.0
    unique_scores, score_indices = np.unique(log_odds, return_inverse=True)
    false_negatives = np.cumsum(np.bincount(score_indices, labels))
    true_negatives = np.cumsum(np.bincount(score_indices, 1 - labels))
    errors = (false_negatives + true_negatives[-1] - true_negatives)[:-1]
    if not len(errors) or errors.min() >= np.sum((log_odds > 0) != labels):
        return 0.5
    best_index = errors.argmin()
    return float(sigmoid(unique_scores[best_index : best_index + 2].mean()))
