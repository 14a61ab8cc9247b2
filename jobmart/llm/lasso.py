"""Sparse logistic regression on a bounded sample, used for each model in a classifier chain."""

from typing import NamedTuple

import numpy as np

_RIDGE_PENALTY = 0.01
_MAX_NEW_FEATURES_PER_ROUND = 32
_MIN_ENTRY_Z_SCORE = 3.0
_MAX_NEWTON_STEPS = 50
_PAIR_BATCH_SIZE = 1 << 18


class Presence(NamedTuple):
    """A sparse binary feature matrix for `size` texts, as distinct (`rows`, `features`) pairs."""

    rows: np.ndarray
    features: np.ndarray
    size: int

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return a dense 0/1 matrix with one column per feature. `features` must be ascending."""
        matrix = np.zeros((self.size, len(features)))
        subset = self.only(features)
        matrix[subset.rows, subset.features] = 1
        return matrix

    def only(self, features: np.ndarray) -> "Presence":
        """Filter to the given ascending `features` and reindex them from 0."""
        index_map = np.full(features.max(initial=0) + 2, -1, np.int32)
        index_map[features] = np.arange(len(features))
        rows, reindexed = [], []
        for batch in self._parts():
            new_indices = index_map.take(self.features[batch], mode="clip")
            rows.append(self.rows[batch][new_indices >= 0])
            reindexed.append(new_indices[new_indices >= 0])
        return Presence(np.concatenate(rows), np.concatenate(reindexed), self.size)

    def sums(self, row_values: np.ndarray) -> np.ndarray:
        """For each feature, sum `row_values` over the texts that contain it."""
        totals = np.zeros(self.features.max(initial=-1) + 1)
        for batch in self._parts():
            np.add.at(totals, self.features[batch], row_values[self.rows[batch]])
        return totals

    def _parts(self) -> list[slice]:
        starts = range(0, len(self.rows) + 1, _PAIR_BATCH_SIZE)
        return [slice(start, start + _PAIR_BATCH_SIZE) for start in starts]


class LinearModel(NamedTuple):
    """A linear model with `weights` ordered as intercept, dense inputs, then ascending `features`."""

    features: np.ndarray
    weights: np.ndarray

    def log_odds(self, presence: Presence, dense_inputs: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each text."""
        design = np.hstack([dense_inputs, presence.columns(self.features)])
        return self.weights[0] + (design * self.weights[1:]).sum(axis=1)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_lasso(
    presence: Presence,
    dense_inputs: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit a model on the rows in `train_mask`, with an L1 `penalty` on the sparse feature weights.

    These weights are non-negative, so padding a text with benign words cannot lower its score.
    Any feature can enter the active set: each round adds features whose negative loss gradient
    exceeds the penalty by a statistically significant margin, until none remain.
    """
    dense = np.hstack([np.ones((presence.size, 1)), dense_inputs])
    num_dense = dense.shape[1]
    features = np.empty(0, np.int64)
    design = dense
    weights = np.zeros(num_dense)
    targets = np.where(train_mask, labels, 0.0)

    # A feature's negative gradient is at most its positive row count, which prunes most features.
    candidates = np.flatnonzero(presence.sums(targets) > penalty)
    candidate_matrix = presence.only(candidates)
    is_eligible = np.ones(len(candidates), bool)

    while True:
        weights = _run_projected_newton(
            design[train_mask], targets[train_mask], weights, num_dense, penalty
        )
        is_active = np.concatenate([np.ones(num_dense, bool), weights[num_dense:] > 0])
        features = features[is_active[num_dense:]]
        design = design[:, is_active]
        weights = weights[is_active]
        probs = sigmoid(design @ weights) * train_mask
        neg_gradient = candidate_matrix.sums(targets - probs)
        variance = candidate_matrix.sums(probs * (1 - probs))
        margin = (
            neg_gradient - penalty - _MIN_ENTRY_Z_SCORE * np.sqrt(variance)
        ) * is_eligible
        top_candidates = np.argsort(-margin, kind="stable")[
            :_MAX_NEW_FEATURES_PER_ROUND
        ]
        selected = np.sort(top_candidates[margin[top_candidates] > 0])
        if not len(selected):
            order = np.argsort(features)
            return LinearModel(
                features[order],
                np.append(weights[:num_dense], weights[num_dense:][order]),
            )
        is_eligible[selected] = False
        features = np.append(features, candidates[selected])
        design = np.hstack([design, candidate_matrix.columns(selected)])
        weights = np.append(weights, np.zeros(len(selected)))


def _run_projected_newton(
    design: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    num_dense: int,
    penalty: float,
) -> np.ndarray:
    """Minimize the regularized log loss with projected Newton steps.

    All but the first `num_dense` weights are L1-penalized and constrained to be non-negative.
    """
    is_constrained = np.arange(len(weights)) >= num_dense
    lower_bounds = np.where(is_constrained, 0, -np.inf)

    def compute_loss(trial_weights: np.ndarray) -> float:
        logits = design @ trial_weights
        log_loss = np.sum(np.logaddexp(0, logits) - labels * logits)
        return (
            log_loss
            + penalty * trial_weights[is_constrained].sum()
            + _RIDGE_PENALTY * trial_weights @ trial_weights / 2
        )

    current_loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = (
            design.T @ (probs - labels)
            + penalty * is_constrained
            + _RIDGE_PENALTY * weights
        )
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = _compute_feasible_step(hessian, gradient, weights <= lower_bounds)
        for step_size in 0.5 ** np.arange(24):
            trial_weights = np.maximum(weights + step_size * step, lower_bounds)
            if (trial_loss := compute_loss(trial_weights)) < current_loss:
                break
        if current_loss - trial_loss < 1e-4:
            break
        weights, current_loss = trial_weights, trial_loss
    return weights


def _compute_feasible_step(
    hessian: np.ndarray, gradient: np.ndarray, at_bound: np.ndarray
) -> np.ndarray:
    """Compute the Newton step, holding fixed any weights at the bound that would go negative."""
    is_free = ~at_bound | (gradient < 0)
    while True:
        step = np.zeros(len(gradient))
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], -gradient[is_free]
        )
        violates_bound = at_bound & (step < 0)
        if not violates_bound.any():
            return step
        is_free &= ~violates_bound
