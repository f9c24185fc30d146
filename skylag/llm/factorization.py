"""A second-order factorization machine for binary classification on sparse features (Rendle, 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from skylag.llm.batches import ranges
from skylag.llm.labelled import prior_log_odds, sigmoid

_BATCH_ROWS = 512
_LEARNING_RATE = 0.1
_FACTOR_INIT_SCALE = 0.05


class SparseRows(NamedTuple):
    """A sparse matrix of ``n_rows`` rows in COO format, sorted by ``row`` and then by ``slot`` (the feature index)."""

    n_rows: int
    row: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def take(self, indices: np.ndarray) -> "SparseRows":
        offsets = self.bounds()
        row, entries = ranges(offsets[indices], offsets[indices + 1] - offsets[indices])
        return SparseRows(len(indices), row, self.slot[entries], self.value[entries])


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear weight and a latent factor vector per feature. Factor dot products weight the pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, row_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients of the weighted log loss with respect to the bias, weights and factors."""
        log_odds, factor_sums = self._forward(rows)
        errors = (sigmoid(log_odds) - labels) * row_weights

        def sum_by_feature(per_row: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.slot, per_row[rows.row] * values, len(self.weights))

        factor_gradients = (
            -self.factors * sum_by_feature(errors, rows.value**2)[:, None]
        )
        for factor_idx, factor_sum in enumerate(factor_sums):
            factor_gradients[:, factor_idx] += sum_by_feature(
                errors * factor_sum, rows.value
            )
        return (
            errors.sum(keepdims=True),
            sum_by_feature(errors, rows.value),
            factor_gradients,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the log-odds and per-row factor sums. The pairwise term is (square of sum - sum of squares) / 2."""
        factor_sums = [
            np.bincount(rows.row, factor[rows.slot] * rows.value, rows.n_rows)
            for factor in self.factors.T
        ]
        unary_terms = (
            self.weights[rows.slot]
            - 0.5 * (self.factors**2).sum(axis=1)[rows.slot] * rows.value
        )
        return (
            self.bias
            + np.bincount(rows.row, unary_terms * rows.value, rows.n_rows)
            + sum(s**2 for s in factor_sums) / 2,
            factor_sums,
        )


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    row_weights: np.ndarray,
    n_features: int,
    n_factors: int,
    penalty: float,
    n_steps: int = 1200,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the weighted log loss plus ``penalty`` times the sum of absolute weights and factor vector norms.

    Uses Adam on random mini-batches with linear learning rate decay. The L1 and group lasso penalties
    suppress the many terms that occur in a few positive rows only by chance.
    """
    rng = np.random.default_rng(seed)
    bias = np.array([prior_log_odds(labels, row_weights)])
    weights = np.zeros(n_features)
    factors = rng.normal(0, _FACTOR_INIT_SCALE, (n_features, n_factors))
    parameters = (bias, weights, factors)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    batch_indices = np.array_split(
        rng.permutation(rows.n_rows), rows.n_rows // _BATCH_ROWS + 1
    )
    batches = [
        (rows.take(idx), labels[idx], row_weights[idx] / row_weights[idx].sum())
        for idx in batch_indices
    ]
    for step in range(1, n_steps + 1 if len(rows.row) else 0):
        gradients = FactorizationMachine(bias[0], weights, factors).gradients(
            *batches[step % len(batches)]
        )
        norms = (
            np.inf,
            np.abs(weights) + 1e-12,
            np.linalg.norm(factors, axis=1, keepdims=True) + 1e-12,
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, norm, (first_moment, second_moment) in zip(
            parameters, gradients, norms, moments
        ):
            gradient = gradient + penalty * param / norm
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
    return FactorizationMachine(float(bias[0]), weights, factors)


def score_feature_interactions(
    rows: SparseRows, errors: np.ndarray, n_features: int, variance_smoothing: float
) -> np.ndarray:
    """Return each feature's highest score test statistic for an interaction with another feature.

    Over the rows containing both features, the statistic is ``sum(errors)**2 / (sum(errors**2) + variance_smoothing)``.
    Features are processed one at a time, so the full set of pairs is never materialised.
    """
    best_scores = np.zeros(n_features)
    row_ends = rows.bounds()[1:]
    by_slot = np.argsort(rows.slot, kind="stable")
    for slot, entries in enumerate(
        np.split(by_slot, np.cumsum(np.bincount(rows.slot)))[:-1]
    ):
        feature_rows = rows.row[entries]
        row_idx, later_entries = ranges(
            entries + 1, row_ends[feature_rows] - entries - 1
        )
        other_slots, pair_errors = (
            rows.slot[later_entries],
            errors[feature_rows][row_idx],
        )
        error_sum, variance = (
            np.bincount(other_slots, terms, n_features)
            for terms in (pair_errors, pair_errors**2)
        )
        scores = error_sum**2 / (variance + variance_smoothing)
        scores[slot] = scores.max()
        best_scores = np.maximum(best_scores, scores)
    return best_scores
