"""Linear models fitted from the moments of the training data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions.values import quoted
from skylag.operators.moments import Moments

# Directions with less than this fraction of the feature variance are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-12
# A squared error below this fraction of its cancelling terms is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-14
_MAX_SWEEPS = 200_000


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``label`` as the intercept plus the weighted sum of the features.

    A model fitted on an empty dataset has no intercept; its predictions and errors are null.
    """

    label: str
    intercept: float | None
    weights: dict[str, float]

    @property
    def is_fitted(self) -> bool:
        return self.intercept is not None

    def prediction(self) -> Column:
        return F.expr(self.prediction_sql())

    def prediction_sql(self) -> str:
        if not self.is_fitted:
            return "double(NULL)"
        terms = (
            f"{weight!r}D * {quoted(feature)}"
            for feature, weight in self.weights.items()
            if weight
        )
        return " + ".join([f"{self.intercept!r}D", *terms])

    def coefficients(self) -> list[tuple[str, float | None]]:
        """Return the intercept and the weights as (name, value) pairs."""
        terms = [("intercept", self.intercept), *self.weights.items()]
        return [(term, value if self.is_fitted else None) for term, value in terms]

    def mse(self, moments: Moments) -> float | None:
        """Compute the mean squared error from ``moments``, without another pass over the data."""
        if not (self.is_fitted and moments.n):
            return None
        error_weights = {
            **{feature: weight for feature, weight in self.weights.items() if weight},
            self.label: -1.0,
        }
        moments = moments.select(list(error_weights))
        weights = np.array(list(error_weights.values()))
        bias = self.intercept + moments.mean @ weights
        mse = weights @ moments.scatter @ weights / moments.n + bias**2
        is_noise = (
            mse
            <= _NOISE_TOLERANCE
            * (np.abs(weights) @ np.abs(moments.scatter) @ np.abs(weights))
            / moments.n
        )
        return 0.0 if is_noise else float(mse)

    def rmse(self, moments: Moments) -> float | None:
        mse = self.mse(moments)
        return None if mse is None else math.sqrt(mse)

    def r2(self, moments: Moments) -> float | None:
        """Return the explained fraction of the label variance in ``moments``, or ``None`` for a constant label."""
        mse = self.mse(moments)
        if mse is None or not moments.varies(self.label):
            return None
        return 1 - mse * moments.n / moments.squares_of(self.label)

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "LinearModel":
        return cls(**data)


def fit_least_squares(
    train: Moments, label: str, features: Sequence[str], ridge: float = 0.0
) -> LinearModel:
    """Minimise the mean squared error plus ``ridge`` times the squared standardised weights.

    Features are standardised by their population standard deviation and the intercept is not penalised.
    Constant features get zero weight; collinear features share weight according to the minimum-norm solution.
    """

    def solve(covariance: np.ndarray, label_covariance: np.ndarray) -> np.ndarray:
        penalised = covariance + ridge * np.eye(len(covariance))
        return np.linalg.lstsq(
            penalised, label_covariance, rcond=COLLINEARITY_TOLERANCE
        )[0]

    return _fit_standardised(train, label, features, train.n, solve)


def fit_elastic_net(
    train: Moments, label: str, features: Sequence[str], l1: float, l2: float
) -> LinearModel:
    """Minimise half the mean squared error plus ``l1 * sum(|w|) + l2 * sum(w ** 2)``.

    The penalties apply to the weights of the features standardised by their sample standard deviation.
    Uses cyclic coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """

    def solve(covariance: np.ndarray, label_covariance: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(label_covariance))
        for _ in range(_MAX_SWEEPS):
            previous_weights = weights.copy()
            for i, row in enumerate(covariance):
                residual_cov = label_covariance[i] - row @ weights + row[i] * weights[i]
                weights[i] = (
                    np.sign(residual_cov)
                    * max(abs(residual_cov) - l1, 0.0)
                    / (row[i] + 2 * l2)
                )
            if np.allclose(weights, previous_weights, rtol=1e-13, atol=1e-13):
                return weights
        raise ArithmeticError(
            "The elastic net did not converge; raise its squared penalty"
        )

    return _fit_standardised(train, label, features, train.n - 1, solve)


def _fit_standardised(
    train: Moments,
    label: str,
    features: Sequence[str],
    variance_divisor: int,
    solve: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> LinearModel:
    """Run ``solve`` on the standardised non-constant features and convert the weights back to the original scale."""
    weights = dict.fromkeys(features, 0.0)
    if not train.n:
        return LinearModel(label, None, weights)
    non_constant = [feature for feature in features if train.varies(feature)]
    if non_constant and train.varies(label):
        scatter = train.select([*non_constant, label]).scatter
        stddev = np.sqrt(np.diag(scatter)[:-1] / variance_divisor)
        covariance = scatter[:-1, :-1] / np.outer(stddev, stddev) / train.n
        solution = solve(covariance, scatter[:-1, -1] / stddev / train.n) / stddev
        weights.update(zip(non_constant, solution.tolist()))
    mean_contribution = sum(
        weights[feature] * train.mean_of(feature) for feature in non_constant
    )
    return LinearModel(label, train.mean_of(label) - mean_contribution, weights)
