"""Feature scoring and selection from precomputed moments."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from skylag.models.linear import LinearModel, fit_least_squares
from skylag.operators.moments import Moments

_PERFECT_FIT_TOLERANCE = 1e-14
_TIE_TOLERANCE = 1e-12


class FeatureScore(NamedTuple):
    """Univariate F-test result. All fields are ``None`` for a constant column; ``f_score`` is also ``None`` if infinite."""

    r: float | None
    f_score: float | None
    p_value: float | None


class CoefficientTest(NamedTuple):
    std_error: float | None
    t_value: float | None
    p_value: float | None


class PrincipalComponent(NamedTuple):
    eigenvalue: float
    loadings: list[float]


def f_test(moments: Moments, label: str, feature: str) -> FeatureScore:
    """Test whether the feature and the label are linearly related."""
    r = moments.correlation(feature, label)
    if r is None or moments.n < 3:
        return FeatureScore(None, None, None)
    unexplained = 1 - r * r
    if unexplained < _PERFECT_FIT_TOLERANCE:
        return FeatureScore(r, None, 0.0)
    return FeatureScore(
        r, r * r / unexplained * (moments.n - 2), correlation_p_value(r, moments.n - 2)
    )


def correlation_p_value(r: float, dof: int) -> float:
    """Return the two-sided p-value of correlation ``r``, assuming independent, normally distributed columns.

    This is the upper tail of F(1, dof). Under the null hypothesis, the angle ``asin(|r|)`` has
    a density proportional to ``cos(angle) ** (dof - 1)``, which is smooth enough for
    Gauss-Legendre quadrature at any sample size.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)
    upper_limit = min(math.pi / 2, 14 / math.sqrt(dof))

    def integrate_tail(lower_limit: float) -> float:
        half_width = max(upper_limit - lower_limit, 0.0) / 2
        angles = upper_limit - half_width * (nodes + 1)
        log_cosine = np.log1p(-2 * np.sin(angles / 2) ** 2)
        return half_width * float(weights @ np.exp((dof - 1) * log_cosine))

    return integrate_tail(math.asin(abs(r))) / integrate_tail(0.0)


def select_significant_features(
    moments: Moments, label: str, features: Sequence[str], alpha: float = 0.05
) -> list[str]:
    """Return the features with a p-value below ``alpha``, in input order, with no multiple-testing correction."""
    p_values = {
        feature: f_test(moments, label, feature).p_value for feature in features
    }
    return [
        feature
        for feature, p_value in p_values.items()
        if p_value is not None and p_value < alpha
    ]


def forward_selection(
    train: Moments, label: str, candidates: Sequence[str], min_gain: float = 1e-4
) -> Iterator[tuple[str, LinearModel]]:
    """Yield each added feature and the updated model while the relative drop in training RMSE exceeds ``min_gain``.

    Ties are broken by feature name.
    """
    selected: list[str] = []
    rmse = fit_least_squares(train, label, selected).rmse(train)
    while rmse and len(selected) < len(candidates):
        models = {
            name: fit_least_squares(train, label, [*selected, name])
            for name in sorted(set(candidates) - set(selected))
        }
        errors = {name: model.rmse(train) for name, model in models.items()}
        best = next(
            name
            for name, error in errors.items()
            if error <= min(errors.values()) * (1 + _TIE_TOLERANCE)
        )
        if errors[best] >= rmse * (1 - min_gain):
            return
        selected.append(best)
        rmse = errors[best]
        yield best, models[best]


def variance_inflation_factor(
    moments: Moments,
    feature: str,
    other_features: Sequence[str],
    tolerance: float = 1e-9,
) -> float | None:
    """Return 1 / (1 - R-squared) for the feature regressed on the others, or ``None`` if it is constant or collinear."""
    r2 = fit_least_squares(moments, feature, other_features).r2(moments)
    return None if r2 is None or 1 - r2 < tolerance else max(1.0, 1 / (1 - r2))


def principal_components(moments: Moments) -> list[PrincipalComponent]:
    """Return the correlation matrix's eigenvectors by descending eigenvalue, with the first non-zero loading positive."""
    if not all(moments.varies(column) for column in moments.columns):
        return []
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlations())
    components = []
    for eigenvalue, vector in zip(eigenvalues[::-1], eigenvectors.T[::-1]):
        vector = np.where(np.abs(vector) < _TIE_TOLERANCE, 0.0, vector)
        components.append(
            PrincipalComponent(
                max(float(eigenvalue), 0.0),
                (vector * np.sign(vector[vector != 0][0])).tolist(),
            )
        )
    return components


def coefficient_tests(train: Moments, model: LinearModel) -> dict[str, CoefficientTest]:
    """Run a t-test on the intercept and each weight of a least-squares model fitted on ``train``.

    Unlike :func:`f_test`, this tests each feature while controlling for the others. All results are
    ``None`` if the fit is not unique, or has no residual error or residual degrees of freedom.
    """
    features = list(model.weights)
    dof = train.n - len(features) - 1
    feature_moments = train.select(features)
    is_full_rank = all(
        variance_inflation_factor(train, name, [f for f in features if f != name])
        for name in features
    )
    if dof < 1 or not is_full_rank or not model.mse(train):
        return {
            term: CoefficientTest(None, None, None) for term, _ in model.coefficients()
        }
    norms = np.sqrt(np.diag(feature_moments.scatter))
    inverse_scatter = np.linalg.inv(feature_moments.correlations()) / np.outer(
        norms, norms
    )
    variances = np.append(
        1 / train.n + feature_moments.mean @ inverse_scatter @ feature_moments.mean,
        np.diag(inverse_scatter),
    )
    std_errors = np.sqrt(variances * model.mse(train) * train.n / dof).tolist()
    tests = {}
    for (term, coefficient), std_error in zip(model.coefficients(), std_errors):
        t = coefficient / std_error
        tests[term] = CoefficientTest(
            std_error, t, correlation_p_value(t / math.sqrt(t * t + dof), dof)
        )
    return tests
