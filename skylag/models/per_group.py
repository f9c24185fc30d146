"""Fit a separate least-squares model per group without collecting to the driver.

A single aggregation computes each group's covariances, regardless of group size. The normal
equations are then solved with column expressions, for any number of groups at once.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.values import quoted
from skylag.models.linear import COLLINEARITY_TOLERANCE


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    features: Sequence[str],
    is_test: Column,
) -> DataFrame:
    """Return ``n_train``, ``n_test``, ``intercept``, one ``w_<feature>`` per feature and ``test_rmse`` for each group.

    The input must have no nulls. If a feature is constant or collinear in a group's training
    rows, the fit is not unique and that group's coefficients and RMSE are null.
    """
    variables = [*features, label]
    feature_indices = range(len(features))
    label_idx = len(features)
    moments_df = (
        df.withColumn("_is_test", is_test)
        .groupBy(*keys)
        .agg(*map(F.expr, _moments_sql(variables)))
    )

    solved_df = solve_normal_equations(moments_df, len(features))
    weights = [f"a_{i}_{label_idx}" for i in feature_indices]
    intercept = " - ".join(
        [
            f"train_mean_{label_idx}",
            *(f"{weights[i]} * train_mean_{i}" for i in feature_indices),
        ]
    )
    error_weights = [*weights, "(-1)"]
    bias = " + ".join(
        [
            intercept,
            *(f"{weight} * test_mean_{i}" for i, weight in enumerate(error_weights)),
        ]
    )
    variance = " + ".join(
        f"{1 if i == j else 2} * {error_weights[i]} * {error_weights[j]} * test_cov_{i}_{j}"
        for i, j in _upper_triangle_indices(len(variables))
    )
    return solved_df.selectExpr(
        *map(quoted, keys),
        "n_train",
        "n_test",
        f"{intercept} AS intercept",
        *(
            f"{weight} AS {quoted('w_' + feature)}"
            for weight, feature in zip(weights, features)
        ),
        f"sqrt(abs({variance}) + pow({bias}, 2)) AS test_rmse",
    )


def _upper_triangle_indices(size: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(size), 2))


def _moments_sql(variables: Sequence[str]) -> list[str]:
    names = [quoted(variable) for variable in variables]
    aggregates = []
    for split, split_filter in (
        ("train", "FILTER (WHERE NOT _is_test)"),
        ("test", "FILTER (WHERE _is_test)"),
    ):
        aggregates.append(f"count(*) {split_filter} AS n_{split}")
        aggregates += [
            f"avg({name}) {split_filter} AS {split}_mean_{i}"
            for i, name in enumerate(names)
        ]
        aggregates += [
            f"covar_pop({names[i]}, {names[j]}) {split_filter} AS {split}_cov_{i}_{j}"
            for i, j in _upper_triangle_indices(len(names))
        ]
    return aggregates


def solve_normal_equations(
    df: DataFrame, n_features: int, drop_dependent: bool = False
) -> DataFrame:
    """Run Gauss-Jordan elimination on ``train_cov_<i>_<j>``, storing feature ``i``'s weight in ``a_<i>_<n_features>``.

    A feature that is linearly dependent on earlier ones makes all weights null, or gets zero weight with ``drop_dependent``.
    """
    cells = [(i, j) for i in range(n_features) for j in range(n_features + 1)]
    df = df.withColumns(
        {f"a_{i}_{j}": F.col(f"train_cov_{min(i, j)}_{max(i, j)}") for i, j in cells}
    )
    fallback_pivot = "double('inf')" if drop_dependent else "NULL"
    for p in range(n_features):
        pivot = f"if(a_{p}_{p} > {COLLINEARITY_TOLERANCE}D * abs(train_cov_{p}_{p}), a_{p}_{p}, {fallback_pivot})"
        updates = {
            f"a_{i}_{j}": (
                f"a_{p}_{j} / {pivot}"
                if i == p
                else f"a_{i}_{j} - a_{i}_{p} * a_{p}_{j} / {pivot}"
            )
            for i, j in cells
            if j > p
        }
        df = df.withColumns({name: F.expr(sql) for name, sql in updates.items()})
    return df
