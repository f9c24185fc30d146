"""Means and co-moments of numeric columns, computed in a single aggregation.

These are the sufficient statistics for linear models: they give correlations, F-tests, regularized
and unregularized fits, and the squared error of any fit. Moments of disjoint sets of rows can be
merged, so one scan grouped by split, fold or month serves every model in a comparison.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skylag.functions.values import quoted

# If a column's variance is below this fraction of its mean square, its sums are recomputed
# around the mean to avoid catastrophic cancellation.
_CANCELLATION_RATIO = 1e-6


@dataclass(frozen=True)
class Moments:
    """The column means and scatter matrix (sums of products of deviations) of ``n`` rows.

    A constant column has a scatter of exactly zero. A column containing any null or NaN
    has a NaN mean, and :meth:`varies` is always false for it.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> "Moments":
        return cls(
            tuple(columns),
            0,
            np.zeros(len(columns)),
            np.zeros((len(columns), len(columns))),
        )

    @classmethod
    def merged(cls, columns: Sequence[str], parts: Iterable["Moments"]) -> "Moments":
        """Merge the moments of disjoint sets of rows, restricted to ``columns``."""
        return sum((part.select(columns) for part in parts), cls.empty(columns))

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(
            self.columns,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + between_scatter,
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [self.columns.index(column) for column in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def mean_of(self, column: str) -> float | None:
        return float(self.mean[self.columns.index(column)]) if self.n else None

    def squares_of(self, column: str) -> float:
        """Return the column's sum of squared deviations from its mean."""
        index = self.columns.index(column)
        return float(self.scatter[index, index])

    def is_complete(self, column: str) -> bool:
        return bool(np.isfinite(self.mean[self.columns.index(column)]))

    def varies(self, column: str) -> bool:
        return self.squares_of(column) > 0

    def sample_deviation(self, column: str) -> float:
        return (
            math.sqrt(self.squares_of(column) / (self.n - 1))
            if self.varies(column)
            else 0.0
        )

    def correlation(self, column_a: str, column_b: str) -> float | None:
        """Return Pearson's r, or ``None`` if either column is constant."""
        if not (self.varies(column_a) and self.varies(column_b)):
            return None
        return float(
            np.clip(self.select([column_a, column_b]).correlations()[0, 1], -1, 1)
        )

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix. Every column must have non-zero variance."""
        norms = np.sqrt(np.diag(self.scatter))
        return self.scatter / np.outer(norms, norms)

    def to_json(self) -> dict:
        return {
            "columns": self.columns,
            "n": self.n,
            "mean": self.mean.tolist(),
            "scatter": self.scatter.tolist(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "Moments":
        return cls(
            tuple(data["columns"]),
            data["n"],
            np.array(data["mean"]),
            np.array(data["scatter"]),
        )


def compute_moments(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Moments:
    """Compute the moments over all rows."""
    return moments_by(df, columns, F.lit(0), weight=weight)[0]


def moments_by(
    df: DataFrame,
    columns: Sequence[str],
    key: Column,
    centre: Mapping[str, float] | None = None,
    weight: str | None = None,
) -> dict[object, Moments]:
    """Compute the moments for each value of ``key``. Looking up an absent value returns empty moments.

    Results are collected to the driver, so ``key`` must have a small, fixed set of values such as splits or folds.
    For data-dependent groups use :mod:`skylag.models.per_group`, which keeps them distributed.

    ``weight`` names a column of integer frequency weights.
    Sums of products lose precision when a column's mean is large relative to its standard deviation,
    as with epoch seconds. This is detected and triggers a second pass, unless ``centre`` already
    provides approximate means for those columns.
    """
    shift = np.array([(centre or {}).get(column) or 0.0 for column in columns])
    sums = _sum_products(df, columns, key, shift, weight)
    correction = _compute_stabilizing_shift(sums, len(columns))
    if correction.any():
        shift = shift + correction
        sums = _sum_products(df, columns, key, shift, weight)
    rows_by_key = defaultdict(list)
    for row in sums:
        rows_by_key[row.key].append(row)
    moments_by_key = {
        value: _build_centred_moments(tuple(columns), rows, shift)
        for value, rows in rows_by_key.items()
    }
    return defaultdict(lambda: Moments.empty(columns), moments_by_key)


def _sum_products(
    df: DataFrame,
    columns: Sequence[str],
    key: Column,
    shift: np.ndarray,
    weight: str | None,
) -> list[Row]:
    """Collect one row per key and column, holding that column's row of the cross-product matrix.

    One aggregate per column pair would be too wide for whole-stage code generation beyond about
    a dozen columns. Exploding by column keeps the aggregation narrow enough to be compiled.
    """
    aliases = [f"x{i}" for i in range(len(columns))]
    shifted = df.withColumn("_key", key).selectExpr(
        "_key AS key",
        f"{quoted(weight) if weight else 1} AS w",
        *(
            f"double({quoted(c)}) - {float(offset)!r}D AS {alias}"
            for c, offset, alias in zip(columns, shift, aliases)
        ),
    )
    # Replace nulls with NaN, which propagates to that column's sums and avoids null checks in the aggregation loop.
    filled = shifted.selectExpr(
        "key",
        "w",
        *(f"coalesce({alias}, double('NaN')) AS {alias}" for alias in aliases),
    )
    grouped = filled.selectExpr(
        "*", f"posexplode(array({', '.join(aliases)})) AS (at, x)"
    ).groupBy("key", "at")
    products_sql = ", ".join(f"sum(w * x * {alias})" for alias in aliases)
    aggregates = (
        "sum(w) AS n",
        "sum(w * x) AS total",
        "min(x) AS low",
        "max(x) AS high",
        f"array({products_sql}) AS products",
    )
    return grouped.agg(*map(F.expr, aggregates)).collect()


def _compute_stabilizing_shift(sums: list[Row], n_columns: int) -> np.ndarray:
    pooled_sums = np.zeros((n_columns, 3))
    mins = np.full(n_columns, np.inf)
    maxs = np.full(n_columns, -np.inf)
    for row in sums:
        if math.isfinite(row.total):
            pooled_sums[row.at] += (row.n, row.total, row.products[row.at])
            mins[row.at], maxs[row.at] = min(mins[row.at], row.low), max(
                maxs[row.at], row.high
            )
    mean, mean_square = pooled_sums[:, 1:].T / np.maximum(pooled_sums[:, 0], 1)
    return np.where(
        (mins < maxs) & (mean_square - mean**2 < _CANCELLATION_RATIO * mean_square),
        mean,
        0.0,
    )


def _build_centred_moments(
    columns: tuple[str, ...], rows: list[Row], shift: np.ndarray
) -> Moments:
    rows = sorted(rows, key=lambda row: row.at)
    n = rows[0].n
    totals = np.array([row.total for row in rows])
    totals[~np.isfinite(totals)] = np.nan
    mins, maxs = np.array([(row.low, row.high) for row in rows]).T
    has_variance = np.isfinite(totals) & (mins < maxs)
    scatter = np.array([row.products for row in rows]) - np.outer(totals, totals) / n
    mean = np.where(mins == maxs, mins, totals / n) + shift
    return Moments(
        columns, n, mean, np.where(np.outer(has_variance, has_variance), scatter, 0.0)
    )
