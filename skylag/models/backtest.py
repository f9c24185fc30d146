"""Expanding-window least squares, fitted for all periods at once without collecting the results to the driver."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.functions.values import quoted
from skylag.models.per_group import solve_normal_equations

_PERIODS_PER_BUCKET = 4096


def fit_expanding_window(
    df: DataFrame, period: str, label: str, features: Sequence[str]
) -> DataFrame:
    """Fit a model for each value of the integer ``period`` column, using the rows of all earlier periods.

    Returns ``n_train``, ``intercept`` and one ``w_<feature>`` column per feature. The input must have no nulls.
    A single aggregation computes each period's cross-product sums, centred on a row from the first period
    to avoid precision loss. Constant or collinear features get zero weight.
    """
    variables = [*features, label]
    label_idx = len(features)
    reference_row = df.agg(F.min(F.struct(period, *variables))).first()[0] or [0] * (
        len(variables) + 1
    )
    offsets = [f"{float(value)!r}D" for value in reference_row[1:]]
    centred = (
        f"{quoted(name)} - {offset} AS x_{i}"
        for i, (name, offset) in enumerate(zip(variables, offsets))
    )
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    sums = {
        "n_train": "count(*)",
        **{f"sum_{i}": f"sum(x_{i})" for i in range(len(variables))},
    }
    sums |= {f"sum_{i}_{j}": f"sum(x_{i} * x_{j})" for i, j in pairs}
    grouped = df.selectExpr(quoted(period), *centred).groupBy(period)
    prior_df = _sum_prior_periods(
        grouped.agg(*(F.expr(sql).alias(name) for name, sql in sums.items())),
        period,
        list(sums),
    )

    covariances = {
        f"train_cov_{i}_{j}": f"(sum_{i}_{j} - sum_{i} * sum_{j} / n_train) / n_train"
        for i, j in pairs
    }
    moments_df = prior_df.where("n_train > 0").withColumns(
        {name: F.expr(sql) for name, sql in covariances.items()}
    )
    means = [f"(sum_{i} / n_train + {offset})" for i, offset in enumerate(offsets)]
    intercept = " - ".join(
        [
            means[label_idx],
            *(f"a_{i}_{label_idx} * {means[i]}" for i in range(label_idx)),
        ]
    )
    return solve_normal_equations(
        moments_df, label_idx, drop_dependent=True
    ).selectExpr(
        quoted(period),
        "n_train",
        f"{intercept} AS intercept",
        *(
            f"a_{i}_{label_idx} AS {quoted('w_' + feature)}"
            for i, feature in enumerate(features)
        ),
    )


def _sum_prior_periods(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compute exclusive running sums within each bucket of periods, then add the totals of all earlier buckets."""
    df = df.withColumn("_stretch", F.floor(F.col(period) / _PERIODS_PER_BUCKET))

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    bucket_totals_df = df.groupBy("_stretch").agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    offsets_df = bucket_totals_df.select(
        "_stretch",
        F.struct(
            *(sum_preceding(c, Window.orderBy("_stretch")).alias(c) for c in columns)
        ).alias("_shift"),
    )
    bucket_window = Window.partitionBy("_stretch").orderBy(period)
    return df.join(offsets_df, "_stretch").select(
        period,
        *(
            (F.col("_shift")[c] + sum_preceding(c, bucket_window)).alias(c)
            for c in columns
        ),
    )
