"""Measures of association between columns: Pearson and Spearman correlation, and one-way ANOVA."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.values import finite_or_null, quoted, total
from skylag.operators.counting import (
    aggregate_values,
    value_counts,
    pad_missing_columns,
    with_running_totals,
)
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.operators.moments import Moments, moments_by
from skylag.sources.tables import create_small_df


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every pair of columns over the ``n`` rows where both are finite.

    A single pass groups rows by a bitmask of their finite columns. Each pair then merges the
    moments of the groups in which both columns are finite.
    """
    finite_mask = total(
        *(
            F.when(finite_or_null(F.col(c)).isNull(), 0).otherwise(1 << i)
            for i, c in enumerate(columns)
        )
    )
    group_moments = moments_by(df, columns, finite_mask).values()
    rows = []
    for pair in combinations(sorted(columns), 2):
        pair_moments = Moments.merged(
            pair,
            (group for group in group_moments if all(map(group.is_complete, pair))),
        )
        rows.append((*pair, pair_moments.n, pair_moments.correlation(*pair)))
    return create_small_df(
        df.sparkSession, rows, "column_a string, column_b string, n bigint, r double"
    )


def rank_correlations(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` between each integer column and ``target`` over the ``n`` rows where both are non-null.

    Rows are aggregated to counts of (value, target) pairs, so only distinct values are ranked.
    Ties get their average rank. Ranks are centred, so the correlation follows directly from their sums of products.
    """
    pair_counts = checkpoint_and_measure(
        value_counts(df.dropna(subset=target), columns, by=[target]).dropna(
            subset="value"
        )
    ).rows
    exploded = pair_counts.select(
        "column_name",
        "n_rows",
        F.posexplode(F.array("value", target)).alias("axis", "point"),
    )
    marginals = checkpoint_and_measure(
        exploded.groupBy("column_name", "axis", "point").agg(
            F.sum("n_rows").alias("n_rows")
        )
    )
    ranks = replace(
        marginals,
        rows=with_running_totals(marginals, ["column_name", "axis"], ["point"]),
    )

    for axis, (column, rank_col) in enumerate((("value", "x"), (target, "y"))):
        centred_ranks = ranks.where(F.col("axis") == axis).select(
            "column_name",
            f"point AS {quoted(column)}",
            f"n_before + (n_rows - n_total) / 2 AS {rank_col}",
        )
        pair_counts = lookup_join(pair_counts, centred_ranks, ["column_name", column])
    rho_sql = "try_divide(sum(n_rows * x * y), sqrt(sum(n_rows * x * x) * sum(n_rows * y * y))) AS rho"
    return (
        pad_missing_columns(pair_counts, columns)
        .groupBy("column_name")
        .agg(F.sum("n_rows").alias("n"), F.expr(rho_sql))
    )


def one_way_anova(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Run a one-way ANOVA of ``target`` for each column, treating its non-null values as categories.

    Returns ``n``, ``n_groups``, ``eta_squared`` and ``f_score``. A statistic with a zero denominator is null.
    """
    labelled_df = df.dropna(subset=target).select(
        target, *(F.col(column).cast("string") for column in columns)
    )
    group_stats = aggregate_values(
        labelled_df,
        columns,
        F.count("*").alias("n_rows"),
        F.avg(target).alias("mean"),
        F.var_pop(target).alias("variance"),
    )
    ss_between_sql = "sum(n_rows * mean * mean) - try_divide(pow(sum(n_rows * mean), 2), sum(n_rows))"
    sums_of_squares = (
        pad_missing_columns(group_stats.dropna(subset="value"), columns)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n"),
            F.count("value").alias("n_groups"),
            F.expr(
                f"if(min(mean) < max(mean), greatest({ss_between_sql}, 0D), 0D) AS between_groups"
            ),
            F.expr("sum(n_rows * variance) AS within_groups"),
        )
    )
    return sums_of_squares.selectExpr(
        "column_name",
        "n",
        "n_groups",
        "try_divide(between_groups, between_groups + within_groups) AS eta_squared",
        "try_divide(try_divide(between_groups, n_groups - 1), try_divide(within_groups, n - n_groups)) AS f_score",
    )
