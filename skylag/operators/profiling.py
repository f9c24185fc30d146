"""Exact column profiling based on value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skylag.functions.values import all_not_null, quoted
from skylag.operators.counting import (
    interpolated_quantile,
    value_counts,
    pad_missing_columns,
    with_running_totals,
)
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, min, max, mean, sample standard deviation and exact quartiles in one scan."""
    weight = F.when(F.col("value").isNotNull(), F.col("n_rows")).otherwise(0)
    n_values = F.sum(weight)
    counts = checkpoint_and_measure(value_counts(df, columns))
    mean = F.try_divide(F.sum(weight * F.col("value").cast("double")), n_values)
    # One row per column, so it is safe to broadcast.
    means = counts.rows.groupBy("column_name").agg(mean.alias("mean"))
    ranked = with_running_totals(
        counts, ["column_name"], [F.asc_nulls_last("value")], weight
    )
    return (
        pad_missing_columns(ranked.join(F.broadcast(means), "column_name"), columns)
        .groupBy("column_name")
        .agg(
            n_values.alias("n_values"),
            F.sum(F.col("n_rows") - weight).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max("mean").alias("mean_value"),
            F.sqrt(
                F.try_divide(
                    F.sum(weight * (F.col("value") - F.col("mean")) ** 2), n_values - 1
                )
            ).alias("sd"),
            *(
                interpolated_quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ),
        )
    )


def text_profile(
    df: DataFrame, columns: Sequence[str], missing_token: str
) -> DataFrame:
    """Compute each column's counts, min and max length in code points, and most frequent value in one scan."""
    value, n_rows = F.col("value"), F.col("n_rows")
    n_non_null = F.when(value.isNotNull(), n_rows).otherwise(0)
    return (
        pad_missing_columns(value_counts(df, columns), columns)
        .groupBy("column_name")
        .agg(
            F.sum(n_non_null).alias("n_values"),
            F.sum(n_rows - n_non_null).alias("n_null"),
            F.sum(F.when(value == missing_token, n_rows).otherwise(0)).alias("n_na"),
            F.count(value).alias("n_distinct"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min_by(value, F.struct(-n_non_null, value)).alias("top_value"),
            F.max(n_non_null).alias("top_count"),
        )
    )


def count_missing_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], missing_token: str
) -> DataFrame:
    """Count missing values per group and column: nulls and, in string columns, ``missing_token``."""

    def count_missing_sql(column: str) -> str:
        name = quoted(column)
        is_string = isinstance(df.schema[column].dataType, StringType)
        return (
            f"count_if({name} IS NULL OR {name} = '{missing_token}')"
            if is_string
            else f"count_if({name} IS NULL)"
        )

    missing_counts = (
        F.expr(f"{count_missing_sql(column)} AS {quoted(column)}") for column in columns
    )
    wide_df = df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *missing_counts)
    long_df = wide_df.unpivot([*keys, "n_rows"], None, "column_name", "n_missing")
    missing_fraction = F.col("n_missing") / F.col("n_rows")
    return long_df.select(
        *keys,
        "column_name",
        "n_rows",
        "n_missing",
        missing_fraction.alias("missing_share"),
    )


def histogram(df: DataFrame, column: str, bin_width: int) -> DataFrame:
    """Return an integer column's non-empty bins with ``bin_start``, ``n_rows``, ``share`` and ``cumulative_share``."""
    binned = df.dropna(subset=column).select(
        (F.floor(F.col(column) / bin_width) * bin_width).alias("bin_start")
    )
    return with_running_totals(
        value_counts(binned, ["bin_start"]), ["column_name"], ["value"]
    ).selectExpr(
        "value AS bin_start",
        "n_rows",
        "n_rows / n_total AS share",
        "(n_before + n_rows) / n_total AS cumulative_share",
    )


def find_iqr_outliers(
    df: DataFrame, key: str, column: str, iqr_multiplier: float, min_rows: int
) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` interquartile ranges outside their group's exact quartiles.

    Groups with fewer than ``min_rows`` values have no outliers. Adds ``lower_fence`` and ``upper_fence``.
    """
    non_null_df = df.where(all_not_null(key, column))
    counts = non_null_df.groupBy(key, F.col(column).alias("value")).agg(
        F.count("*").alias("n_rows")
    )
    fences = (
        with_running_totals(counts, [key], ["value"])
        .where(F.col("n_total") >= min_rows)
        .groupBy(key)
        .agg(
            interpolated_quantile(0.25).alias("q1"),
            interpolated_quantile(0.75).alias("q3"),
        )
        .selectExpr(
            quoted(key),
            f"q1 - {iqr_multiplier} * (q3 - q1) AS lower_fence",
            f"q3 + {iqr_multiplier} * (q3 - q1) AS upper_fence",
        )
    )
    is_inlier = F.col(column).between(F.col("lower_fence"), F.col("upper_fence"))
    return lookup_join(non_null_df, fences, [key], "inner").where(~is_inlier)
