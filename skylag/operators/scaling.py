"""Standardization of numeric columns and feature vector assembly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.values import all_not_null, quoted


def z_score(column: str, mean: float | None, stddev: float | None) -> Column:
    """Return the column's z-score, or 0 if ``stddev`` is zero or ``None``. Nulls stay null."""
    if not stddev:
        return F.when(F.col(column).isNotNull(), 0.0)
    return (F.col(column) - mean) / stddev


def standardize(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_z`` for each column, using the mean and sample standard deviation of ``train_df`` only."""
    train_stats = train_df.selectExpr(
        *(f"struct(avg({quoted(c)}), stddev_samp({quoted(c)}))" for c in columns)
    ).first()
    return df.withColumns(
        {
            f"{column}_z": z_score(column, *stats)
            for column, stats in zip(columns, train_stats)
        }
    )


def assemble_feature_array(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the columns into an array of doubles, dropping rows where any of them is null or NaN.

    Arrays work with whole-stage code generation and are stored natively in Parquet. Use
    ``array_to_vector`` where an MLlib vector is needed.
    """
    values = [f"double({quoted(column)})" for column in columns]
    complete_df = df.where(all_not_null(*columns)).where(
        " AND ".join(f"NOT isnan({value})" for value in values)
    )
    return complete_df.withColumn(output_col, F.expr(f"array({', '.join(values)})"))
