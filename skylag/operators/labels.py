"""Label validation: find and count rows with missing labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unlabelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return the rows with a missing label, adding a ``reason`` of ``null`` or ``nan``."""
    is_null = F.col(label_col).isNull()
    return df.where(is_null | F.isnan(label_col)).withColumn(
        "reason", F.when(is_null, "null").otherwise("nan")
    )


def check_labels(df: DataFrame, label_col: str, is_test: Column) -> DataFrame:
    """Return one row each for ``train`` and ``test`` with the row count, null and NaN label counts, and a ``verdict``."""

    def count_labels(split: str, in_split: Column) -> Column:
        return F.struct(
            F.lit(split).alias("side"),
            F.count_if(in_split).alias("n_rows"),
            F.count_if(in_split & F.col(label_col).isNull()).alias("n_null_label"),
            F.count_if(in_split & F.isnan(label_col)).alias("n_nan_label"),
        )

    split_counts = df.agg(
        F.array(count_labels("train", ~is_test), count_labels("test", is_test)).alias(
            "sides"
        )
    ).select(F.inline("sides"))
    has_missing_labels = F.col("n_null_label") + F.col("n_nan_label") > 0
    return split_counts.withColumn(
        "verdict",
        F.when(F.col("n_rows") == 0, "empty")
        .when(has_missing_labels, "missing_labels")
        .otherwise("ok"),
    )
