"""One-hot and target encoding of categorical columns. Unlike index encoding, neither implies an ordering."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.values import quoted
from skylag.operators.counting import aggregate_values
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure_by_value
from skylag.operators.vocabulary import Vocabulary, index_name

_OVERALL = "_overall"


def one_hot_encode_columns(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a sparse one-hot vector, stored as ``vector_size`` and ``active_positions`` in ascending order.

    The per-column vocabularies are concatenated in order. Null and unseen values have no active position.
    """
    columns = list(vocabulary.parts)
    *offsets, vector_size = accumulate(map(vocabulary.size, columns), initial=0)
    positions = F.array(
        *(
            F.col(index_name(column)) + offset
            for column, offset in zip(columns, offsets)
        )
    )
    return vocabulary.encode(df, invalid="null").select(
        *df.columns,
        F.lit(vector_size).alias("vector_size"),
        F.array_compact(positions).alias("active_positions"),
    )


def target_encode(
    df: DataFrame,
    label_col: str,
    columns: Sequence[str],
    fold_col: str,
    smoothing: float,
) -> DataFrame:
    """Add ``<column>_enc`` for each string column: the value's out-of-fold mean label, smoothed toward a prior.

    The prior is the overall out-of-fold mean, and ``smoothing`` is its weight in rows. Nulls and values absent
    from the other folds get the prior. Rows with a null label are encoded but do not contribute to the means.
    """
    aggregates = (
        F.count(label_col).alias("n"),
        F.coalesce(F.sum(label_col), F.lit(0)).alias("label_sum"),
    )
    # Include a constant column to get each fold's overall totals in the same pass.
    fold_stats = aggregate_values(
        df.withColumn(_OVERALL, F.lit("0")),
        [*columns, _OVERALL],
        *aggregates,
        by=[fold_col],
    )
    value_window = Window.partitionBy("column_name", "value")
    out_of_fold = {
        name: F.sum(name).over(value_window) - F.col(name)
        for name in ("n", "label_sum")
    }
    stats_by_column = checkpoint_and_measure_by_value(
        fold_stats.dropna(subset="value").withColumns(out_of_fold),
        "column_name",
        [*columns, _OVERALL],
    )

    encoded = lookup_join(
        df,
        stats_by_column.pop(_OVERALL).select(
            quoted(fold_col), "try_divide(label_sum, n) AS _prior"
        ),
        [fold_col],
    )
    smoothed_mean = (F.col("_label_sum") + smoothing * F.col("_prior")) / (
        F.col("_n") + smoothing
    )
    for column, stats in sorted(
        stats_by_column.items(), key=lambda item: item[1].n_bytes
    ):
        lookup_table = stats.select(
            f"value AS {quoted(column)}",
            quoted(fold_col),
            "n AS _n",
            "label_sum AS _label_sum",
        )
        encoded = lookup_join(encoded, lookup_table, [column, fold_col], like=df)
        encoded = encoded.withColumn(
            f"{column}_enc", F.coalesce(smoothed_mean, "_prior")
        ).drop("_n", "_label_sum")
    return encoded.select(*df.columns, *(f"{column}_enc" for column in columns))
