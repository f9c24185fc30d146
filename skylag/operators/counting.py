"""Value counts and the order statistics derived from them.

Counting first lets partial aggregation reduce a hot value to one row per task before the shuffle.
Ranks and exact quantiles are then computed on the distinct values rather than on the input rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag import settings
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch
from skylag.sources.tables import create_small_df

_BRACKET_ACCURACY = 10_000


def aggregate_values(
    df: DataFrame, columns: Sequence[str], *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by the values of several columns of the same type in a single pass.

    The result has ``column_name``, ``value`` (including null), the ``by`` columns and the
    aggregates. The grouping key uses the column's position, which hashes faster than its name.
    """
    exploded = df.select(
        "*", F.posexplode(F.array(*columns)).alias("_position", "_value")
    )
    grouped = exploded.groupBy("_position", "_value", *by).agg(*aggregates)
    column_name = F.lit(list(columns))[F.col("_position")]
    return grouped.select(
        column_name.alias("column_name"),
        F.col("_value").alias("value"),
        *grouped.columns[2:],
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per column and value as ``n_rows``. See :func:`aggregate_values`."""
    return aggregate_values(df, columns, F.count("*").alias("n_rows"), by=by)


def pad_missing_columns(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a zero-count row for each column, so that columns without values still appear in summaries."""
    rows = [(column, 0) for column in columns]
    placeholders = create_small_df(
        counts.sparkSession, rows, "column_name string, n_rows bigint"
    )
    return counts.unionByName(placeholders, allowMissingColumns=True)


def with_running_totals(
    table: DataFrame | Measured,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | str = "n_rows",
    least_ranges: int = 1,
) -> DataFrame:
    """Add ``n_before``, the total weight of the group's preceding rows, and ``n_total``, the group's total weight.

    ``order_by`` must be unique within a group. If the table is too large for one task, or ``least_ranges``
    is above 1, it is range-partitioned into at least ``least_ranges`` partitions. Each partition is
    summed independently and offset by the totals of the preceding ones.
    """
    table = checkpoint_and_measure(table)
    if table.fits_one_task and least_ranges == 1:
        return table.rows.withColumns(_running_total_columns(keys, order_by, weight))
    n_ranges = max(
        math.ceil(table.n_rows / settings.get_rows_per_task(table.rows.sparkSession)),
        least_ranges,
    )
    # Checkpoint to fix the sampled range boundaries, which must be identical in both uses below.
    partitioned = checkpoint_to_scratch(
        table.rows.repartitionByRange(n_ranges, *keys, *order_by).withColumn(
            "_range", F.struct(*keys, F.spark_partition_id().alias("number"))
        )
    )
    range_weights = partitioned.groupBy("_range").agg(F.sum(weight).alias("_weight"))
    totals = _running_total_columns(
        [F.col("_range")[key] for key in keys], ["_range.number"], "_weight"
    )
    offsets = range_weights.select(
        "_range", totals["n_before"].alias("_shift"), totals["n_total"].alias("n_total")
    )
    local_running_total = _running_total_columns(["_range"], order_by, weight)[
        "n_before"
    ]
    result = lookup_join(partitioned, offsets, ["_range"]).withColumn(
        "n_before", local_running_total + F.col("_shift")
    )
    return result.select(*table.rows.columns, "n_before", "n_total")


def interpolated_quantile(probability: float, value_col: str = "value") -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile over :func:`with_running_totals` output."""
    position = (F.col("n_total") - 1) * probability
    lower = F.max(
        F.when(F.col("n_before") <= F.floor(position), F.col(value_col).cast("double"))
    )
    upper = F.max(
        F.when(F.col("n_before") <= F.ceil(position), F.col(value_col).cast("double"))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def kth_smallest(df: DataFrame, column: str, k: int, n: int) -> float:
    """Return the exact ``k``-th smallest (1-based) of the ``n`` values in a column without nulls.

    Approximate quantiles bound the result, so only a small fraction of the values needs sorting:
    values above the upper bound are filtered out and values below the lower bound are clamped to it.
    """
    margin = 2 / _BRACKET_ACCURACY + 2 / n
    probabilities = [max(0.0, k / n - margin), min(1.0, k / n + margin)]
    lower, upper = df.agg(
        F.percentile_approx(column, probabilities, _BRACKET_ACCURACY)
    ).first()[0]
    candidates = df.where(F.col(column) <= upper).select(
        F.greatest(column, F.lit(lower)).alias(column)
    )
    ranked = with_running_totals(
        value_counts(candidates, [column]), ["column_name"], ["value"]
    )
    return ranked.where(F.col("n_before") < k).agg(F.max("value")).first()[0]


def _running_total_columns(
    keys: Sequence[Column | str], order_by: Sequence[Column | str], weight: Column | str
) -> dict:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {
        "n_before": F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0)),
        "n_total": F.sum(weight).over(all_rows),
    }
