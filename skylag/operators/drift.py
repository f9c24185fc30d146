"""Data drift detection between a model's training data and live data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.operators.counting import aggregate_values, with_running_totals
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.sources.tables import create_small_df

_NULL_BIN = -1


def population_stability_index(
    history_df: DataFrame,
    live_df: DataFrame,
    columns: Sequence[str],
    n_quantiles: int = 10,
) -> DataFrame:
    """Compute the population stability index ``psi`` per column, with ``n_bins``, ``n_history`` and ``n_live``.

    Bin edges are the distinct exact quantiles of ``history_df``, and nulls get a separate bin.
    Every bin gets a pseudocount of 0.5 so that none is empty. Each input is scanned once.
    """
    combined = history_df.select(*columns, F.lit(False).alias("_is_live")).union(
        live_df.select(*columns, F.lit(True))
    )
    is_live = F.col("_is_live")
    counts = checkpoint_and_measure(
        aggregate_values(
            combined,
            columns,
            F.count_if(~is_live).alias("n_history"),
            F.count_if(is_live).alias("n_live"),
        )
    )
    bin_edges = _compute_bin_edges(counts, columns, n_quantiles)

    bin_index_sql = (
        f"if(value IS NULL, {_NULL_BIN}, size(filter(cuts, cut -> cut < value))) AS bin"
    )
    counts_with_edges = counts.rows.join(F.broadcast(bin_edges), "column_name")
    binned = counts_with_edges.selectExpr(
        "column_name", bin_index_sql, "n_history", "n_live"
    )
    all_bins = bin_edges.selectExpr(
        "column_name", f"explode(sequence({_NULL_BIN}, size(cuts)))", "0L", "0L"
    )
    totals = (F.sum("n_history").alias("n_history"), F.sum("n_live").alias("n_live"))
    bin_counts = binned.union(all_bins).groupBy("column_name", "bin").agg(*totals)

    proportions = bin_counts.selectExpr(
        "*",
        "(n_history + 0.5D) / sum(n_history + 0.5D) OVER (PARTITION BY column_name) AS before",
        "(n_live + 0.5D) / sum(n_live + 0.5D) OVER (PARTITION BY column_name) AS after",
    )
    psi = F.expr("sum((after - before) * ln(after / before)) AS psi")
    return proportions.groupBy("column_name").agg(
        F.count("*").cast("int").alias("n_bins"), *totals, psi
    )


def _compute_bin_edges(
    counts: Measured, columns: Sequence[str], n_quantiles: int
) -> DataFrame:
    """Return one row per column with its ``cuts``: the smallest historical values that reach each quantile."""
    weight = F.when(F.col("value").isNotNull(), F.col("n_history"))
    ranked = with_running_totals(counts, ["column_name"], ["value"], weight).where(
        "n_history > 0"
    )
    quantiles = (
        F.expr(
            f"min(value) FILTER (WHERE (n_before + n_history) * {n_quantiles} >= {k} * n_total)"
        )
        for k in range(1, n_quantiles)
    )
    edges_by_column = {
        name: set(values) - {None}
        for name, *values in ranked.groupBy("column_name").agg(*quantiles).collect()
    }
    rows = [(column, list(edges_by_column.get(column, ()))) for column in columns]
    value_type = counts.rows.schema["value"].dataType.simpleString()
    return create_small_df(
        counts.rows.sparkSession, rows, f"column_name string, cuts array<{value_type}>"
    )
