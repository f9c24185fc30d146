"""Approximate column profiles using mergeable sketches, with a single scan and fixed memory per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.values import all_not_null, quoted
from skylag.sources.scratch import checkpoint_to_scratch

# 2**14 registers give a standard error of 0.8% in about 12 KB per sketch.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 10_000


def approx_group_quantiles(
    df: DataFrame, key: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the group size ``n`` and approximate percentile ``value`` for each group and ``pct``.

    The rank error is at most ``n / 10000``.
    """
    estimates = F.percentile_approx(
        column, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    grouped_df = (
        df.where(all_not_null(key, column))
        .groupBy(key)
        .agg(F.count("*").alias("n"), estimates.alias("values"))
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "values")
    ).alias("pct", "value")
    return grouped_df.select(key, exploded_percentiles, "n")


def approx_distinct_counts(
    df: DataFrame, period_col: str, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``n_values`` and a ``distinct_estimate`` per non-null period and overall (``all``).

    ``columns`` maps each output name to the columns that form its composite key. Overall estimates
    are computed by merging the per-period HyperLogLog sketches, so the input is scanned only once.
    """
    hashes = {
        name: F.when(all_not_null(*key_cols), F.xxhash64(*key_cols))
        for name, key_cols in columns.items()
    }
    sketch_aggs = (
        F.struct(
            F.count(hash_col).alias("n"),
            F.hll_sketch_agg(hash_col, _HLL_PRECISION).alias("sketch"),
        ).alias(name)
        for name, hash_col in hashes.items()
    )
    per_period_df = checkpoint_to_scratch(
        df.groupBy(F.col(period_col).cast("string").alias("period")).agg(*sketch_aggs)
    )
    union_aggs = (
        F.struct(
            F.coalesce(F.sum(F.col(name)["n"]), F.lit(0)).alias("n"),
            F.hll_union_agg(F.col(name)["sketch"]).alias("sketch"),
        ).alias(name)
        for name in columns
    )
    overall_df = per_period_df.agg(F.lit("all").alias("period"), *union_aggs)
    unpivoted_df = (
        per_period_df.dropna(subset="period")
        .union(overall_df)
        .unpivot("period", None, "column_name", "seen")
    )
    return unpivoted_df.selectExpr(
        "period",
        "column_name",
        "seen.n AS n_values",
        "hll_sketch_estimate(seen.sketch) AS distinct_estimate",
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return non-null values occurring in more than ``min_share`` of rows, using a fixed-size sketch per column.

    Values with a frequency below ``min_share / 2`` are never returned, and the error in each
    ``count_estimate`` is less than ``min_share / 10`` of the total row count.
    """
    share_threshold = 0.75 * min_share
    k = int(1 / share_threshold) + 2
    top_k_exprs = (
        f"approx_top_k({quoted(c)}, {k}, {int(50 / min_share)}) AS {quoted(c)}"
        for c in columns
    )
    return (
        df.selectExpr("count(*) AS n_rows", *top_k_exprs)
        .unpivot("n_rows", None, "column_name", "top")
        .select("column_name", F.inline("top"), "n_rows")
        .where(
            F.col("item").isNotNull()
            & (F.col("count") > share_threshold * F.col("n_rows"))
        )
        .selectExpr(
            "column_name", "item AS category", "count AS count_estimate", "n_rows"
        )
    )
