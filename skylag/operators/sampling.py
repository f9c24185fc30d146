"""Train/test splits and sampling that are deterministic across task retries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.joins import lookup_join

_BANDS_PER_DOUBLING = 4


def assign_fold(key: str, n_folds: int = 5) -> Column:
    """Assign a fold as the non-negative remainder of an integer key, which is reproducible across clusters."""
    return F.pmod(key, F.lit(n_folds)).cast("int")


def is_held_out(key: str, n_folds: int = 5) -> Column:
    """Return whether a row is in fold 0, the test fold. Rows with a null key are never held out."""
    return assign_fold(key, n_folds).eqNullSafe(0)


def split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def uniform_draw(keys: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the keys and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def random_split(
    df: DataFrame, test_fraction: float, seed: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_test``, true with probability ``test_fraction`` for each row, without a sort or shuffle.

    With ``keys`` the split is independent of partitioning. Without them it depends on row
    position, so duplicate rows are assigned independently; in that case apply it directly to a
    file scan, where row order is deterministic.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    return df.withColumn(
        "is_test", (uniform_draw(keys, seed) if keys else F.rand(seed)) < test_fraction
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` rows from each stratum and add ``stratum_size``.

    The rows with the smallest random values are selected. The cutoff is close to the sampling rate,
    so values are counted in bands that get narrower near that rate. Bands below the cutoff are kept
    in full, and only the band containing it, roughly the square root of the stratum size, is sorted.
    """
    random_value = uniform_draw([key], seed)
    offset = random_value - 1 / one_in
    band = F.signum(offset) * F.ceil(
        F.log1p(F.abs(offset) * float(2**53)) * (_BANDS_PER_DOUBLING / math.log(2))
    )
    banded_df = df.withColumns(
        {"_stratum": F.struct(*strata), "_band": band.cast("int")}
    )

    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    n_in_lower_bands = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    band_quotas = (
        banded_df.groupBy("_stratum", "_band")
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "_wanted": F.ceil(stratum_size / one_in) - n_in_lower_bands,
            }
        )
        .where(F.col("_wanted") > 0)
    )

    is_cutoff_band = F.col("_wanted") < F.col("count")
    rank_window = Window.partitionBy(
        "_stratum", "_band", F.when(~is_cutoff_band, F.col(key))
    ).orderBy(random_value, key)
    ranked = lookup_join(
        banded_df, band_quotas, ["_stratum", "_band"], "inner"
    ).withColumn("_place", F.row_number().over(rank_window))
    return ranked.where(F.col("_place") <= F.col("_wanted")).select(
        *df.columns, "stratum_size"
    )
