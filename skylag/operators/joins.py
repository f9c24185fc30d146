"""Lookup and as-of joins that handle key skew and derived tables too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.operators.skew import SALT_COLUMN, HotGroups


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table that has one row per join key.

    The lookup table is measured first. If it is small enough, it is broadcast to avoid a shuffle.
    Otherwise both sides are shuffled, and hot keys in ``facts`` are salted across several tasks.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Detecting hot keys takes an extra pass over ``facts``. If that is expensive, for example after other joins,
    pass a cheaper DataFrame with a similar key distribution as ``like``. It never changes the result.
    """
    lookup_table = checkpoint_and_measure(lookup_table)
    if lookup_table.fits_broadcast:
        return facts.join(F.broadcast(lookup_table.rows), list(keys), how)
    return shuffle_lookup_join(facts, lookup_table.rows, keys, how, like)


def shuffle_lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join` without measuring or broadcasting, for lookup tables that grow with ``facts``."""
    hot_keys = HotGroups.find(facts if like is None else like, keys)
    if not hot_keys:
        return facts.join(lookup_table, list(keys), how)
    return (
        hot_keys.scatter(facts)
        .join(hot_keys.replicate(lookup_table), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add to each fact row the ``value_col`` of the latest history row at or before its ``time_col``.

    ``time_col`` is an integer column in both tables. History rows with the same keys and time are
    deduplicated to the largest value. If ``tolerance`` is set, history older than that does not match.
    Null keys and times never match, and each fact row is returned exactly once. ``like`` is as in
    :func:`lookup_join`, but must also contain ``time_col``.

    To avoid a range join, the tables are unioned and sorted once, and a ``last`` window function
    forward-fills history onto the facts. With a tolerance, each key is also partitioned into time buckets.
    """
    history = (
        history.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_col)
        .agg(F.max(value_col).alias(value_col))
    )
    partition_cols = list(keys)
    like = facts if like is None else like
    if tolerance is not None:
        fact_bucket, history_buckets = _time_buckets(time_col, tolerance)
        facts = facts.withColumn("_block", fact_bucket)
        like = like.withColumn("_block", fact_bucket)
        history = history.withColumn("_block", F.explode(history_buckets))
        partition_cols.append("_block")
    hot_keys = HotGroups.find(like, partition_cols)
    events = hot_keys.replicate(history).select(
        *partition_cols,
        SALT_COLUMN,
        time_col,
        F.struct(time_col, value_col).alias("_event")
    )
    window = Window.partitionBy(*partition_cols, SALT_COLUMN).orderBy(
        time_col, F.col("_event").isNull()
    )
    latest_event = F.last("_event", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = (
        hot_keys.scatter(facts)
        .unionByName(events, allowMissingColumns=True)
        .withColumn("_latest", latest_event)
    )
    matched_value = F.col("_latest")[value_col]
    if tolerance is not None:
        matched_value = F.when(
            F.col(time_col) - F.col("_latest")[time_col] <= tolerance, matched_value
        )
    return (
        combined.where(F.col("_event").isNull())
        .withColumn(value_col, matched_value)
        .drop("_event", "_latest", "_block", SALT_COLUMN)
    )


def _time_buckets(time_col: str, tolerance: int) -> tuple[Column, Column]:
    """Return a row's time bucket and the buckets it can match as history, including the next if within tolerance."""
    bucket_width = 8 * max(tolerance, 1)
    first_bucket = F.floor(F.col(time_col) / bucket_width)
    last_bucket = F.floor((F.col(time_col) + tolerance) / bucket_width)
    return first_bucket, F.sequence(first_bucket, last_bucket)
