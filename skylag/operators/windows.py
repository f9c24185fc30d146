"""Skew-resistant window computations that keep partition sizes bounded for hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.operators.skew import SALT_COLUMN, HotGroups


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    sum_cols: dict[str, str],
    start: int,
    end: int,
) -> DataFrame:
    """Add per-key sliding sums over the range ``position_col + start`` to ``position_col + end``.

    ``df`` must have one row per key and integer position. ``sum_cols`` maps each output column to
    its source column. Each key's range is split into blocks, padded with the rows needed from
    adjacent blocks, so a task holds at most one block of one key at a time.
    """
    block_size = 16 * max(abs(start), abs(end), 1)
    position = F.col(position_col)
    target_blocks = F.sequence(
        F.floor((position - max(end, 0)) / block_size),
        F.floor((position - min(start, 0)) / block_size),
    )
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rangeBetween(start, end)
    )
    return (
        df.withColumn("_block", F.explode(target_blocks))
        .withColumns(
            {name: F.sum(source).over(window) for name, source in sum_cols.items()}
        )
        .where(F.col("_block") == F.floor(position / block_size))
        .drop("_block")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_id: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Replace each of ``columns`` with its per-key cumulative sum by ``position_col``, treating nulls as zero.

    ``df`` must have one row per key and position, and ``block_id`` must number contiguous position ranges
    in ascending order. Each block is summed independently, then offset by the totals of the preceding blocks.
    """
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block_id)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = blocked_df.groupBy(*block_keys).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    offsets_df = totals_df.select(
        *block_keys,
        *(F.sum(name).over(offset_window).alias(f"_before_{name}") for name in columns),
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.zeroifnull(F.sum(name).over(block_window))
        + F.zeroifnull(f"_before_{name}")
        for name in columns
    }
    return blocked_df.join(offsets_df, block_keys).withColumns(sums).select(*df.columns)


def with_next_position(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    block_id: Column,
    output_col: str,
) -> DataFrame:
    """Add each key's next position, or null, as ``output_col``. Computed in blocks, like :func:`running_sums`."""
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumn("_block", block_id)
    block_starts_df = blocked_df.groupBy(*block_keys).agg(
        F.min(position_col).alias(output_col)
    )
    next_starts_df = block_starts_df.withColumn(
        output_col, F.lead(output_col).over(Window.partitionBy(*keys).orderBy("_block"))
    )
    next_in_block = F.lead(position_col).over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    return blocked_df.join(next_starts_df, block_keys).select(
        *df.columns, F.coalesce(next_in_block, output_col).alias(output_col)
    )


def apply_timeline_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``window_fn`` to each group's rows, ordered by ``time_col``, in a single shuffle.

    ``window_fn`` receives the DataFrame and its window spec. A row's result may depend only on that
    row and the top row of any time step (the one with the greatest ``tiebreak_col``), and must be
    unaffected by duplicate top rows. This allows hot groups to be salted, with their top rows
    replicated to every salt bucket.
    """
    hot_groups = HotGroups.find(df, keys)
    salted_df = hot_groups.scatter(df).withColumn("_is_copy", F.lit(False))
    if hot_groups:
        top_row = F.max_by(F.struct(*df.columns), tiebreak_col).alias("_leader")
        top_rows_df = (
            hot_groups.members(df)
            .groupBy(*keys, time_col)
            .agg(top_row)
            .select("_leader.*")
        )
        salted_df = salted_df.unionByName(
            hot_groups.replicate(top_rows_df).withColumn("_is_copy", F.lit(True))
        )
    result_df = window_fn(
        salted_df, Window.partitionBy(*keys, SALT_COLUMN).orderBy(time_col)
    )
    return result_df.where(~F.col("_is_copy")).drop("_is_copy", SALT_COLUMN)
