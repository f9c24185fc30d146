"""Pairwise comparison of rows within a bucket, with skewed buckets split into cells of bounded size.

Each left row in a bucket is compared with each right row. In a large bucket, both sides are split into
slices, and every combination of a left and a right slice forms its own cell. Each pair of rows is thus
compared exactly once, the pairs are never materialized, and no task holds an entire skewed bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import map_batches


def slice_count(n_rows: Column, slice_rows: int) -> Column:
    return F.ceil(n_rows / slice_rows).cast("int")


def compare_in_cells(rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """Replicate rows to their cells and apply ``compare`` to batches sorted by cell, side and id.

    ``rows`` has ``bucket``, ``id``, ``is_left``, ``is_right`` (a row may be both), the bucket's ``left_slices``
    and ``right_slices``, and any payload columns. ``compare`` receives ``cell`` in place of the slice counts.
    """
    id_hash = F.xxhash64("id")
    left_slice = F.pmod(id_hash, F.col("left_slices"))
    right_slice = F.pmod(id_hash, F.col("right_slices"))
    left_cells = F.transform(
        F.sequence(F.lit(0), F.col("right_slices") - 1), lambda i: _place(left_slice, i)
    )
    right_cells = F.transform(
        F.sequence(F.lit(0), F.col("left_slices") - 1), lambda i: _place(i, right_slice)
    )
    cells = (
        F.when(~F.col("is_right"), left_cells)
        .when(~F.col("is_left"), right_cells)
        .otherwise(F.array_union(left_cells, right_cells))
    )
    replicated_df = rows.select("*", F.inline(cells)).withColumns(
        {
            "cell": F.xxhash64("bucket", "left_slice", "right_slice"),
            "is_left": F.col("is_left") & (F.col("left_slice") == left_slice),
            "is_right": F.col("is_right") & (F.col("right_slice") == right_slice),
        }
    )
    cells_df = replicated_df.drop(
        "left_slices", "right_slices", "left_slice", "right_slice"
    )
    return map_batches(
        cells_df.repartition("cell").sortWithinPartitions("cell", "is_right", "id"),
        compare,
        schema,
    )


def _place(left: Column, right: Column) -> Column:
    return F.struct(
        left.cast("int").alias("left_slice"), right.cast("int").alias("right_slice")
    )
