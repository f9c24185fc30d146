"""Parquet file streams of take-off and landing messages, which may be late or duplicated."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skylag.schema import TABLE_SCHEMAS
from skylag.shipping import ship_library
from skylag.sources.filesystem import FileSystem, join_path, without_wildcards
from skylag.sources.scratch import cached
from skylag.streaming.runner import TriggerConfig, create_file_stream_reader


def read_messages(
    spark: SparkSession, path: str, table_name: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a directory or a single file as a stream, using the predefined schema of ``table_name``."""
    pattern = without_wildcards(path)
    if FileSystem(spark, path).is_file(path):
        # A file stream's base path must be a directory, so match a single file with a glob in its parent.
        folder, _, name = pattern.rpartition("/")
        pattern = join_path(folder, f"{{{name}}}")
    return (
        create_file_stream_reader(spark, trigger)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(pattern)
    )


def build_deduplicating_writer(
    messages_df: DataFrame,
    ids: Sequence[str],
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each batch's new messages to ``batch_fn``, dropping duplicates however late they are.

    The state stores only the ``ids`` columns. Spark's streaming deduplication shuffles every duplicate, so a hot
    key would overload one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    ship_library(messages_df.sparkSession)
    prefiltered_df = messages_df.where(
        F.arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()(
            F.struct(*ids)
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize every batch, even a replayed one, because evaluating it is what updates the state store.
            batch_df.count()
            batch_fn(batch_df, batch_id)

    return prefiltered_df.dropDuplicates(list(ids)).writeStream.foreachBatch(
        process_batch
    )


def _is_first_occurrence(ids: pa.Array) -> pa.Array:
    """Return a mask of the first occurrence of each key within the Arrow batch."""
    keys = pa.Table.from_struct_array(ids)
    is_first = np.zeros(len(ids), bool)
    indexed_keys = keys.append_column("row", pa.array(np.arange(len(ids))))
    first_rows = indexed_keys.group_by(keys.column_names, use_threads=False).aggregate(
        [("row", "min")]
    )
    is_first[first_rows["row_min"].to_numpy()] = True
    return pa.array(is_first)
