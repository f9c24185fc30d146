"""Per-document token counts for flat token files, which have no index.

A flat file is a sequence of token ids with an end-of-document id after each document. Files are split
into blocks that are scanned in parallel. A block alone does not show how many documents precede it or
where its first document starts; a prefix scan over one summary row per block supplies both.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skylag.llm.batches import map_batches
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.sources.filesystem import (
    FileSystem,
    get_arrow_filesystem,
    without_wildcards,
)
from skylag.sources.scratch import checkpoint_to_scratch

_BLOCKS_PER_BUCKET = 1024


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return ``file``, ``document`` (0-based per file), ``start``, ``n_tokens`` and ``is_terminated`` per document.

    ``id_type`` is the NumPy dtype of a token id. ``n_tokens`` excludes the end id, so two consecutive end ids
    delimit an empty document. Tokens after a file's last end id form an unterminated document, and trailing
    bytes that do not make up a whole token are ignored. Empty files, hidden files and empty folders produce
    no rows. A document may span any number of blocks.

    Executors read byte ranges through PyArrow's file systems: local and shared mounts, HDFS, S3 and GCS,
    including behind a mount table.
    """
    folder = FileSystem(spark, folder).resolved(folder)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(without_wildcards(folder))
    )
    files = listing.select(
        F.col("path").alias("file"),
        F.floor(F.col("length") / np.dtype(id_type).itemsize).alias("file_tokens"),
    )
    block_starts = F.sequence(
        F.lit(0).cast("long"),
        F.col("file_tokens") - 1,
        F.lit(block_tokens).cast("long"),
    )
    blocks = checkpoint_and_measure(
        files.where("file_tokens > 0").select(
            "*", F.explode(block_starts).alias("first_token")
        )
    )
    partitioned = blocks.rows.repartition(
        max(1, -(-blocks.n_rows // 4)), "file", "first_token"
    )
    schema = "file string, first_token bigint, ends array<bigint>, open_end bigint"
    scanned = checkpoint_to_scratch(
        map_batches(
            partitioned, partial(_scan_blocks, end_id, id_type, block_tokens), schema
        )
    )

    with_offsets = lookup_join(
        scanned, _compute_block_offsets(scanned, block_tokens), ["file", "first_token"]
    )
    ends = F.array_compact(F.array_append("ends", F.col("open_end")))
    documents = with_offsets.select("*", F.posexplode(ends).alias("place", "end"))
    previous_end = F.when(F.col("place") == 0, F.col("end_before")).otherwise(
        F.get("ends", F.col("place") - 1)
    )
    return documents.select(
        "file",
        (F.col("n_before") + F.col("place")).alias("document"),
        (previous_end + 1).alias("start"),
        (F.col("end") - previous_end - 1).alias("n_tokens"),
        (F.col("place") < F.size("ends")).alias("is_terminated"),
    )


def _compute_block_offsets(scanned: DataFrame, block_tokens: int) -> DataFrame:
    """Return, per block, the number of preceding end ids in its file and the position of the last one (-1 if none).

    The prefix scan runs within buckets of blocks and then across buckets, so a huge file does not cause skew.
    """
    bucket = F.floor(F.col("first_token") / (block_tokens * _BLOCKS_PER_BUCKET))
    block_stats = scanned.select(
        "file",
        "first_token",
        bucket.alias("stretch"),
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    bucket_stats = block_stats.groupBy("file", "stretch").agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    n_earlier, earlier_end = _scan(Window.partitionBy("file").orderBy("stretch"))
    bucket_offsets = bucket_stats.select(
        "file",
        "stretch",
        n_earlier.alias("n_earlier"),
        earlier_end.alias("earlier_end"),
    )
    n_in_bucket, end_in_bucket = _scan(
        Window.partitionBy("file", "stretch").orderBy("first_token")
    )
    return block_stats.join(bucket_offsets, ["file", "stretch"]).select(
        "file",
        "first_token",
        (F.col("n_earlier") + n_in_bucket).alias("n_before"),
        F.greatest("earlier_end", end_in_bucket).alias("end_before"),
    )


def _scan(window_spec: WindowSpec) -> tuple[Column, Column]:
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("n_ends").over(preceding), F.lit(0)), F.coalesce(
        F.max("last_end").over(preceding), F.lit(-1)
    )


def _scan_blocks(
    end_id: int, id_type: str, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's end id positions, plus the end-of-file position if the block ends its file mid-document."""
    id_bytes = np.dtype(id_type).itemsize
    for batch in batches:
        for file, file_tokens, first_token in zip(
            *(
                batch[name].to_pylist()
                for name in ("file", "file_tokens", "first_token")
            )
        ):
            n_tokens = min(block_tokens, file_tokens - first_token)
            filesystem, path = get_arrow_filesystem(file)
            with filesystem.open_input_file(path) as source:
                tokens = np.frombuffer(
                    source.read_at(n_tokens * id_bytes, first_token * id_bytes),
                    id_type,
                    n_tokens,
                )
            is_unterminated = (
                first_token + n_tokens == file_tokens and tokens[-1] != end_id
            )
            yield pa.record_batch(
                {
                    "file": [file],
                    "first_token": [first_token],
                    "ends": pa.array(
                        [first_token + np.flatnonzero(tokens == end_id)],
                        pa.list_(pa.int64()),
                    ),
                    "open_end": pa.array(
                        [file_tokens if is_unterminated else None], pa.int64()
                    ),
                }
            )
