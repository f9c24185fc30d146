"""List and read folders of flight CSV files.

A folder's *data files* are the top-level files whose names do not start with ``_`` or a dot,
regardless of extension. Blank lines (empty or only spaces) are ignored. A file's first non-blank
line is its *header* and the rest are its *records*. Large files are split across tasks, small files
are packed into shared tasks, compression is detected from file content, and subfolders are never listed.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.functions.cells import split_cells, parse_integer_sql
from skylag.operators.joins import lookup_join
from skylag.schema import FLIGHT_COLUMNS, INTEGER_COLUMNS
from skylag.shipping import ship_library
from skylag.sources.filesystem import (
    FileEntry,
    FileSystem,
    is_mounted,
    get_arrow_filesystem,
)
from skylag.sources.lines import TextFiles
from skylag.sources.tables import create_small_df

# Sort key for the records within a file.
RECORD_ORDER_COLUMNS = ("block", "position")

_LISTING_DDL = "file_path string, n_bytes bigint"
_MAX_LISTING_TASKS = 32
_LISTING_BATCH_SIZE = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's top-level files as ``file_path``, ``n_bytes`` and ``is_hidden``.

    On a local disk or mount, listing names is cheap but each size needs a stat call, so files are sharded across
    tasks by name hash. Remote stores return names and sizes in bulk and are listed through the Hadoop client.
    """
    fs = _require_path(spark, folder)
    location = fs.resolved(folder)
    if is_mounted(location) and not fs.is_file(folder):
        ship_library(spark)
        n_tasks = min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
        shards = spark.range(n_tasks, numPartitions=n_tasks)
        listing = shards.mapInArrow(
            partial(_list_file_shards, get_arrow_filesystem(location)[1], n_tasks),
            _LISTING_DDL,
        )
    else:
        listing = create_small_df(
            spark, (entry[:2] for entry in fs.files(folder)), _LISTING_DDL
        )
    return listing.withColumn("is_hidden", ~is_data_file(F.col("file_path")))


def is_data_file(relative_path: Column) -> Column:
    """Return whether a path, relative to the folder, refers to a data file."""
    return relative_path.rlike(r"^[^/_.][^/]*\z")


def resolve_data_files(spark: SparkSession, path: str) -> tuple[str, list[FileEntry]]:
    """Return a folder and its data files. For a single-file path, return the parent folder and that file."""
    fs = _require_path(spark, path)
    folder = fs.qualified(path).rpartition("/")[0] if fs.is_file(path) else path
    return folder, [entry for entry in fs.files(path) if entry.name[0] not in "_."]


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a folder or a single file into the 29 flight columns.

    Cells map to columns by position and the header is ignored. Missing and empty cells become null,
    extra cells are dropped, non-integer values in integer columns become null,
    and ``NA`` is kept as is in string columns. Records are never dropped.
    """
    return read_typed_records(spark, path).select(*FLIGHT_COLUMNS)


def read_typed_records(
    spark: SparkSession, path: str, files: Sequence[FileEntry] | None = None
) -> DataFrame:
    """Read records like :func:`read_flights`, adding ``file_path`` and :data:`RECORD_ORDER_COLUMNS`.

    If ``files`` is given, only those files are read and the folder is not listed.
    """
    return parse_flight_lines(
        (
            _resolve_text_files(spark, path)
            if files is None
            else TextFiles.of(spark, path, files)
        ).records()
    )


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line_text`` of a batch or streaming DataFrame into the 29 flight columns."""
    lineage_columns = ("file_path", *RECORD_ORDER_COLUMNS)
    # The explode blocks predicate pushdown; otherwise each downstream filter would split the line again.
    cells = lines.select(
        *lineage_columns,
        F.explode(F.array(split_cells(F.col("line_text")))).alias("cells"),
    )
    raw_fields = cells.selectExpr(
        *lineage_columns,
        *(f"get(cells, {i}) AS {c}" for i, c in enumerate(FLIGHT_COLUMNS)),
    )
    parse_exprs = (
        parse_integer_sql(c) if c in INTEGER_COLUMNS else f"nullif({c}, '')"
        for c in FLIGHT_COLUMNS
    )
    return raw_fields.selectExpr(
        *lineage_columns,
        *(f"{sql} AS {column}" for sql, column in zip(parse_exprs, FLIGHT_COLUMNS)),
    )


def read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record as raw text, returning ``file_path`` and ``line_text``."""
    return _resolve_text_files(spark, folder).records().select("file_path", "line_text")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path`` and ``header`` for every data file that has a header."""
    return _resolve_text_files(spark, folder).headers()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of every data file as ``line_id`` (its line number), ``file_path`` and ``line_text``.

    An empty file produces one row with null text. Lines are numbered without shuffling them: a first
    pass counts the lines in each block to compute that block's starting line number.
    """
    lines = _resolve_text_files(spark, folder).lines()
    block_counts = lines.groupBy("file_path", "block").count()
    lines_before = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("block")
    ) - F.col("count")
    line_offsets = block_counts.select(
        "file_path", "block", (lines_before + 1).alias("shift")
    )
    numbered_lines = lookup_join(lines, line_offsets, ["file_path", "block"]).select(
        (F.col("position") + F.col("shift")).alias("line_id"), "file_path", "line_text"
    )
    empty_files = [
        (0, entry.name, None)
        for entry in resolve_data_files(spark, folder)[1]
        if not entry.n_bytes
    ]
    return numbered_lines.union(
        create_small_df(
            spark, empty_files, "line_id bigint, file_path string, line_text string"
        )
    )


def _require_path(spark: SparkSession, path: str) -> FileSystem:
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"There is no folder or file at {path}")
    return fs


def _resolve_text_files(spark: SparkSession, path: str) -> TextFiles:
    return TextFiles.of(spark, *resolve_data_files(spark, path))


def _list_file_shards(
    folder: str, n_shares: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_ids = {shard_id for batch in batches for shard_id in batch["id"].to_pylist()}
    with os.scandir(folder) as entries:
        shard_entries = (
            entry
            for entry in entries
            if zlib.crc32(os.fsencode(entry.name)) % n_shares in shard_ids
        )
        for files in batched(
            filter(os.DirEntry.is_file, shard_entries), _LISTING_BATCH_SIZE
        ):
            sizes = [file.stat().st_size for file in files]
            yield pa.record_batch(
                {"file_path": [file.name for file in files], "n_bytes": sizes}
            )
