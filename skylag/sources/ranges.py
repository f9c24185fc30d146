"""Read lines from text files by byte range, directly on the executors.

Files are split into ranges, which are bin-packed into tasks of similar size, so a large file spans many tasks
and many small files share one. A line belongs to the range in which it starts. Compressed files are detected by
their magic bytes and streamed by the task that owns their first range. No file names are excluded.

Executors open files through PyArrow. For schemes not listed in ``spark.skylag.directSchemes``, Spark loads whole
files for them where possible; only the remaining files need a PyArrow filesystem for that scheme.
"""

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import BinaryIO, Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import settings
from skylag.shipping import ship_library
from skylag.sources.compression import SIGNATURE_BYTES, detect_codec, open_decompressed
from skylag.sources.filesystem import (
    FileEntry,
    FileSystem,
    join_path,
    get_arrow_filesystem,
    spark_can_open,
    without_wildcards,
)
from skylag.sources.tables import create_small_df

# "lines": all lines; "header": a file's first non-blank line; "records": the non-blank lines after the header.
LineSelection = Literal["lines", "header", "records"]

_COLUMNS = ["file_path", "block", "position", "line_text"]
_LINES_DDL = "file_path string, block bigint, position bigint, line_text string"
_RANGES_DDL = "task int, file_path string, start bigint, end bigint"
_FIRST_CHUNK_BYTES = 1 << 14
_CHUNK_BYTES = 1 << 22
_MAX_FETCH_BYTES = 256 << 20
_LINE_END_PATTERN = re.compile(rb"\r\n?|\n")


def supports_direct_read(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's URI scheme is configured for direct reads on the executors."""
    return FileSystem(spark, folder).resolved(folder).partition(":")[
        0
    ] in settings.get_direct_schemes(spark)


def read_ranges(
    spark: SparkSession,
    folder: str,
    files: Sequence[FileEntry],
    range_bytes: int,
    selection: LineSelection,
) -> DataFrame:
    """Read lines as ``file_path``, ``block`` (range start offset), ``position`` in the range, and ``line_text``."""
    ship_library(spark)
    location = FileSystem(spark, folder).resolved(folder)
    use_spark_reader = not supports_direct_read(spark, folder)
    spark_files = {
        f
        for f in files
        if use_spark_reader and spark_can_open(f.name) and f.n_bytes <= _MAX_FETCH_BYTES
    }
    sources = (
        {None: _read_binary_files(spark, folder, sorted(spark_files))}
        if spark_files
        else {}
    )
    if len(spark_files) < len(files):
        sources[location] = _bin_pack_ranges(
            spark, sorted(set(files) - spark_files), range_bytes
        )
    line_dfs = (
        ranges.mapInArrow(partial(_read_task_ranges, uri, selection), _LINES_DDL)
        for uri, ranges in sources.items()
    )
    return reduce(DataFrame.union, line_dfs)


def stream_records(folder: str, files_df: DataFrame) -> DataFrame:
    """Read records like :func:`read_ranges` from a stream of ``file_path`` and ``n_bytes``, without collecting it."""
    spark = files_df.sparkSession
    ship_library(spark)
    range_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ranges = files_df.where("n_bytes > 0").selectExpr(
        "*", f"explode(sequence(0, n_bytes - 1, {range_bytes}L)) AS start"
    )
    repartitioned_df = ranges.withColumn(
        "end", F.least(F.col("start") + range_bytes, "n_bytes")
    ).repartition("file_path", "start")
    return repartitioned_df.mapInArrow(
        partial(
            _read_task_ranges, FileSystem(spark, folder).resolved(folder), "records"
        ),
        _LINES_DDL,
    )


def _bin_pack_ranges(
    spark: SparkSession, files: Sequence[FileEntry], range_bytes: int
) -> DataFrame:
    """Pack byte ranges into tasks sized by Spark's file source settings. Row order is deterministic across retries."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    ranges = [
        (file.name, start, min(start + range_bytes, file.n_bytes))
        for file in files
        for start in range(0, file.n_bytes, range_bytes)
    ]
    costs = (
        np.array([end - start for _, start, end in ranges], np.int64)
        + sql_conf.filesOpenCostInBytes()
    )
    task_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        costs.sum() // spark.sparkContext.defaultParallelism + 1,
    )
    task_ids = np.unique((np.cumsum(costs) - costs) // task_bytes, return_inverse=True)[
        1
    ].tolist()
    ranges_df = create_small_df(
        spark,
        ((task_id, *bounds) for task_id, bounds in zip(task_ids, ranges)),
        _RANGES_DDL,
    )
    return ranges_df.repartitionById(
        max(task_ids, default=0) + 1, "task"
    ).sortWithinPartitions("file_path", "start")


def _read_binary_files(
    spark: SparkSession, folder: str, files: Sequence[FileEntry]
) -> DataFrame:
    paths = [without_wildcards(join_path(folder, file.name)) for file in files]
    binary_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return binary_df.selectExpr(
        "substring_index(path, '/', -1) AS file_path",
        "0L AS start",
        "length AS end",
        "content",
    )


def _read_task_ranges(
    location: str | None, selection: LineSelection, ranges: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a task's ranges, coalescing small Arrow batches to amortize the per-batch overhead."""
    buffered, n_bytes = [], 0
    for source, name, start, end in _open_ranges(location, ranges):
        codec = detect_codec(source.read_at(SIGNATURE_BYTES, 0), name)
        for positions, lines in _read_selected_lines(
            source, start, end, selection, codec
        ):
            names = pa.repeat(name, len(lines))
            blocks = pa.repeat(start, len(lines))
            buffered.append(
                pa.record_batch([names, blocks, positions, lines], _COLUMNS)
            )
            if (n_bytes := n_bytes + buffered[-1].nbytes) >= _CHUNK_BYTES:
                yield pa.concat_batches(buffered)
                buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _open_ranges(
    location: str | None, ranges: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.NativeFile, str, int, int]]:
    fs, folder = get_arrow_filesystem(location) if location else (None, None)
    for row in (row for batch in ranges for row in batch.to_pylist()):
        name = row["file_path"]
        with (
            fs.open_input_file(join_path(folder, name))
            if location
            else pa.BufferReader(row["content"])
        ) as source:
            yield source, name, row["start"], row["end"]


def _read_selected_lines(
    source: pa.NativeFile,
    start: int,
    end: int,
    selection: LineSelection,
    codec: str | None = None,
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the positions and text of the selected lines in a range.

    Each range checks independently whether the header precedes it, which usually reads only the file's first bytes.
    """
    preceding_chunks = _read_range_lines(source, 0, start, codec)
    line_offset = 0
    is_past_header = (
        selection != "lines"
        and not codec
        and any(_is_nonblank(lines).any() for lines in preceding_chunks)
    )
    for lines in _read_range_lines(source, start, end, codec):
        if is_past_header and selection == "header":
            return
        indices = (
            np.arange(len(lines))
            if selection == "lines"
            else np.flatnonzero(_is_nonblank(lines))
        )
        if selection != "lines" and len(indices) and not is_past_header:
            indices = indices[:1] if selection == "header" else indices[1:]
            is_past_header = True
        yield line_offset + indices, lines.take(indices)
        line_offset += len(lines)


def _is_nonblank(lines: pa.Array) -> np.ndarray:
    return pc.binary_length(pc.ascii_ltrim(lines, " ")).to_numpy() > 0


def _read_range_lines(
    source: pa.NativeFile, start: int, end: int, codec: str | None
) -> Iterator[pa.Array]:
    """Yield chunks of the lines that start in a range. All lines of a compressed file belong to its first range."""
    if start == end:
        return
    if codec:
        yield from (
            ()
            if start
            else _split_lines(
                open_decompressed(source.get_stream(0, source.size()), codec), True
            )
        )
    else:
        aligned_start = _find_next_line_start(source, start)
        aligned_end = _find_next_line_start(source, end)
        yield from _split_lines(
            source.get_stream(aligned_start, aligned_end - aligned_start), not start
        )


def _find_next_line_start(source: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if not offset:
        return 0
    for chunk_start in range(offset - 1, source.size(), _FIRST_CHUNK_BYTES):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        match = _LINE_END_PATTERN.search(
            source.read_at(_FIRST_CHUNK_BYTES + 1, chunk_start)
        )
        if match and match.start() < _FIRST_CHUNK_BYTES:
            return chunk_start + match.end()
    return source.size()


def _split_lines(stream: BinaryIO, is_file_start: bool) -> Iterator[pa.Array]:
    """Split a stream into chunks of lines. Latin-1 preserves the raw bytes while CR, LF and CRLF are normalized."""
    reader = io.TextIOWrapper(stream, "latin-1")
    n_bytes = _FIRST_CHUNK_BYTES
    while chunk := (reader.read(n_bytes) + reader.readline()).encode("latin-1"):
        complete_lines = chunk.removeprefix(
            codecs.BOM_UTF8 if is_file_start else b""
        ).removesuffix(b"\n")
        yield pc.split_pattern(pa.array([complete_lines]), b"\n").flatten().view(
            pa.string()
        )
        is_file_start, n_bytes = False, _CHUNK_BYTES
