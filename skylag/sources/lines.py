"""Read lines from a given set of text files.

Spark's text source is the fastest reader, but it infers the codec from the file extension, and headers can only be
told apart from records with one block per task. It is used wherever those constraints are acceptable. Large numbers
of small files, and files with unsupported names or wrong extensions, fall back to :mod:`skylag.sources.ranges`.
"""

import codecs
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.cells import has_content
from skylag.shipping import ship_library
from skylag.sources.compression import (
    BLOCK_FORMATS,
    SIGNATURE_BYTES,
    detect_codec,
    get_extension,
    extension_matches_codec,
)
from skylag.sources.filesystem import (
    FileEntry,
    FileSystem,
    join_path,
    spark_can_open,
    without_wildcards,
)
from skylag.sources.ranges import LineSelection, read_ranges
from skylag.sources.tables import create_small_df

_SCAN_DDL = "file_path string, block bigint, line_text string"
_FIRST_LINES_DDL = "file_path string, line_text string, blank_bytes bigint"
_MIN_BLOCK_BYTES = 4 << 20
_SMALL_FILE_BYTES = 16 << 20
# Up to this many small files get one task each, with their magic bytes checked on the driver without running a job.
_FILE_COUNT_THRESHOLD = 48
_WHOLE_FILE_SPLIT_BYTES = 1 << 48
_POSITION_BITS = 33


@dataclass(frozen=True)
class TextFiles:
    """A folder's non-empty files, read with Spark's text source (``scanned``) or by byte range (``ranged``)."""

    spark: SparkSession
    folder: str
    block_bytes: int
    scanned: Sequence[FileEntry]
    ranged: Sequence[FileEntry] = ()

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, entries: Sequence[FileEntry]
    ) -> "TextFiles":
        files = sorted(entry for entry in entries if entry.n_bytes)
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        bytes_per_core = (
            sum(file.n_bytes for file in files) // spark.sparkContext.defaultParallelism
        )
        block_bytes = min(max_partition_bytes, max(bytes_per_core, _MIN_BLOCK_BYTES))
        candidates = cls(
            spark,
            folder,
            block_bytes,
            [file for file in files if spark_can_open(file.name)],
        )
        scannable = candidates._without_unsuitable_small()._without_unsuitable_large()
        return replace(scannable, ranged=sorted(set(files) - set(scannable.scanned)))

    def lines(self) -> DataFrame:
        """Return ``file_path``, ``block`` (offset in the file), ``position`` (index in the block) and ``line_text``."""
        return self._with_ranged(
            _add_position(self._scan(self.scanned, self.block_bytes)), "lines"
        )

    def records(self) -> DataFrame:
        """Return the non-blank :meth:`lines` after each file's header; ``position`` is only valid for ordering."""
        return self._with_ranged(
            self._content(self.scanned).where("block > 0 OR position > 0"), "records"
        )

    def headers(self) -> DataFrame:
        """Return ``file_path`` and ``header`` (the first non-blank line), reading at most about one block per file."""
        small_file_headers = (
            self._content(self._small())
            .where("position = 0")
            .select("file_path", "line_text")
        )
        headers = small_file_headers.union(
            self._heads().select("file_path", "line_text")
        )
        return self._with_ranged(headers, "header").withColumnRenamed(
            "line_text", "header"
        )

    def _small(self) -> list[FileEntry]:
        return [
            file
            for file in self.scanned
            if file.n_bytes <= min(self.block_bytes, _SMALL_FILE_BYTES)
        ]

    def _without_unsuitable_small(self) -> "TextFiles":
        fs = FileSystem(self.spark, self.folder)
        small_files = set(self._small())

        def has_correct_extension(file: FileEntry) -> bool:
            return extension_matches_codec(
                file.name,
                fs.first_bytes(join_path(self.folder, file.name), SIGNATURE_BYTES),
            )

        def is_scannable(file: FileEntry) -> bool:
            if file in small_files:
                return len(
                    small_files
                ) <= _FILE_COUNT_THRESHOLD and has_correct_extension(file)
            # With a wrong block-format extension, Spark would parse text as a block length and run out of memory.
            return get_extension(
                file.name
            ) not in BLOCK_FORMATS or has_correct_extension(file)

        return replace(self, scanned=list(filter(is_scannable, self.scanned)))

    def _without_unsuitable_large(self) -> "TextFiles":
        """Keep a large file only if the text source finds a header, not codec magic bytes, in its first block."""
        scannable_names = {file.name for file in self._small()}
        if len(scannable_names) < len(self.scanned):
            line_prefix = F.substring(
                F.col("line_text").cast("binary"), 1, SIGNATURE_BYTES
            )
            header_prefixes = (
                self._heads()
                .where(F.col("blank_bytes") < self.block_bytes)
                .select("file_path", line_prefix)
            )
            scannable_names |= {
                name
                for name, first_bytes in header_prefixes.collect()
                if not detect_codec(first_bytes)
            }
        return replace(
            self,
            scanned=[file for file in self.scanned if file.name in scannable_names],
        )

    def _with_ranged(
        self, scanned_df: DataFrame, selection: LineSelection
    ) -> DataFrame:
        if not self.ranged:
            return scanned_df
        ranged_df = read_ranges(
            self.spark, self.folder, self.ranged, self.block_bytes, selection
        )
        return scanned_df.union(ranged_df.select(*scanned_df.columns))

    def _content(self, files: Sequence[FileEntry]) -> DataFrame:
        return _add_position(
            self._scan(files, self.block_bytes).where(has_content(F.col("line_text")))
        )

    def _heads(self) -> DataFrame:
        """Return each large file's header and an upper bound on its byte offset; tasks stop once they find it.

        A file that cannot be decompressed with the codec its extension implies produces no row.
        """
        large_files = sorted(set(self.scanned) - set(self._small()))
        if not large_files:
            return create_small_df(self.spark, [], _FIRST_LINES_DDL)
        ship_library(self.spark)
        return self._scan(
            large_files, _WHOLE_FILE_SPLIT_BYTES, ignoreCorruptFiles="true"
        ).mapInArrow(_find_first_nonblank_line, _FIRST_LINES_DDL)

    def _scan(
        self, files: Sequence[FileEntry], block_bytes: int, **options: str
    ) -> DataFrame:
        """Scan files with one block per partition, so a line's index in its partition is its index in its block.

        Splits are planned by the session that opened the files, so they are opened in a copy of the caller's
        session with ``openCostInBytes`` set to the block size, which stops blocks from sharing a partition.
        """
        empty_df = create_small_df(self.spark, [], _SCAN_DDL)
        if not files:
            return empty_df
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            # Cluster-level configs cannot be set per session and do not affect file reads.
            with suppress(AnalysisException):
                session.conf.set(name, value)
        session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
        session.conf.unset("spark.sql.files.maxPartitionNum")
        parallelism = self.spark.sparkContext.defaultParallelism
        session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
        )
        paths = [without_wildcards(join_path(self.folder, file.name)) for file in files]
        lines = session.read.options(**options).text(paths, recursiveFileLookup=True)
        name = F.col("_metadata.file_name")
        decoded_name = F.when(
            name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        ).otherwise(name)
        return empty_df.union(
            lines.select(decoded_name, "_metadata.file_block_start", "value")
        )


def _add_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "position", F.monotonically_increasing_id() % (1 << _POSITION_BITS)
    )


def _find_first_nonblank_line(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blank_bytes = len(codecs.BOM_UTF8)
    for batch in batches:
        lines = batch["line_text"]
        header_index = pc.index(
            pc.not_equal(pc.ascii_trim(lines, " "), ""), True
        ).as_py()
        blank_lines = lines if header_index < 0 else lines[:header_index]
        blank_bytes += pc.sum(pc.binary_length(blank_lines), min_count=0).as_py() + len(
            b"\r\n"
        ) * len(blank_lines)
        if header_index >= 0:
            header_row = batch.select(["file_path", "line_text"]).slice(header_index, 1)
            yield header_row.append_column("blank_bytes", pa.array([blank_bytes]))
            return
