"""Incremental, exactly-once ingestion of CSV files into a flight table."""

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.flights.preparation import is_flown
from skylag.schema import FLIGHT_COLUMNS, FLIGHT_DDL, LABEL
from skylag.sources.csv_folder import (
    parse_flight_lines,
    resolve_data_files,
    is_data_file,
    read_typed_records,
)
from skylag.sources.filesystem import (
    IGNORED_SUFFIX,
    FileEntry,
    FileSystem,
    join_path,
    without_wildcards,
)
from skylag.sources.partitions import append_batch, read_batches
from skylag.sources.ranges import supports_direct_read, stream_records
from skylag.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_file_stream_reader,
    run,
    get_output_table_path,
)

_FILES_DDL = "path string, modificationTime timestamp, length bigint, content binary"
_FILES_PER_BATCH = 20_000


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    output_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append the records of data files that have not been ingested yet.

    Records are streamed with a fixed schema. The checkpoint tracks ingested files, and an interrupted batch is
    retried without exposing partial output. If the storage does not support direct reads on the executors,
    each batch instead passes a bounded list of files to Spark's readers.
    """

    def append_records(records_df: DataFrame, batch_id: int) -> None:
        append_batch(
            records_df.select("file_path", *FLIGHT_COLUMNS),
            get_output_table_path(output_dir),
            batch_id,
        )

    def read_and_append(files_df: DataFrame, batch_id: int) -> None:
        append_records(
            read_typed_records(
                spark, folder, [FileEntry(*file) for file in files_df.collect()]
            ),
            batch_id,
        )

    markers_dir = _write_ignored_file_markers(spark, folder, output_dir)
    if supports_direct_read(spark, folder):
        records_df = parse_flight_lines(
            stream_records(
                folder, _stream_new_files(spark, folder, markers_dir, trigger)
            )
        )
        writer = records_df.writeStream.foreachBatch(append_records)
    else:
        bounded_trigger = replace(
            trigger, files_per_batch=trigger.files_per_batch or _FILES_PER_BATCH
        )
        writer = _stream_new_files(
            spark, folder, markers_dir, bounded_trigger
        ).writeStream.foreachBatch(read_and_append)
    run(spark, writer, output_dir, trigger)


def read_ingested_flights(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records ingested so far, with ``file_path`` and the 29 flight columns."""
    return read_batches(
        spark, get_output_table_path(output_dir), f"file_path string, {FLIGHT_DDL}"
    )


def compute_file_totals(ingested_df: DataFrame) -> DataFrame:
    """Compute control totals per source file."""
    return ingested_df.groupBy("file_path").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_flown()).alias("n_flown"),
        F.count(LABEL).alias("n_labelled"),
        F.sum(LABEL).alias("sum_arr_delay"),
    )


def _write_ignored_file_markers(
    spark: SparkSession, folder: str, output_dir: str
) -> str:
    """At job startup, write a marker for each file whose name Spark's file source ignores. Return the marker directory."""
    fs = FileSystem(spark, output_dir)
    markers_dir = join_path(output_dir, "announced")
    fs.make_folder(markers_dir)
    for name, n_bytes, *_ in resolve_data_files(spark, folder)[1]:
        marker_path = join_path(markers_dir, hashlib.sha256(name.encode()).hexdigest())
        if name.endswith(IGNORED_SUFFIX) and not fs.exists(marker_path):
            fs.write_text(marker_path, f"{name}/{n_bytes}")
    return markers_dir


def _stream_new_files(
    spark: SparkSession, folder: str, markers_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream the ``file_path`` and ``n_bytes`` of each new data file."""

    def read_file_stream(path: str) -> DataFrame:
        reader = (
            create_file_stream_reader(spark, trigger)
            .format("binaryFile")
            .schema(_FILES_DDL)
        )
        return reader.load(without_wildcards(path), recursiveFileLookup=True)

    depth = join_path(FileSystem(spark, folder).qualified(folder), "file").count("/")
    normalized_path = F.replace("path", F.lit(":///"), F.lit(":/"))
    top_level_df = read_file_stream(folder).where(
        F.substring_index(normalized_path, "/", depth + 1) == normalized_path
    )
    discovered_df = top_level_df.select(
        F.substring_index("path", "/", -1).alias("file_path"), "length"
    )
    marker_fields = F.split(F.col("content").cast("string"), "/")
    new_files_df = discovered_df.union(
        read_file_stream(markers_dir).select(
            marker_fields[0], marker_fields[1].cast("long")
        )
    )
    return new_files_df.where(is_data_file(F.col("file_path"))).withColumnRenamed(
        "length", "n_bytes"
    )
