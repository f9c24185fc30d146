"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from skylag.sources.filesystem import join_path
from skylag.sources.scratch import is_local

# State grows unbounded without a watermark, so store it on disk rather than on the heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count only feeds a metric and costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a streaming query.

    :param every: processing-time trigger interval, such as ``"1 minute"``. If unset, the query
        processes the available data and stops.
    :param bytes_per_batch: maximum input size per micro-batch, in bytes.
    :param files_per_batch: maximum number of files per micro-batch; overrides ``bytes_per_batch``.
    """

    every: str | None = None
    bytes_per_batch: int = 256 * 1024**3
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def create_file_stream_reader(
    spark: SparkSession, pace: TriggerConfig
) -> DataStreamReader:
    """Create a stream reader that ingests each new file once, regardless of its modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if pace.files_per_batch:
        return reader.option("maxFilesPerTrigger", pace.files_per_batch)
    return reader.option("maxBytesPerTrigger", pace.bytes_per_batch)


def get_output_table_path(output: str) -> str:
    return join_path(output, "table")


def run(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: TriggerConfig
) -> None:
    """Run a streaming query until it catches up or is stopped, checkpointing under ``output``."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state stores; Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _default_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", join_path(output, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
