"""Partition-level writes to plain Parquet tables that stay readable with ``spark.read.parquet`` throughout.

New rows are written to a hidden staging directory and then renamed into place. Replaced data is moved to
``_superseded``, or deleted if the same writer created it.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skylag.sources.filesystem import FileSystem, join_path, without_wildcards
from skylag.sources.versions import VersionedFolder

# A partition value, or a tuple of values for a table with several partition columns.
PartitionKey = int | tuple[int, ...]

_PARTITION_COLUMN = "part"
_SUPERSEDED_DIR = "_superseded"
_BATCH_COLUMN = "batch"
_BATCH_METADATA_FILE = "_notes.json"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


class PartitionedTable:
    """A Parquet table partitioned by integer columns, with support for overwriting individual partitions.

    Each write is committed before its partitions are moved into place. Writers should call :meth:`recovered`
    first to finish the moves of an interrupted write. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, by: Sequence[str] = (_PARTITION_COLUMN,)
    ):
        self._spark = spark
        self._folder = folder
        self._by = by
        self._fs = FileSystem(spark, folder)
        self._writes = VersionedFolder(spark, folder)
        self._own_parts: set[str] = set()

    def exists(self) -> bool:
        return self._writes.latest() is not None

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit, or an empty dict before the first write."""
        last_commit = self._writes.latest()
        return last_commit.details["notes"] if last_commit else {}

    def recovered(self) -> Self:
        if last_commit := self._writes.latest():
            self._move_into_place(last_commit.details["draft"])
        return self

    def read(
        self,
        partitions: Collection[PartitionKey] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all). Before the first write, return an empty DataFrame with ``schema``."""
        last_commit = (
            self._writes.current() if schema is None else self._writes.latest()
        )
        if last_commit is None:
            return self._spark.read.schema(schema).parquet()
        paths = (
            [self._folder]
            if partitions is None
            else [join_path(self._folder, self._path(key)) for key in partitions]
        )
        stored_schema = StructType.fromJson(last_commit.details["schema"])
        reader = self._spark.read.schema(stored_schema).option("basePath", self._folder)
        return reader.parquet(
            *map(without_wildcards, filter(self._fs.exists, paths))
        ).select(*stored_schema.names)

    def replace_parts(
        self,
        rows: DataFrame,
        partition_expr: Column | None = None,
        notes: dict | None = None,
        touched: Collection[PartitionKey] = (),
        is_clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any other partitions listed in ``touched``.

        ``partition_expr`` computes the partition value if ``rows`` lacks the partition columns. Writes are idempotent.
        Set ``is_clustered`` when each task holds only a few partitions, to skip the shuffle and sort.
        """
        staging_name = _new_staging_name()
        keyed_df = (
            rows
            if partition_expr is None
            else rows.withColumn(_PARTITION_COLUMN, partition_expr)
        )
        with _concurrent_file_writers(self._spark) if is_clustered else nullcontext():
            clustered_df = (
                keyed_df if is_clustered else keyed_df.hint("rebalance", *self._by)
            )
            clustered_df.write.partitionBy(*self._by).parquet(
                join_path(self._folder, staging_name)
            )
        written_paths = self._parts_in(join_path(self._folder, staging_name))
        if not (written_paths or touched or self.exists()):
            # Readers need at least one file to infer the schema.
            touched = [(0,) * len(self._by)]
        for path in set(map(self._path, touched)) - set(written_paths):
            keyed_df.drop(*self._by).limit(0).write.parquet(
                join_path(self._folder, staging_name, path)
            )
        self._commit(staging_name, rows.schema, written_paths, notes)

    def _commit(
        self,
        staging_name: str,
        schema: StructType,
        written_paths: Collection[str],
        notes: dict | None,
    ) -> None:
        self._writes.publish(
            {"schema": schema.jsonValue(), "draft": staging_name, "notes": notes or {}}
        )
        self._move_into_place(staging_name)
        self._own_parts.update(written_paths)
        self._fs.remove(join_path(self._folder, staging_name))

    def _path(self, key: PartitionKey) -> str:
        values = key if isinstance(key, tuple) else (key,)
        return "/".join(
            f"{column}={value}" for column, value in zip(self._by, values, strict=True)
        )

    def _parts_in(self, folder: str) -> list[str]:
        paths = [()] if self._fs.exists(folder) else []
        for _ in self._by:
            paths = [
                (*path, name)
                for path in paths
                for name in self._fs.subfolders(join_path(folder, *path))
            ]
        return ["/".join(path) for path in paths]

    def _move_into_place(self, staging_name: str) -> None:
        for path in self._parts_in(join_path(self._folder, staging_name)):
            target_path = join_path(self._folder, path)
            if path in self._own_parts:
                self._fs.remove(target_path)
            elif self._fs.exists(target_path):
                self._fs.move(
                    target_path,
                    join_path(self._folder, _SUPERSEDED_DIR, staging_name, path),
                )
            self._fs.move(join_path(self._folder, staging_name, path), target_path)


class UnpartitionedTable(PartitionedTable):
    """A single-partition table that is fully overwritten on every write."""

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
    ) -> None:
        staging_name = _new_staging_name()
        rows.write.parquet(
            join_path(self._folder, staging_name, self._path(0)),
            partitionBy=list(partition_by),
        )
        self._commit(staging_name, rows.schema, [self._path(0)], notes)


def overwrite_table(rows: DataFrame, output_dir: str, name: str) -> None:
    """Overwrite the Parquet table ``name`` in ``output_dir`` with ``rows``."""
    fs = FileSystem(rows.sparkSession, output_dir)
    staging_name = _new_staging_name()
    rows.write.parquet(join_path(output_dir, staging_name))
    if fs.exists(join_path(output_dir, name)):
        fs.move(
            join_path(output_dir, name),
            join_path(output_dir, _SUPERSEDED_DIR, staging_name),
        )
    fs.move(join_path(output_dir, staging_name), join_path(output_dir, name))


def append_batch(
    rows: DataFrame,
    folder: str,
    batch_id: int,
    notes: dict | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Atomically append a batch and its metadata to a Parquet table, unless ``batch_id`` is already committed."""
    fs = FileSystem(rows.sparkSession, folder)
    target_path = join_path(folder, f"{_BATCH_COLUMN}={batch_id}")
    if not fs.exists(target_path):
        staging_path = join_path(folder, _new_staging_name())
        rows.write.parquet(staging_path, partitionBy=list(partition_by))
        if notes:
            fs.write_text(
                join_path(staging_path, _BATCH_METADATA_FILE), json.dumps(notes)
            )
        fs.rename(staging_path, target_path)


def read_batch_metadata(spark: SparkSession, folder: str, batch_id: int) -> dict:
    """Return the metadata stored with a batch, or an empty dict if the batch or its metadata is missing."""
    fs = FileSystem(spark, folder)
    path = join_path(folder, f"{_BATCH_COLUMN}={batch_id}", _BATCH_METADATA_FILE)
    return json.loads(fs.read_text(path)) if fs.exists(path) else {}


def count_batches(spark: SparkSession, folder: str) -> int:
    fs = FileSystem(spark, folder)
    return (
        sum(name.startswith(f"{_BATCH_COLUMN}=") for name in fs.subfolders(folder))
        if fs.exists(folder)
        else 0
    )


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written by :func:`append_batch`. ``schema`` may include the ``batch`` partition column."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    paths = (
        [without_wildcards(folder)] if FileSystem(spark, folder).exists(folder) else []
    )
    return spark.read.schema(read_schema).parquet(*paths).select(*read_schema.names)


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per partition, sorting only if it exceeds the writer limit."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _new_staging_name() -> str:
    return f"_write-{uuid.uuid4().hex}"
