"""Shared scratch space, in the folder that the cluster names in ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from skylag.sources.filesystem import join_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory, which is shared by all executors and survives executor loss.

    If none is configured, a local session uses a temporary directory that Spark deletes when the session ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = join_path(f"file://{SparkFiles.getRootDirectory()}", "scratch")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in the shared scratch space."""
    return join_path(get_scratch_root(spark), f"skylag-{purpose}-{uuid.uuid4().hex}")


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared scratch space."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame in memory or on local disk for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory that the executors have for caching."""
    tracker = spark.sparkContext._jsc.sc().statusTracker()
    sizes = sorted(
        info.totalOnHeapStorageMemory() for info in tracker.getExecutorInfos()
    )
    # The list includes the driver without identifying it, so drop the largest entry for a conservative estimate.
    return sum(sizes[:-1] or sizes)
