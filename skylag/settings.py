"""Settings that control the choice of execution plan.

These are regular Spark session settings, so they can be tuned per cluster with ``--conf``.
They affect how a result is computed, never the result itself.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.skylag.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.skylag.rowsPerTask"
DIRECT_SCHEMES_KEY = "spark.skylag.directSchemes"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_direct_schemes(spark: SparkSession) -> list[str]:
    """Return the URI schemes that executors can access through PyArrow as well as through the Hadoop client."""
    return spark.conf.get(DIRECT_SCHEMES_KEY, "file").split(",")
