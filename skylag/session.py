"""SparkSession factory with the recommended configuration for this library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs reuse a few hundred generated classes, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after every stage, and the default explain mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher's setting is used."""
    builder = SparkSession.builder.appName("skylag")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
