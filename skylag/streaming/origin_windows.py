"""Streaming departure-delay and taxi-out metrics per airport, over sliding windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.sources.partitions import PartitionedTable
from skylag.streaming.messages import build_deduplicating_writer, read_messages
from skylag.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run,
    get_output_table_path,
)

WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "30 minutes"
# Staleness compares the message's own sent_at and off_at, so it does not depend on processing time.
STALE_AFTER = "6 HOURS"

# Each window stores running aggregates that later batches merge into, plus the derived means for readers.
_TOTALS_DDL = (
    "origin string, window_start timestamp_ntz, n_takeoffs bigint, n_dep_delay bigint, sum_dep_delay bigint, "
    "n_taxi_out bigint, sum_taxi_out bigint, max_dep_delay int, mean_dep_delay double, mean_taxi_out double"
)


def track_origin_windows(
    spark: SparkSession,
    takeoffs: str,
    output_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Upsert one row per airport and window. Each batch overwrites only the affected daily partitions."""
    messages_df = (
        read_messages(spark, takeoffs, "takeoffs", trigger)
        .where(f"origin IS NOT NULL AND sent_at <= off_at + INTERVAL {STALE_AFTER}")
        .select("takeoff_id", "origin", "off_at", "dep_delay", "taxi_out")
    )
    merge_batch = partial(
        _merge_takeoffs,
        PartitionedTable(spark, get_output_table_path(output_dir)).recovered(),
    )
    run(
        spark,
        build_deduplicating_writer(messages_df, ["takeoff_id"], merge_batch),
        output_dir,
        trigger,
    )


def read_origin_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current metrics for every non-empty window."""
    totals_df = PartitionedTable(spark, get_output_table_path(output_dir)).read(
        schema=_TOTALS_DDL
    )
    return totals_df.select(
        "origin",
        "window_start",
        "n_takeoffs",
        "mean_dep_delay",
        "max_dep_delay",
        "mean_taxi_out",
    )


def _merge_takeoffs(
    table: PartitionedTable, takeoffs: DataFrame, batch_id: int
) -> None:
    if table.notes().get("batch_id") == batch_id:
        return
    increments_df = takeoffs.withColumn(
        "window", F.window("off_at", WINDOW_DURATION, SLIDE_DURATION)
    ).selectExpr(
        "origin",
        "window.start AS window_start",
        "1L AS n_takeoffs",
        "bigint(dep_delay IS NOT NULL) AS n_dep_delay",
        "bigint(dep_delay) AS sum_dep_delay",
        "bigint(taxi_out IS NOT NULL) AS n_taxi_out",
        "bigint(taxi_out) AS sum_taxi_out",
        "dep_delay AS max_dep_delay",
    )
    day = F.unix_date(F.col("window_start").cast("date"))
    existing_df = table.read(
        {epoch_day for (epoch_day,) in increments_df.select(day).distinct().collect()},
        _TOTALS_DDL,
    )
    agg_exprs = (
        (F.max if name.startswith("max_") else F.sum)(name).alias(name)
        for name in increments_df.columns[2:]
    )
    merged_df = (
        existing_df.select(increments_df.columns)
        .union(increments_df)
        .groupBy("origin", "window_start")
        .agg(*agg_exprs)
    )
    mean_exprs = {
        f"mean_{name}": F.try_divide(f"sum_{name}", f"n_{name}")
        for name in ("dep_delay", "taxi_out")
    }
    table.replace_parts(
        merged_df.withColumns(mean_exprs), day, notes={"batch_id": batch_id}
    )
