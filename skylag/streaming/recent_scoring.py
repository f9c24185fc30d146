"""Streaming scoring with a bounded deduplication window, which allows old state to be evicted.

The state holds the first delivery of each message, and a watermark evicts it once no duplicate can arrive
within the window. This relies on receipt order: deliveries may be unordered within a micro-batch, but must all
be later than those of the previous batch. Files are processed in order of modification time,
and the job fails if a batch is out of order.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.dates import to_decimal_epoch_seconds
from skylag.sources.filesystem import join_path
from skylag.sources.partitions import append_batch, read_batch_metadata, read_batches
from skylag.sources.scratch import cached
from skylag.streaming.messages import read_messages
from skylag.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run,
    get_output_table_path,
)
from skylag.streaming.scoring import load_streaming_model

DEDUP_WINDOW = timedelta(hours=48)

# Spark drops rows exactly at the watermark and uses millisecond precision, but the window's end is inclusive.
_WATERMARK_MARGIN = timedelta(seconds=2)
# The initial watermark is the Unix epoch. Shift event times forward by about 2,000 years so pre-1970 rows aren't late.
_SHIFT_MICROSECONDS = 1 << 56
_PREDICTIONS_DDL = (
    "delivery_id bigint, takeoff_id bigint, in_limit boolean, prediction double"
)


class DeliveryOrderError(ValueError):
    """Raised when a batch contains a delivery that was received before one that is already processed."""


def score_deliveries(
    spark: SparkSession,
    deliveries_path: str,
    model_dir: str,
    output_dir: str,
    dedup_window: timedelta = DEDUP_WINDOW,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append a prediction per delivery, dropping duplicates received within ``dedup_window`` of the send time.

    Deliveries outside the window are always scored, even if they are duplicates, so no take-off is lost.
    """
    model = load_streaming_model(spark, model_dir)
    in_window = F.col("received_at").between(
        F.col("sent_at"), F.col("sent_at") + F.lit(dedup_window)
    )
    order_key = F.struct(
        _to_microseconds("received_at").alias("received"), "delivery_id"
    )
    scored_df = model.predict(
        read_messages(spark, deliveries_path, "takeoff_deliveries", pace)
    ).select(
        order_key.alias("place"),
        "takeoff_id",
        "sent_at",
        in_window.alias("in_limit"),
        "prediction",
    )
    first_deliveries_df = (
        scored_df.where("in_limit")
        .withColumn(
            "sent",
            F.timestamp_micros(
                F.greatest(_to_microseconds("sent_at") + _SHIFT_MICROSECONDS, F.lit(1))
            ),
        )
        .withWatermark(
            "sent",
            f"{(dedup_window + _WATERMARK_MARGIN) // timedelta(seconds=1)} seconds",
        )
        .groupBy("takeoff_id", "sent_at", "sent")
        .agg(F.min(F.struct("place", "prediction")).alias("first"))
        .selectExpr("first.*", "takeoff_id", "true AS in_limit", "true AS is_scored")
    )
    # Every delivery also bypasses the stateful operator, so batch order can be validated regardless of the watermark.
    combined_df = (
        scored_df.drop("sent_at")
        .withColumn("is_scored", ~F.col("in_limit"))
        .unionByName(first_deliveries_df)
    )
    run(
        spark,
        combined_df.writeStream.outputMode("update").foreachBatch(
            partial(_write_batch, get_output_table_path(output_dir))
        ),
        output_dir,
        pace,
    )


def read_delivery_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written so far."""
    return read_batches(spark, get_output_table_path(output_dir), _PREDICTIONS_DDL)


def read_dedup_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the state store keys of messages that could still receive a duplicate within the window."""
    return (
        spark.read.format("statestore")
        .load(join_path(output_dir, "checkpoint"))
        .select("key.takeoff_id", "key.sent_at")
    )


def _to_microseconds(timestamp_col: str) -> Column:
    return (to_decimal_epoch_seconds(F.col(timestamp_col)) * 1_000_000).cast("long")


def _write_batch(table: str, batch: DataFrame, batch_id: int) -> None:
    """Validate the batch order and append the new predictions.

    The aggregation re-emits a message whenever a duplicate arrives, so it is new only if first delivered in this batch.
    """
    with cached(batch):
        is_raw_delivery = ~(F.col("in_limit") & F.col("is_scored"))
        min_key, max_key = (
            batch.where(is_raw_delivery).agg(F.min("place"), F.max("place")).first()
        )
        high_water_mark = read_batch_metadata(
            batch.sparkSession, table, batch_id - 1
        ).get("reached")
        if high_water_mark and min_key and list(min_key) <= high_water_mark:
            raise DeliveryOrderError(
                f"Delivery {min_key.delivery_id} was received before {high_water_mark[1]}, which is done"
            )
        is_new = F.expr(
            f"place >= struct({min_key.received}L, {min_key.delivery_id}L)"
            if min_key
            else "false"
        )
        new_df = batch.where(F.col("is_scored") & is_new)
        predictions_df = new_df.select(
            "place.delivery_id", "takeoff_id", "in_limit", "prediction"
        )
        append_batch(
            predictions_df,
            table,
            batch_id,
            {"reached": list(max_key) if max_key else high_water_mark},
        )
