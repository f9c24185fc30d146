"""Monitor the deployed model's daily prediction error per carrier as landings arrive.

A later landing report supersedes an earlier one, and messages may arrive out of order and arbitrarily late.
To avoid unbounded operator state, the job stores messages in a deduplicated log partitioned by day,
then recomputes and overwrites only the days that a batch could have affected.
Batch processing is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.values import finite_or_null, all_not_null
from skylag.models.metrics import error_metrics
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.schema import LABEL
from skylag.sources.filesystem import join_path
from skylag.sources.partitions import PartitionedTable
from skylag.sources.scratch import cached
from skylag.streaming.messages import read_messages
from skylag.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run,
    get_output_table_path,
)
from skylag.streaming.scoring import load_streaming_model

_ERRORS_DDL = "off_date date, unique_carrier string, n_scored bigint, n_matched bigint, rmse double, bias double"


def track_prediction_error(
    spark: SparkSession,
    takeoffs_path: str,
    landings_path: str,
    model_dir: str,
    output_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Maintain one row of error metrics per take-off date and carrier."""
    model = load_streaming_model(spark, model_dir).linear
    scored_df = (
        read_messages(spark, takeoffs_path, "takeoffs", trigger)
        .where(all_not_null("off_at", *model.weights))
        .select(
            "takeoff_id",
            "off_at",
            "unique_carrier",
            model.prediction().alias("prediction"),
        )
    )
    landings_df = (
        read_messages(spark, landings_path, "landings", trigger)
        .where(
            all_not_null("takeoff_id", "on_at")
            & finite_or_null(F.col(LABEL)).isNotNull()
        )
        .select("takeoff_id", "on_at", "sent_at", "landing_id", LABEL)
    )
    day = F.unix_date(F.coalesce("off_at", "on_at").cast("date"))
    messages_df = scored_df.unionByName(
        landings_df, allowMissingColumns=True
    ).withColumn("day", day)
    table = PartitionedTable(spark, get_output_table_path(output_dir))
    log = PartitionedTable(spark, join_path(output_dir, "messages"))
    update_errors = partial(_update_daily_errors, table.recovered(), log.recovered())
    run(spark, messages_df.writeStream.foreachBatch(update_errors), output_dir, trigger)


def read_prediction_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the counts of scored and matched take-offs, RMSE and bias per day and carrier."""
    return PartitionedTable(spark, get_output_table_path(output_dir)).read(
        schema=_ERRORS_DDL
    )


def compute_daily_errors(messages_df: DataFrame) -> DataFrame:
    """Join each take-off to its most recently sent landing within 24 hours, then aggregate by day and carrier."""
    flight_cols = ("takeoff_id", "off_at", "unique_carrier", "prediction")
    takeoffs = checkpoint_and_measure(
        messages_df.dropna(subset="off_at")
        .select(*flight_cols)
        .dropDuplicates(["takeoff_id"])
    )
    landings_df = messages_df.dropna(subset="on_at").select(
        "takeoff_id", "on_at", "sent_at", "landing_id", LABEL
    )
    within_24_hours = "on_at BETWEEN off_at AND off_at + INTERVAL 24 HOURS"
    matched_df = lookup_join(landings_df, takeoffs, ["takeoff_id"], "inner").where(
        within_24_hours
    )
    latest_label = F.max_by(LABEL, F.struct("sent_at", "landing_id")).alias(LABEL)
    outcomes_df = (
        matched_df.unionByName(takeoffs.rows, allowMissingColumns=True)
        .groupBy(*flight_cols)
        .agg(latest_label)
    )
    return outcomes_df.groupBy(
        F.col("off_at").cast("date").alias("off_date"), "unique_carrier"
    ).agg(
        F.count("*").alias("n_scored"),
        F.count(LABEL).alias("n_matched"),
        *error_metrics(LABEL, "prediction", "rmse", "bias"),
    )


def _update_daily_errors(
    table: PartitionedTable, log: PartitionedTable, batch: DataFrame, _batch_id: int
) -> None:
    with cached(batch):
        day_type_pairs = (
            batch.select("day", F.col("off_at").isNull()).distinct().collect()
        )
        if not day_type_pairs:
            return
        log.replace_parts(
            log.read({day for day, _ in day_type_pairs}, batch.schema)
            .union(batch)
            .distinct(),
            F.col("day"),
        )
    # A landing can match a take-off from the same day or the previous day.
    affected_days = {day for day, _ in day_type_pairs} | {
        day - 1 for day, is_landing in day_type_pairs if is_landing
    }
    next_days = {day + 1 for day in affected_days} - affected_days
    messages_df = log.read(affected_days).union(
        log.read(next_days).where("off_at IS NULL")
    )
    table.replace_parts(compute_daily_errors(messages_df), F.unix_date("off_date"))
