"""Streaming inference of each flight's arrival delay at take-off."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.values import total
from skylag.models.recipe import RegressionModel
from skylag.sources.partitions import append_batch, read_batches
from skylag.streaming.messages import build_deduplicating_writer, read_messages
from skylag.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run,
    get_output_table_path,
)

_PREDICTIONS_DDL = (
    "takeoff_id bigint, off_at timestamp_ntz, n_filled int, prediction double"
)


def load_streaming_model(spark: SparkSession, model_dir: str) -> RegressionModel:
    """Load a saved model and check that it can score messages without categorical feature lookups."""
    model = RegressionModel.load(spark, model_dir)
    if model.encoder.vocabulary.parts:
        raise ValueError(
            f"The model in {model_dir} has categorical features; live scoring needs one without"
        )
    return model


def score_takeoffs(
    spark: SparkSession,
    takeoffs_path: str,
    model_dir: str,
    output: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Append one prediction per take-off, imputing missing features with the model's means.

    Take-offs are deduplicated by ``takeoff_id`` alone, so they are not rescored when the model is replaced.
    """
    model = load_streaming_model(spark, model_dir)
    n_missing = total(
        *(F.col(feature).isNull().cast("int") for feature in model.linear.weights)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.predict(batch_df.withColumn("n_filled", n_missing))
        append_batch(
            scored_df.select("takeoff_id", "off_at", "n_filled", "prediction"),
            get_output_table_path(output),
            batch_id,
        )

    run(
        spark,
        build_deduplicating_writer(
            read_messages(spark, takeoffs_path, "takeoffs", trigger_config),
            ["takeoff_id"],
            score_batch,
        ),
        output,
        trigger_config,
    )


def read_takeoff_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far, each with its number of imputed features."""
    return read_batches(spark, get_output_table_path(output), _PREDICTIONS_DDL)
