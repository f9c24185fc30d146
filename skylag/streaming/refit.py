"""Incrementally refit the linear model from a stream of labelled flights.

Each batch adds the moments of its new examples to those in the previous batch's metadata, so the fit is
exact over all examples seen so far and no example is counted twice.

Messages are joined through an append-only log. Each batch writes one row per take-off with its features, if
received, and the count and sum of its labels. A batch reads only the log entries that fall within
its own ``takeoff_id`` range.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.values import finite_or_null, all_not_null
from skylag.models.linear import fit_least_squares
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.operators.moments import Moments, compute_moments
from skylag.schema import CORE_FEATURES, LABEL
from skylag.sources.filesystem import join_path
from skylag.sources.partitions import (
    UnpartitionedTable,
    append_batch,
    read_batch_metadata,
    read_batches,
)
from skylag.sources.tables import create_small_df
from skylag.streaming.messages import build_deduplicating_writer, read_messages
from skylag.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run,
    get_output_table_path,
)

_COLUMNS = (*CORE_FEATURES, LABEL)


def refit_continuously(
    spark: SparkSession,
    takeoffs_path: str,
    landings_path: str,
    output_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Join each landing report to its take-off, regardless of arrival order, and publish the refitted model."""
    takeoffs_df = read_messages(spark, takeoffs_path, "takeoffs", trigger).where(
        all_not_null(*CORE_FEATURES)
    )
    is_valid = all_not_null("takeoff_id") & finite_or_null(F.col(LABEL)).isNotNull()
    landings_df = read_messages(spark, landings_path, "landings", trigger).where(
        is_valid
    )
    messages = takeoffs_df.select("takeoff_id", *CORE_FEATURES).unionByName(
        landings_df.select("takeoff_id", "landing_id", LABEL), allowMissingColumns=True
    )
    refit_model = partial(
        _refit_on_batch,
        join_path(output_dir, "messages"),
        UnpartitionedTable(spark, get_output_table_path(output_dir)).recovered(),
    )
    run(
        spark,
        build_deduplicating_writer(messages, ["takeoff_id", "landing_id"], refit_model),
        output_dir,
        trigger,
    )


def read_latest_coefficients(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``term``, ``coefficient`` and ``n_examples`` of the latest fit."""
    table = UnpartitionedTable(spark, get_output_table_path(output_dir))
    return (
        table.read()
        if table.exists()
        else _build_coefficients_df(spark, Moments.empty(_COLUMNS))
    )


def _refit_on_batch(
    log: str, published: UnpartitionedTable, messages: DataFrame, batch_id: int
) -> None:
    """Update the moments and publish the coefficients.

    The moments are committed atomically with their source messages, so a replayed batch only republishes the fit.
    """
    spark = messages.sparkSession
    if not read_batch_metadata(spark, log, batch_id):
        label_aggs = (
            F.count(LABEL).alias("n_labels"),
            F.zeroifnull(F.sum(LABEL)).alias("label_sum"),
        )
        incoming = checkpoint_and_measure(
            messages.groupBy("takeoff_id").agg(
                *(F.max(c).alias(c) for c in CORE_FEATURES), *label_aggs
            )
        )
        moments = compute_moments(
            _join_new_examples(incoming, log), _COLUMNS, weight="n_labels"
        )
        if previous_metadata := read_batch_metadata(spark, log, batch_id - 1):
            moments += Moments.from_json(previous_metadata)
        append_batch(
            incoming.rows.sortWithinPartitions("takeoff_id"),
            log,
            batch_id,
            moments.to_json(),
        )
    published.replace(
        _build_coefficients_df(
            spark, Moments.from_json(read_batch_metadata(spark, log, batch_id))
        )
    )


def _join_new_examples(incoming: Measured, log: str) -> DataFrame:
    """Return the batch's new training examples: all labels of new take-offs, and new labels of known ones.

    Multiple labels for a take-off are averaged and weighted by their count, which gives the same fit.
    """
    min_id, max_id = incoming.rows.agg(F.min("takeoff_id"), F.max("takeoff_id")).first()
    log_df = read_batches(incoming.rows.sparkSession, log, incoming.rows.schema)
    in_range_df = log_df.where(
        F.col("takeoff_id").between(F.lit(min_id), F.lit(max_id))
    )
    history_df = lookup_join(
        in_range_df, incoming.select("takeoff_id"), ["takeoff_id"], "left_semi"
    )
    combined_df = incoming.rows.withColumn("is_new", F.lit(True)).unionByName(
        history_df.withColumn("is_new", F.lit(False))
    )
    is_new = F.col("is_new")
    has_features = all_not_null(*CORE_FEATURES)
    label_aggs = (
        F.when(F.bool_or(is_new & has_features), F.sum(name))
        .otherwise(F.sum(F.when(is_new, F.col(name))))
        .alias(name)
        for name in ("n_labels", "label_sum")
    )
    examples_df = combined_df.groupBy("takeoff_id").agg(
        *(F.max(c).alias(c) for c in CORE_FEATURES), *label_aggs
    )
    return (
        examples_df.where(has_features)
        .where("n_labels > 0")
        .withColumn(LABEL, F.expr("label_sum / n_labels"))
    )


def _build_coefficients_df(spark: SparkSession, moments: Moments) -> DataFrame:
    terms = fit_least_squares(moments, LABEL, CORE_FEATURES).coefficients()
    rows = [(*term, moments.n) for term in terms]
    return create_small_df(
        spark, rows, "term string, coefficient double, n_examples bigint"
    )
