"""Incrementally merge revisions (upserts and deletes) into the flight table.

The table is plain Parquet and holds only the current records, each with the revision that it came from.
Deletes are kept as tombstones in a separate table, so merges are idempotent and independent of order and batching.
Both tables are range-partitioned by ``flight_id``, and a batch rewrites only the partitions it affects.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag import settings
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.schema import FLIGHT_COLUMNS, FLIGHT_DDL
from skylag.sources.filesystem import join_path
from skylag.sources.partitions import (
    PartitionedTable,
    append_batch,
    count_batches,
    read_batches,
)
from skylag.sources.scratch import checkpoint_to_scratch
from skylag.sources.tables import load_table

_STORED_DDL = (
    f"flight_id bigint, {FLIGHT_DDL}, revision_id bigint, filed_at timestamp_ntz"
)
_STORED_COLUMNS = ("flight_id", *FLIGHT_COLUMNS, "revision_id", "filed_at")
_TASKS_PER_RANGE = 50


def merge_revisions(
    revisions: DataFrame, output: str, initial: DataFrame | None = None
) -> None:
    """Merge revisions into the table in ``output``, initializing it from ``initial`` if it does not exist.

    For each flight, the valid revision with the latest ``filed_at`` is applied, with ties going to the greatest
    ``revision_id``. Invalid revisions are appended to the rejected table with their reason.
    """
    if initial is not None and "flight_id" not in initial.columns:
        raise ValueError("Filings can only be merged into a table that has a flight_id")
    spark = revisions.sparkSession
    table = get_flight_table(spark, output).recovered()
    tombstone_table = PartitionedTable(
        spark, join_path(output, "withdrawn")
    ).recovered()
    if initial is None and not table.exists():
        raise FileNotFoundError(
            f"There is no flight table in {output} yet, so one to start from is needed"
        )
    valid_df = quarantine_invalid_revisions(revisions, output)
    id_ranges = table.notes() or _compute_id_ranges(initial)
    affected_partitions = {
        index
        for (index,) in valid_df.select(_id_range_index(**id_ranges))
        .distinct()
        .collect()
    }
    existing_df = table.read(affected_partitions, _STORED_DDL)
    if not table.exists():
        existing_df = existing_df.unionByName(initial, allowMissingColumns=True).select(
            *_STORED_COLUMNS
        )

    # Only revised records need deduplicating, so the other rows in their partitions skip the aggregation.
    is_unrevised = F.col("revision_id").isNull()
    is_delete = F.col("change_type").eqNullSafe("delete")
    tombstones_df = tombstone_table.read(
        affected_partitions, valid_df.drop(*FLIGHT_COLUMNS).schema
    )
    versions_df = valid_df.unionByName(tombstones_df, True).unionByName(
        existing_df.where(~is_unrevised), True
    )
    latest = F.max_by(
        F.struct(*versions_df.columns), F.struct("filed_at", "revision_id")
    ).alias("latest")
    latest_df = checkpoint_to_scratch(
        versions_df.groupBy("flight_id").agg(latest).select("latest.*")
    )
    unchanged_df = lookup_join(
        existing_df.where(is_unrevised),
        latest_df.select("flight_id"),
        ["flight_id"],
        "left_anti",
    )

    tombstone_table.replace_parts(
        latest_df.where(is_delete).drop(*FLIGHT_COLUMNS), _id_range_index(**id_ranges)
    )
    merged_df = unchanged_df.unionByName(
        latest_df.where(~is_delete).select(*_STORED_COLUMNS)
    )
    table.replace_parts(
        merged_df, _id_range_index(**id_ranges), id_ranges, affected_partitions
    )


def quarantine_invalid_revisions(revisions: DataFrame, output: str) -> DataFrame:
    """Append invalid revisions to the rejected table in ``output``, once each, and return the valid ones."""
    spark = revisions.sparkSession
    rejected_path = join_path(output, "rejected")
    checked_df = revisions.withColumn("reason", _rejection_reason())
    invalid_df = checked_df.dropna(subset="reason").dropDuplicates(["revision_id"])
    new = checkpoint_and_measure(
        invalid_df.join(
            read_batches(spark, rejected_path, checked_df.schema),
            "revision_id",
            "left_anti",
        )
    )
    n_batches = count_batches(spark, rejected_path)
    if new.n_rows or not n_batches:
        append_batch(new.rows, rejected_path, n_batches)
    return checked_df.where(F.col("reason").isNull()).select(
        *_STORED_COLUMNS, "change_type"
    )


def get_flight_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the flight table, which any Spark job can also read directly from the ``flights`` subfolder."""
    return PartitionedTable(spark, join_path(output, "flights"))


def current_flights(spark: SparkSession, output: str) -> DataFrame:
    """Return the merged flights, each with its source ``revision_id``, or null if it was never revised."""
    return get_flight_table(spark, output).read().drop("filed_at")


def rejected_revisions(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per rejected revision, with its ``reason``."""
    return load_table(spark, join_path(output, "rejected")).drop("batch")


def _compute_id_ranges(flights: DataFrame) -> dict:
    """Compute equal-width id ranges over the initial load, reserving as many again for flights added later."""
    n_rows, low, high = flights.agg(
        F.count("*"), F.min("flight_id"), F.max("flight_id")
    ).first()
    n_ranges = max(
        1,
        math.ceil(
            n_rows
            / (_TASKS_PER_RANGE * settings.get_rows_per_task(flights.sparkSession))
        ),
    )
    return {
        "low": low or 0,
        "width": ((high or 0) - (low or 0) + 1) / n_ranges,
        "last": 2 * n_ranges,
    }


def _id_range_index(low: int, width: float, last: int) -> Column:
    position = (F.col("flight_id").cast("double") - low) / width
    return F.floor(F.least(F.greatest(position, F.lit(0.0)), F.lit(float(last))))


def _rejection_reason() -> Column:
    is_valid_change_type = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    return (
        F.when(F.col("flight_id").isNull(), "no_flight_id")
        .when(F.col("filed_at").isNull(), "no_filing_time")
        .when(~is_valid_change_type, "unknown_change_type")
    )
