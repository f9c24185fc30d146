"""Publish one current record per flight, merged from the history, its revisions and CSV files, as a Spark table.

The output folder is the table: plain Parquet, partitioned by year and month. Intermediate data is stored under
``_work``, which Spark's readers ignore.

A run first appends its new inputs to an append-only *ledger* of all records ever ingested. It then recomputes the
months that the ledger's unpublished batches may have changed. The table therefore depends only on the ledger,
regardless of input order or batching, and a run that is interrupted at any point is completed by the next one.

The ledger is also partitioned by month. Records with no duplicates and no revisions are copied without a shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.flights.preparation import flight_date
from skylag.functions.values import all_not_null
from skylag.jobs import revisions
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.operators.sieve import Sieve, key_hash
from skylag.schema import DATE_PART_COLUMNS, FLIGHT_COLUMNS, FLIGHT_DDL
from skylag.sources.csv_folder import (
    RECORD_ORDER_COLUMNS,
    resolve_data_files,
    read_typed_records,
)
from skylag.sources.filesystem import FileSystem, join_path
from skylag.sources.partitions import (
    PartitionedTable,
    append_batch,
    read_batch_metadata,
    count_batches,
    read_batches,
    overwrite_table,
)
from skylag.sources.tables import load_table

# Natural key of a flight. Records with a null key column or an invalid date are quarantined.
FLIGHT_KEY = (*DATE_PART_COLUMNS, "unique_carrier", "flight_num", "origin")

# Record kinds, in ascending order of precedence.
_FILE, _HISTORY, _REVISION = 0, 1, 2
# Sentinel month partitions for records without a valid flight key, and for deletes, which carry no record.
_NO_FLIGHT, _NO_RECORD = 0, -1
_TABLE_PARTS = ("flight_year", "flight_month")
_RECORD = (*FLIGHT_COLUMNS, "flight_id", "file_path")
_LEDGER_DDL = (
    f"{FLIGHT_DDL}, flight_id bigint, file_path string, block bigint, position bigint, "
    "revision_id bigint, filed_at timestamp_ntz, batch int, kind int, month int"
)


def publish_flights(
    spark: SparkSession,
    output: str,
    table_name: str,
    history: DataFrame | None = None,
    filings: DataFrame | None = None,
    folder: str | None = None,
) -> None:
    """Ingest any of the three inputs, update the table in ``output``, and register it as ``table_name``.

    ``history`` is ingested once, ``filings`` once per ``revision_id`` and files in ``folder`` once per name.
    Revisions are applied as in :func:`revisions.merge_revisions`. When deduplicating a flight, revised records take
    precedence over unrevised ones, and both over records from files. Ties go to the greatest ``flight_id``, or to
    the last line of the greatest ``file_path``. ``n_records`` is the flight's record count before deduplication.
    """
    _check_table_name_conflict(spark, table_name, output)
    if history is not None and "flight_id" not in history.columns:
        raise ValueError("The history needs a flight_id")
    _append_new_inputs(spark, output, history, filings, folder)
    _update_table(spark, output)
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(
            table_name, FileSystem(spark, output).qualified(output), "parquet"
        )
    spark.catalog.recoverPartitions(table_name)


def read_quarantined_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the current records that have no valid flight key, with their ``reason``."""
    return load_table(spark, _work(output, "quarantine"))


def read_rejected_revisions(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per rejected revision, with its ``reason``."""
    return revisions.rejected_revisions(spark, _work(output))


def _work(output: str, *names: str) -> str:
    return join_path(output, "_work", *names)


def _append_new_inputs(
    spark: SparkSession,
    output: str,
    history: DataFrame | None,
    filings: DataFrame | None,
    folder: str | None,
) -> None:
    """Append all new inputs to the ledger as one batch, whose metadata records which inputs it contains."""
    path = _work(output, "ledger")
    ledger = read_batches(spark, path, _LEDGER_DDL)
    prior_metadata = [
        read_batch_metadata(spark, path, batch_id)
        for batch_id in range(count_batches(spark, path))
    ]
    ingested_files = {name for metadata in prior_metadata for name in metadata["files"]}
    folder, files = resolve_data_files(spark, folder) if folder else (None, [])
    files = [file for file in files if file.name not in ingested_files]
    has_new_history = history is not None and not any(
        metadata["has_history"] for metadata in prior_metadata
    )

    def iter_new_inputs() -> Iterator[DataFrame]:
        if has_new_history:
            yield history.select(
                "flight_id",
                *FLIGHT_COLUMNS,
                F.lit(_HISTORY).alias("kind"),
                _month_partition(),
            )
        if files:
            yield read_typed_records(spark, folder, files).select(
                "*", F.lit(_FILE).alias("kind"), _month_partition()
            )
        if filings is not None:
            valid = revisions.quarantine_invalid_revisions(
                filings, _work(output)
            ).dropDuplicates(["revision_id"])
            new = checkpoint_and_measure(
                valid.join(
                    ledger.where(F.col("kind") == _REVISION), "revision_id", "left_anti"
                )
            )
            month = (
                F.when(F.col("change_type") == "delete", _NO_RECORD)
                .otherwise(_month_partition())
                .alias("month")
            )
            if new.n_rows:
                yield new.rows.select("*", F.lit(_REVISION).alias("kind"), month)

    if new_inputs := list(iter_new_inputs()):
        batch_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            new_inputs,
            ledger.limit(0),
        )
        typed_df = batch_df.selectExpr(
            *(f"cast({name} AS {dtype})" for name, dtype in ledger.drop("batch").dtypes)
        )
        metadata = {
            "has_history": has_new_history,
            "files": [file.name for file in files],
        }
        append_batch(
            typed_df.hint("rebalance", "kind", "month"),
            path,
            len(prior_metadata),
            metadata,
            ["kind", "month"],
        )


def _update_table(spark: SparkSession, output: str) -> None:
    """Recompute affected months. The quarantine is written first, as the table metadata marks batches as published."""
    table = PartitionedTable(spark, output, by=_TABLE_PARTS).recovered()
    n_batches = count_batches(spark, _work(output, "ledger"))
    n_published = table.notes().get("n_lots")
    if n_published == n_batches:
        return
    ledger = read_batches(spark, _work(output, "ledger"), _LEDGER_DDL)
    months = _find_affected_months(
        ledger, ledger.where(F.col("batch") >= (n_published or 0))
    )
    revisions_df = ledger.where(F.col("kind") == _REVISION)
    if _NO_FLIGHT in months or n_published is None:
        reason = F.when(flight_date().isNull(), "no_real_date").otherwise(
            "no_carrier_number_or_origin"
        )
        quarantined_df = _resolve_current_records(
            ledger.where(F.col("month") == _NO_FLIGHT), revisions_df
        )
        overwrite_table(
            quarantined_df.select(*_RECORD, reason.alias("reason")),
            _work(output),
            "quarantine",
        )
    months = sorted(months - {_NO_FLIGHT, _NO_RECORD})
    unique_df, conflicts_df = _split_by_conflict(
        ledger.where(F.col("month").isin(months)), revisions_df
    )
    resolved_df = _one_per_flight(
        _resolve_current_records(conflicts_df, revisions_df)
    ).hint("rebalance", *_TABLE_PARTS)
    flights = unique_df.select(
        *_RECORD, F.lit(1).cast("long").alias("n_records")
    ).unionByName(resolved_df)
    affected_partitions = [divmod(month, 100) for month in months]
    table.replace_parts(
        flights,
        notes={"n_lots": n_batches},
        touched=affected_partitions,
        is_clustered=True,
    )


def _month_partition() -> Column:
    is_valid = flight_date().isNotNull() & all_not_null(*FLIGHT_KEY)
    return (
        F.when(is_valid, F.col("flight_year") * 100 + F.col("flight_month"))
        .otherwise(_NO_FLIGHT)
        .alias("month")
    )


def _find_affected_months(ledger: DataFrame, new_entries: DataFrame) -> set[int]:
    """Return the months of the new entries, plus every month that has ever held a record they revise."""
    revised_ids = (
        new_entries.where(F.col("kind") == _REVISION).select("flight_id").distinct()
    )
    id_months = ledger.where(F.col("kind") != _FILE).select("flight_id", "month")
    months = (
        lookup_join(id_months, revised_ids, ["flight_id"], "left_semi")
        .select("month")
        .union(new_entries.select("month"))
    )
    return {month for (month,) in months.distinct().collect()}


def _split_by_conflict(
    entries: DataFrame, revisions_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split entries into those guaranteed to have no duplicates or revisions, and those that may conflict."""
    flight_hash = key_hash(FLIGHT_KEY)
    id_hash = key_hash(["flight_id"])
    duplicate_hashes = (
        entries.groupBy(flight_hash.alias("hashed"))
        .count()
        .where("count > 1")
        .select("hashed")
    )
    key_filter = Sieve.of(
        duplicate_hashes.union(revisions_df.select(id_hash)), F.col("hashed")
    )
    flagged = key_filter.mark(
        key_filter.mark(entries, flight_hash, "_has_rival"), id_hash, "_has_filing"
    )
    may_conflict = F.col("_has_rival") | (
        F.col("_has_filing") & (F.col("kind") != _FILE)
    )
    return flagged.where(~may_conflict).select(*entries.columns), flagged.where(
        may_conflict
    ).select(*entries.columns)


def _resolve_current_records(entries: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return all records from files, plus the other records that no later revision has replaced or deleted."""
    latest = F.max_by("revision_id", F.struct("filed_at", "revision_id")).alias(
        "latest"
    )
    latest_df = revisions_df.groupBy("flight_id").agg(latest)
    current_df = lookup_join(
        entries.where(F.col("kind") != _FILE), latest_df, ["flight_id"]
    ).where("revision_id <=> latest")
    return current_df.drop("latest").unionByName(entries.where(F.col("kind") == _FILE))


def _one_per_flight(records: DataFrame) -> DataFrame:
    """Deduplicate by flight key, using an aggregation rather than a window to combine duplicates before the shuffle."""
    top_record = F.max_by(
        F.struct(*_RECORD),
        F.struct("kind", "flight_id", "file_path", *RECORD_ORDER_COLUMNS),
    )
    flights = records.groupBy(*FLIGHT_KEY).agg(
        top_record.alias("record"), F.count("*").alias("n_records")
    )
    return flights.select("record.*", "n_records")


def _check_table_name_conflict(
    spark: SparkSession, table_name: str, output: str
) -> None:
    if spark.catalog.tableExists(table_name):
        table_info = spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table_name}
        ).collect()
        locations = [row.data_type for row in table_info if row.col_name == "Location"]
        fs = FileSystem(spark, output)
        if fs.qualified(output) not in (
            unquote(location).replace(":///", ":/") for location in locations
        ):
            raise ValueError(
                f"The name {table_name} belongs to a table or view that does not lie in {output}"
            )
