"""Loading a folder of flight CSV files into a validated, partitioned table."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.flights.files import parse_by_header, validate_records
from skylag.schema import FLIGHT_COLUMNS, LABEL
from skylag.sources.csv_folder import (
    resolve_data_files,
    read_headers,
    read_record_lines,
)
from skylag.sources.partitions import UnpartitionedTable

_PARTITION_COLUMNS = ("outcome", "flight_year", "flight_month")


def read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's records, matching columns by header name instead of by position."""
    return parse_by_header(
        read_record_lines(spark, folder), read_headers(spark, folder)
    )


def ingest_folder(spark: SparkSession, folder: str, output: str) -> None:
    """Overwrite the table in ``output`` with the folder's valid records and quarantine the invalid ones.

    A single write produces both the ``outcome=loaded`` and ``outcome=quarantined`` partitions, so records are
    parsed once and the table and its quarantine always come from the same run. Rebalancing
    produces a few well-sized files per month and splits any month that is too large for one task.

    Rerunning on unchanged files is a no-op. Otherwise the previous output is moved to ``_superseded``,
    so ``output`` can always be read as a single plain Parquet table.
    """
    table = UnpartitionedTable(spark, output).recovered()
    location, files = resolve_data_files(spark, folder)
    metadata = {
        "input": hashlib.sha256(repr((location, sorted(files))).encode()).hexdigest()
    }
    if table.notes() != metadata:
        table.replace(
            _read_with_outcome(spark, folder).hint("rebalance", *_PARTITION_COLUMNS),
            partition_by=_PARTITION_COLUMNS,
            notes=metadata,
        )


def _read_with_outcome(spark: SparkSession, folder: str) -> DataFrame:
    records = validate_records(
        read_record_lines(spark, folder), read_headers(spark, folder)
    )
    return records.selectExpr(
        "if(reason IS NULL, 'loaded', 'quarantined') AS outcome",
        "file_path",
        "reason",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        *(
            f"if(reason IS NULL, {c}, NULL) AS {c}" if c in _PARTITION_COLUMNS else c
            for c in FLIGHT_COLUMNS
        ),
    )


def is_ingested(spark: SparkSession, output: str) -> bool:
    return "input" in UnpartitionedTable(spark, output).notes()


def read_loaded_flights(spark: SparkSession, output: str) -> DataFrame:
    """Read the valid records, with ``file_path`` and the 29 flight columns."""
    return (
        UnpartitionedTable(spark, output)
        .read()
        .where("outcome = 'loaded'")
        .select("file_path", *FLIGHT_COLUMNS)
    )


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the rejected records, with ``file_path``, ``line_text`` and ``reason``."""
    records = UnpartitionedTable(spark, output).read()
    return records.where("outcome = 'quarantined'").select(
        "file_path", "line_text", "reason"
    )


def compute_monthly_totals(loaded_flights: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a load against the supplier's totals."""
    return loaded_flights.groupBy("flight_year", "flight_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("file_path").alias("n_files"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_if(F.col("tail_num").isNull()).alias("n_no_tail"),
        F.sum(LABEL).alias("sum_arr_delay"),
    )
