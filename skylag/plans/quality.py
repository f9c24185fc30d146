"""Data quality queries to run before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.flights.checks import (
    find_rule_violations,
    find_duplicate_records,
    find_unknown_codes,
    find_invalid_clocks,
)
from skylag.flights.files import build_header_report, count_malformed_lines
from skylag.operators.drift import population_stability_index
from skylag.operators.labels import check_labels, unlabelled
from skylag.operators.profiling import count_missing_values, find_iqr_outliers
from skylag.operators.sampling import is_held_out
from skylag.plans.inputs import read_flown_flights
from skylag.schema import CORE_FEATURES, FLIGHT_COLUMNS, LABEL, MISSING_TOKEN
from skylag.sources.tables import read_table, union_sources


def unlabelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flown flights and landing reports whose label is null or NaN."""
    unlabelled_by_source = {
        name: unlabelled(df, LABEL).select("row_id", "reason", "diverted")
        for name, df in _read_labelled_sources(spark, data_dir).items()
    }
    return union_sources(unlabelled_by_source, "source_table")


def check_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the train and test splits of flights and landings are non-empty and have no missing labels."""
    checks_by_source = {
        name: check_labels(df, LABEL, is_held_out("row_id"))
        for name, df in _read_labelled_sources(spark, data_dir).items()
    }
    return union_sources(checks_by_source, "source_table")


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each data file's header matches the schema, so its columns can be read by position."""
    return build_header_report(read_table(spark, data_dir, "flight_lines"))


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each data file that permissive parsing would silently pad, truncate or fill with nulls."""
    return count_malformed_lines(read_table(spark, data_dir, "flight_lines"))


def unreadable_clock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HHMM times of flown flights that cannot be converted to a timestamp, with the reason."""
    return find_invalid_clocks(read_flown_flights(spark, data_dir))


def flight_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight record and consistency rule it violates."""
    return find_rule_violations(read_table(spark, data_dir, "flights"))


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with duplicate records, which could leak across the train/test split."""
    return find_duplicate_records(read_table(spark, data_dir, "flights"))


def unknown_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airport, carrier and aircraft codes missing from the lookup tables, and count the affected flights."""
    airports = read_table(spark, data_dir, "airports").select("iata")
    lookups = {
        "origin": airports,
        "dest": airports,
        "unique_carrier": read_table(spark, data_dir, "carriers").select(
            "carrier_code"
        ),
        "tail_num": read_table(spark, data_dir, "planes").select("tail_num"),
    }
    return find_unknown_codes(read_table(spark, data_dir, "flights"), lookups)


def missing_values_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per month and column."""
    group_columns = ("flight_year", "flight_month")
    columns = [column for column in FLIGHT_COLUMNS if column not in group_columns]
    return count_missing_values(
        read_table(spark, data_dir, "flights"), group_columns, columns, MISSING_TOKEN
    )


def delay_outliers(
    spark: SparkSession, data_dir: str, spread: float = 3, min_flights: int = 20
) -> DataFrame:
    """Return flights whose arrival delay is more than ``spread`` IQRs outside their origin's quartiles."""
    flights = read_flown_flights(spark, data_dir).select("flight_id", "origin", LABEL)
    outliers = find_iqr_outliers(flights, "origin", LABEL, spread, min_flights)
    return outliers.select("flight_id", "origin", LABEL, "lower_fence", "upper_fence")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each core feature's population stability index (PSI) between historical flights and live takeoffs."""
    live_df = (
        read_table(spark, data_dir, "takeoffs")
        .select("takeoff_id", *CORE_FEATURES)
        .dropDuplicates(["takeoff_id"])
    )
    drift_df = population_stability_index(
        read_flown_flights(spark, data_dir), live_df, CORE_FEATURES
    )
    return drift_df.withColumnRenamed("column_name", "feature")


def _read_labelled_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read flown flights and deduplicated landings, aliasing each table's key to ``row_id``."""
    flights = read_flown_flights(spark, data_dir).select(
        F.col("flight_id").alias("row_id"), LABEL, "diverted"
    )
    landings = read_table(spark, data_dir, "landings").select(
        F.col("landing_id").alias("row_id"), LABEL, "diverted"
    )
    return {"flights": flights, "landings": landings.distinct()}
