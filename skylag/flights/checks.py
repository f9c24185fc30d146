"""Data quality checks for flight records: row-level rules, duplicates and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.flights.preparation import flight_date
from skylag.functions.clocks import is_valid_clock
from skylag.functions.values import all_not_null
from skylag.operators.counting import value_counts
from skylag.schema import (
    HHMM_COLUMNS,
    DATE_PART_COLUMNS,
    DELAY_CAUSE_COLUMNS,
    FLIGHT_COLUMNS,
    LATE_THRESHOLD_MINUTES,
)
from skylag.sources.tables import union_sources

# Natural key of a scheduled flight.
FLIGHT_KEY = (*DATE_PART_COLUMNS, "unique_carrier", "flight_num", "origin")

# Maps each rule name to its violation condition. Sums are 64-bit, and a null result is not a violation.
VALIDATION_RULES = {
    "date": "flight_date IS NULL",
    "weekday": "day_of_week != weekday(flight_date) + 1",
    "same_airport": "origin = dest",
    "not_positive": "least(distance, crs_elapsed_time, air_time) <= 0",
    "elapsed": "actual_elapsed_time != bigint(taxi_out) + air_time + taxi_in",
    "delay": "bigint(arr_delay) - dep_delay != bigint(actual_elapsed_time) - crs_elapsed_time",
    "causes": f"arr_delay >= {LATE_THRESHOLD_MINUTES} AND arr_delay != 0L + {' + '.join(DELAY_CAUSE_COLUMNS)}",
    "flag": "cancelled NOT IN (0, 1) OR diverted NOT IN (0, 1)",
}


def find_rule_violations(
    flights: DataFrame, rules: Mapping[str, str] = VALIDATION_RULES
) -> DataFrame:
    """Return one row per ``flight_id`` and violated ``rule_name``."""
    rule_cases_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    with_date = flights.withColumn("flight_date", flight_date())
    return with_date.selectExpr(
        "flight_id", f"explode(array({rule_cases_sql})) AS rule_name"
    ).dropna(subset="rule_name")


def unpivot_clocks(flights: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the three HHMM columns into rows of ``id_columns``, ``clock_name`` and ``raw_clock``."""
    structs_sql = ", ".join(
        f"named_struct('clock_name', '{clock}', 'raw_clock', {clock})"
        for clock in HHMM_COLUMNS
    )
    return flights.selectExpr(*id_columns, f"inline(array({structs_sql}))")


def find_invalid_clocks(flights: DataFrame) -> DataFrame:
    """Return every HHMM value that cannot be converted to a timestamp, with the first applicable ``reason``."""
    date_error = F.when(~all_not_null(*DATE_PART_COLUMNS), "null_date").when(
        flight_date().isNull(), "bad_date"
    )
    clock = F.col("raw_clock")
    reason = (
        F.when(clock.isNull(), "null_clock")
        .when(~is_valid_clock(clock), "bad_clock")
        .otherwise(F.col("date_fault"))
    )
    clocks = unpivot_clocks(
        flights.withColumn("date_fault", date_error), "flight_id", "date_fault"
    )
    return clocks.select(
        "flight_id", "clock_name", reason.alias("reason"), "raw_clock"
    ).dropna(subset="reason")


def find_duplicate_records(flights: DataFrame) -> DataFrame:
    """Return flight keys that occur more than once, with counts of their records and distinct versions.

    Both aggregations are partially computed before the shuffle, so a heavily duplicated key does not cause skew.
    """
    versions = (
        flights.where(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.min("flight_id").alias("first"),
            F.max("flight_id").alias("last"),
        )
    )
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("n").alias("n_records"),
            F.count("*").alias("n_versions"),
            F.min("first").alias("first_flight_id"),
            F.max("last").alias("last_flight_id"),
        )
        .where("n_records > 1")
    )


def find_unknown_codes(
    flights: DataFrame, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return codes that are missing from their reference table, with their ``n_flights`` counts.

    ``reference_tables`` maps a flight column to a single-column DataFrame of its valid codes.
    """
    code_counts = value_counts(flights, list(reference_tables)).selectExpr(
        "column_name", "value AS code", "n_rows AS n_flights"
    )
    valid_codes = union_sources(
        {column: codes.toDF("code") for column, codes in reference_tables.items()},
        "column_name",
    ).distinct()
    return code_counts.dropna(subset="code").join(
        valid_codes, ["column_name", "code"], "left_anti"
    )
