"""Preprocess raw flight records into the model inputs available at take-off."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.clocks import to_unwrapped_minutes, to_wrapped_minutes
from skylag.functions.dates import to_epoch_minutes, to_epoch_seconds, try_make_date
from skylag.schema import HHMM_COLUMNS, DATE_PART_COLUMNS, LEAKAGE_COLUMNS


def timestamp_name(clock: str) -> str:
    return f"{clock}_timestamp"


def flight_date() -> Column:
    """Return the flight date, or null if the year, month and day do not form a valid date."""
    return try_make_date(*map(F.col, DATE_PART_COLUMNS))


def scheduled_departure_minute() -> Column:
    """Return the scheduled departure in local epoch minutes, or null if the date or time cannot be parsed."""
    return to_epoch_minutes(flight_date(), to_wrapped_minutes(F.col("crs_dep_time")))


def is_flown() -> Column:
    """Return true unless the flight was cancelled. A null flag yields null, which filters treat as false."""
    return F.col("cancelled") != 1


def filter_flown(flights: DataFrame) -> DataFrame:
    return flights.where(is_flown())


def drop_leakage_columns(flights: DataFrame) -> DataFrame:
    """Remove the columns that are unknown at take-off."""
    return flights.drop(*LEAKAGE_COLUMNS)


def select_takeoff_features(flights: DataFrame) -> DataFrame:
    """Return non-cancelled flights with the label and the columns known at take-off."""
    return filter_flown(drop_leakage_columns(flights)).drop("cancellation_code")


def with_timestamps(flights: DataFrame, exact: bool = False) -> DataFrame:
    """Add a ``<clock>_timestamp`` in UTC epoch seconds for each HHMM column, or null where it cannot be parsed.

    By default, times wrap within the flight date and the result is a 32-bit float, which is off by up to
    64 seconds for 2008 dates. With ``exact``, times roll over into the next day and keep full precision.
    """
    date = flight_date()

    def to_timestamp(clock: Column) -> Column:
        if exact:
            return to_epoch_seconds(date, to_unwrapped_minutes(clock))
        return to_epoch_seconds(date, to_wrapped_minutes(clock)).cast("float")

    return flights.withColumns(
        {timestamp_name(clock): to_timestamp(F.col(clock)) for clock in HHMM_COLUMNS}
    )


def drop_date_parts(flights: DataFrame) -> DataFrame:
    """Remove the date parts and HHMM columns that the timestamps replace."""
    return flights.drop(*DATE_PART_COLUMNS, *HHMM_COLUMNS)


def prepare(flights: DataFrame, exact: bool = False) -> DataFrame:
    """Select take-off features and replace dates and HHMM times with timestamps, in one filter and one projection."""
    return drop_date_parts(with_timestamps(select_takeoff_features(flights), exact))
