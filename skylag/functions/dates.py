"""Date and time arithmetic that is independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date, or return null if the parts are not a valid Gregorian date in the years 1 to 9999."""
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    return F.date_add(
        month_start,
        F.when(day.between(1, F.dayofmonth(F.last_day(month_start))), day) - 1,
    )


def parse_us_date(text: Column) -> Column:
    """Parse a date in strict MM/DD/YYYY format, returning null if it is invalid."""
    valid_text = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), text)
    month, day, year = (
        F.substring(valid_text, start, length).cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4))
    )
    return try_make_date(year, month, day)


def to_epoch_minutes(date: Column, minutes: Column) -> Column:
    """Convert a date and minutes after midnight to wall-clock minutes since 1970-01-01 00:00."""
    return F.unix_date(date).cast("long") * MINUTES_PER_DAY + minutes


def to_epoch_seconds(date: Column, minutes: Column, zone: str = "UTC") -> Column:
    """Convert a local date and time in ``zone`` to epoch seconds.

    Local times that are skipped or repeated by a daylight-saving transition use the earlier offset.
    """
    local_seconds = to_epoch_minutes(date, minutes) * 60
    if zone == "UTC":
        return local_seconds
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(local_seconds), zone))


def epoch_minutes_to_timestamp(minutes: Column) -> Column:
    """Convert minutes since 1970-01-01 00:00 to a ``TIMESTAMP_NTZ``."""
    return F.expr(_EPOCH_SQL) + F.expr("INTERVAL 1 MINUTE") * minutes


def to_decimal_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to decimal seconds since 1970-01-01 00:00, preserving fractional seconds."""
    return (timestamp - F.expr(_EPOCH_SQL)).cast("decimal(20, 6)")
