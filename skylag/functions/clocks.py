"""Parsing clock times stored as unpadded HHMM strings, such as ``5`` for 00:05 and ``2400`` for midnight.

Out-of-range times have two interpretations. *Wrapped* times stay within the same day
(``2530`` is 01:30, ``1275`` is 12:15); *unwrapped* times carry excess minutes into hours and
excess hours into the next day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CLOCK_DIGITS = 9


def is_valid_clock(clock: Column, max_digits: int = MAX_CLOCK_DIGITS) -> Column:
    """Check whether the clock time consists of 1 to ``max_digits`` ASCII digits."""
    return clock.rlike(rf"^[0-9]{{1,{max_digits}}}\z")


def zero_pad_clock(clock: Column) -> Column:
    """Left-pad the clock time with zeros to four characters. Longer values are not truncated."""
    return F.when(
        is_valid_clock(clock), F.lpad(clock, F.greatest(F.length(clock), F.lit(4)), "0")
    )


def clock_hour(clock: Column) -> Column:
    """Extract the hour: the first two digits of the padded clock time, modulo 24."""
    return _div_100(_parse_hhmm(clock)) % 24


def clock_minute(clock: Column) -> Column:
    """Extract the minute: all digits after the first two of the padded clock time, modulo 60."""
    return _parse_hhmm(clock) % 100 % 60


def to_wrapped_minutes(clock: Column) -> Column:
    """Convert to minutes since midnight (0 to 1439), wrapping hours and minutes independently."""
    hhmm = _parse_hhmm(clock)
    return _div_100(hhmm) % 24 * 60 + hhmm % 100 % 60


def to_unwrapped_minutes(clock: Column) -> Column:
    """Convert a clock time of at most four digits to minutes since midnight; ``2400`` becomes 1440."""
    hhmm = F.when(is_valid_clock(clock, max_digits=4), clock.cast("int"))
    return _div_100(hhmm) * 60 + hhmm % 100


def _parse_hhmm(clock: Column) -> Column:
    """Parse the clock time into an integer of up to four digits. Only rare longer values need substring parsing."""
    normalized_hhmm = (
        F.substring(clock, 1, 2).cast("int") * 100
        + F.substring(clock, 3, MAX_CLOCK_DIGITS).cast("int") % 60
    )
    return F.when(is_valid_clock(clock, max_digits=4), clock.cast("int")).when(
        is_valid_clock(clock), normalized_hhmm
    )


def _div_100(number: Column) -> Column:
    return (number / 100).cast("int")
