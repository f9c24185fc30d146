"""Small helpers for numbers, codes and column names."""

from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null, using a predicate that can be pushed down to file scans."""
    return F.expr(
        " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
    )


def total(*terms: Column) -> Column:
    """Sum the terms, returning null if any term is null."""
    return reduce(add, terms) if terms else F.lit(0)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )


def canonicalize_code(code: Column) -> Column:
    """Trim surrounding spaces from a carrier or airport code and convert it to uppercase."""
    return ascii_upper(F.trim(code))


def great_circle_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance between two points given in degrees; null unless all coordinates are finite."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(finite_or_null(degrees)) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_MILES
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )
