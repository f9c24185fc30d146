"""Date, route and aircraft features for flights. Each transformation preserves all rows and adds columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.flights.preparation import flight_date, scheduled_departure_minute
from skylag.functions.clocks import to_unwrapped_minutes, clock_hour
from skylag.functions.dates import (
    MINUTES_PER_DAY,
    to_epoch_minutes,
    to_decimal_epoch_seconds,
    parse_us_date,
    epoch_minutes_to_timestamp,
)
from skylag.functions.values import canonicalize_code, great_circle_miles
from skylag.operators.joins import as_of_join, lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure
from skylag.schema import WEATHER_COLUMNS

MAX_WEATHER_AGE_MINUTES = 180
EARLIEST_BUILD_YEAR = 1900


def with_calendar_features(flights: DataFrame) -> DataFrame:
    """Add the flight date, day of year, weekend flag, scheduled hours, route and planned speed."""
    date = F.col("flight_date")
    distance = F.col("distance")
    minutes = F.col("crs_elapsed_time")
    return flights.withColumn("flight_date", flight_date()).withColumns(
        {
            "day_of_year": F.dayofyear(date),
            "is_weekend": F.weekday(date) >= 5,
            "dep_hour": clock_hour(F.col("crs_dep_time")),
            "arr_hour": clock_hour(F.col("crs_arr_time")),
            "route": F.concat("origin", F.lit("-"), "dest"),
            "planned_mph": F.when(
                (distance > 0) & (minutes > 0), 60.0 * distance / minutes
            ),
        }
    )


def with_utc_schedule(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the scheduled ``dep_utc`` and ``arr_utc``, the ``block_minutes`` between them and ``is_overnight``.

    The source files have no arrival date, so the arrival is taken as the first instant at or after
    departure when the destination's local time equals the scheduled arrival time.
    """
    valid_airports = airports.where(
        F.col("utc_offset").between(-MINUTES_PER_DAY, MINUTES_PER_DAY)
    )
    offsets = checkpoint_and_measure(valid_airports.select("iata", "utc_offset"))
    for airport_col in ("origin", "dest"):
        flights = lookup_join(
            flights,
            offsets.select(
                f"iata AS {airport_col}", f"utc_offset AS _{airport_col}_offset"
            ),
            [airport_col],
        )
    # Departure time in minutes after midnight UTC on the flight date.
    dep_utc_minutes = F.when(
        F.col("_date").isNotNull(),
        to_unwrapped_minutes(F.col("crs_dep_time")) - F.col("_origin_offset"),
    )
    dep_minutes_in_dest_tz = F.col("_leaves") + F.col("_dest_offset")
    block_minutes = F.pmod(
        to_unwrapped_minutes(F.col("crs_arr_time")) - dep_minutes_in_dest_tz,
        F.lit(MINUTES_PER_DAY),
    )
    departure = to_epoch_minutes(F.col("_date"), F.col("_leaves"))
    return (
        flights.withColumn("_date", flight_date())
        .withColumn("_leaves", dep_utc_minutes)
        .withColumn("block_minutes", block_minutes)
        .withColumns(
            {
                "dep_utc": epoch_minutes_to_timestamp(departure),
                "arr_utc": epoch_minutes_to_timestamp(
                    departure + F.col("block_minutes")
                ),
                "is_overnight": dep_minutes_in_dest_tz + F.col("block_minutes")
                >= MINUTES_PER_DAY,
            }
        )
        .drop("_date", "_leaves", "_origin_offset", "_dest_offset")
    )


def with_reference_data(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Add ``carrier_name``, ``origin_state``, ``dest_state``, ``great_circle_miles`` and ``eastward_degrees``.

    Codes match regardless of ASCII case and surrounding spaces.
    """
    airport_lookup = _deduplicate_by_canonical_code(
        airports, "iata", F.struct("state_code", "latitude", "longitude")
    )
    carrier_lookup = _deduplicate_by_canonical_code(
        carriers, "carrier_code", F.col("carrier_name")
    )
    for code_col, lookup, output_col in (
        ("unique_carrier", carrier_lookup, "carrier_name"),
        ("origin", airport_lookup, "_from"),
        ("dest", airport_lookup, "_to"),
    ):
        with_join_key = flights.withColumn("_code", canonicalize_code(F.col(code_col)))
        flights = lookup_join(
            with_join_key, lookup.select("_code", f"_entry AS {output_col}"), ["_code"]
        ).drop("_code")
    coordinates = map(
        F.col, ("_from.latitude", "_from.longitude", "_to.latitude", "_to.longitude")
    )
    return flights.withColumns(
        {
            "origin_state": F.col("_from.state_code"),
            "dest_state": F.col("_to.state_code"),
            "great_circle_miles": great_circle_miles(*coordinates),
            "eastward_degrees": F.col("_to.longitude") - F.col("_from.longitude"),
        }
    ).drop("_from", "_to")


def with_registration(flights: DataFrame, planes: DataFrame) -> DataFrame:
    """Add ``registered_on``, ``manufacturer``, ``engine_type`` and ``plane_age`` as of the flight date.

    Ties between registrations issued on the same day are broken by the greatest build year,
    manufacturer and engine type, compared as strings.
    """
    parsed_planes = planes.withColumn(
        "registered_on", parse_us_date(F.col("issue_date"))
    )
    registrations = parsed_planes.select(
        "tail_num",
        F.unix_date("registered_on").alias("_day"),
        F.struct("build_year", "manufacturer", "engine_type", "registered_on").alias(
            "_plane"
        ),
    )
    with_day = flights.withColumn("_day", F.unix_date(flight_date()))
    joined = as_of_join(with_day, registrations, ["tail_num"], "_day", "_plane")
    plane = F.col("_plane")
    flight_year = F.col("flight_year")
    build_year = F.when(
        plane["build_year"].rlike(r"^[0-9]{4}\z"), plane["build_year"]
    ).cast("int")
    return joined.withColumns(
        {
            **{
                name: plane[name]
                for name in ("registered_on", "manufacturer", "engine_type")
            },
            "plane_age": F.when(
                build_year.between(EARLIEST_BUILD_YEAR, flight_year),
                flight_year - build_year,
            ),
        }
    ).drop("_day", "_plane")


def with_weather(
    flights: DataFrame,
    reports: DataFrame,
    max_age_minutes: int = MAX_WEATHER_AGE_MINUTES,
    schedule: DataFrame | None = None,
    departure: Column | None = None,
) -> DataFrame:
    """Add the origin's latest weather report as of the scheduled departure: ``report_id``, ``age_seconds`` and readings.

    Reports older than ``max_age_minutes`` are ignored, and ties on observation time are broken by the
    greatest id. Departures fall on whole minutes, so only the latest report as of each minute is kept.
    If ``schedule`` is given, it is used to detect skewed airport keys, so that ``flights`` is evaluated only once.
    ``departure`` supplies the scheduled departure minute for inputs without date and HHMM columns.
    """
    observed_seconds = to_decimal_epoch_seconds(F.col("observed_at"))
    observations = reports.withColumn(
        "_second", F.ceil(observed_seconds).cast("long")
    ).select(
        F.col("iata").alias("origin"),
        F.ceil(F.col("_second") / 60).alias("_minute"),
        F.struct("observed_at", "report_id", "_second", *WEATHER_COLUMNS).alias(
            "_report"
        ),
    )
    departures = flights.withColumn(
        "_minute", scheduled_departure_minute() if departure is None else departure
    )
    skew_reference = (
        None
        if schedule is None
        else schedule.withColumn("_minute", scheduled_departure_minute())
    )
    joined = as_of_join(
        departures,
        observations,
        ["origin"],
        "_minute",
        "_report",
        max_age_minutes,
        skew_reference,
    )
    report = F.col("_report")
    minute = F.col("_minute")
    is_recent = report["observed_at"] >= epoch_minutes_to_timestamp(
        minute - max_age_minutes
    )
    return (
        joined.withColumn("_report", F.when(is_recent, report))
        .withColumns(
            {
                "report_id": report["report_id"],
                "age_seconds": (minute * 60 - report["_second"]).cast("int"),
                **{
                    reading: F.nanvl(report[reading], F.lit(None))
                    for reading in WEATHER_COLUMNS
                },
            }
        )
        .drop("_minute", "_report")
    )


def _deduplicate_by_canonical_code(
    reference_df: DataFrame, code_col: str, entry: Column
) -> Measured:
    """Return one ``_entry`` per canonical ``_code``, taken from the row with the smallest raw code."""
    grouped = reference_df.groupBy(canonicalize_code(F.col(code_col)).alias("_code"))
    return checkpoint_and_measure(
        grouped.agg(F.min_by(entry, code_col).alias("_entry"))
    )
