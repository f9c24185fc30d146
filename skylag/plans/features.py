"""Feature engineering queries based on the flight schedule and supplementary datasets."""

from pyspark.sql import DataFrame, SparkSession

from skylag.flights import features, traffic
from skylag.plans.inputs import read_flown_flights
from skylag.schema import DATE_PART_COLUMNS, LABEL, WEATHER_COLUMNS
from skylag.sources.tables import read_table

_DEPARTURE = ("flight_id", *DATE_PART_COLUMNS, "crs_dep_time", "origin")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive human-readable calendar, route and speed features for each flown flight."""
    return features.with_calendar_features(read_flown_flights(spark, data_dir)).select(
        "flight_id",
        "flight_date",
        "day_of_year",
        "is_weekend",
        "dep_hour",
        "arr_hour",
        "route",
        "planned_mph",
        LABEL,
    )


def schedule_in_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's scheduled departure and arrival times to UTC timestamps."""
    flights = read_table(spark, data_dir, "flights")
    airports = read_table(spark, data_dir, "airports")
    schedule_df = features.with_utc_schedule(flights, airports)
    return schedule_df.select(
        "flight_id", "dep_utc", "arr_utc", "block_minutes", "is_overnight"
    )


def enrich_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flown flight with its carrier name, airport states and great-circle distance."""
    airports = read_table(spark, data_dir, "airports")
    carriers = read_table(spark, data_dir, "carriers")
    enriched_df = features.with_reference_data(
        read_flown_flights(spark, data_dir), airports, carriers
    )
    return enriched_df.select(
        "flight_id", "carrier_name", "origin_state", "dest_state", "great_circle_miles"
    )


def plane_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flown flight's aircraft manufacturer, engine type and age, from its registration as of that date."""
    flights = read_flown_flights(spark, data_dir).select(
        "flight_id", *DATE_PART_COLUMNS, "tail_num"
    )
    enriched_df = features.with_registration(
        flights, read_table(spark, data_dir, "planes")
    )
    return enriched_df.select(
        "flight_id", "registered_on", "manufacturer", "engine_type", "plane_age"
    )


def weather_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather report at each flown flight's origin in the three hours before scheduled departure."""
    flights = read_flown_flights(spark, data_dir).select(*_DEPARTURE)
    enriched_df = features.with_weather(
        flights, read_table(spark, data_dir, "weather_reports")
    )
    return enriched_df.select("flight_id", "report_id", "age_seconds", *WEATHER_COLUMNS)


def previous_leg_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each flown flight, the arrival delay of the aircraft's previous leg on the same day."""
    flights = read_flown_flights(spark, data_dir).select(
        *_DEPARTURE, "tail_num", "dest", LABEL
    )
    enriched_df = traffic.with_previous_leg(flights)
    return enriched_df.select(
        "flight_id", "prev_flight_id", "prev_arr_delay", "gap_minutes", "connects"
    )


def origin_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count other departures from each flight's origin, both near its scheduled time and on the same day."""
    flights = read_table(spark, data_dir, "flights").select(*_DEPARTURE)
    return traffic.with_congestion(flights, flights).select(
        "flight_id", "n_nearby", "n_same_day"
    )


def trailing_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean arrival delay of each flown flight's route and origin over the preceding four weeks."""
    flights = read_flown_flights(spark, data_dir).select(
        "flight_id", *DATE_PART_COLUMNS, "origin", "dest", LABEL
    )
    enriched_df = traffic.with_trailing_delay(flights, history=flights)
    return enriched_df.select(
        "flight_id", "route_n", "route_mean", "origin_n", "origin_mean"
    )


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each propagated delay back through the aircraft's previous legs to its root flight."""
    return traffic.trace_propagated_delays(read_flown_flights(spark, data_dir))
