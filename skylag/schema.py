"""Flight table schemas and the label and feature columns used by the models."""

# The on-time CSV schema in file order: (column name, CSV header name, data type).
FLIGHT_FIELDS = (
    ("flight_year", "Year", "int"),
    ("flight_month", "Month", "int"),
    ("day_of_month", "DayofMonth", "int"),
    ("day_of_week", "DayOfWeek", "int"),
    ("dep_time", "DepTime", "string"),
    ("crs_dep_time", "CRSDepTime", "string"),
    ("arr_time", "ArrTime", "string"),
    ("crs_arr_time", "CRSArrTime", "string"),
    ("unique_carrier", "UniqueCarrier", "string"),
    ("flight_num", "FlightNum", "int"),
    ("tail_num", "TailNum", "string"),
    ("actual_elapsed_time", "ActualElapsedTime", "int"),
    ("crs_elapsed_time", "CRSElapsedTime", "int"),
    ("air_time", "AirTime", "int"),
    ("arr_delay", "ArrDelay", "int"),
    ("dep_delay", "DepDelay", "int"),
    ("origin", "Origin", "string"),
    ("dest", "Dest", "string"),
    ("distance", "Distance", "int"),
    ("taxi_in", "TaxiIn", "int"),
    ("taxi_out", "TaxiOut", "int"),
    ("cancelled", "Cancelled", "int"),
    ("cancellation_code", "CancellationCode", "string"),
    ("diverted", "Diverted", "int"),
    ("carrier_delay", "CarrierDelay", "int"),
    ("weather_delay", "WeatherDelay", "int"),
    ("nas_delay", "NASDelay", "int"),
    ("security_delay", "SecurityDelay", "int"),
    ("late_aircraft_delay", "LateAircraftDelay", "int"),
)
FLIGHT_COLUMNS = tuple(column for column, _, _ in FLIGHT_FIELDS)
HEADER_NAMES = tuple(header for _, header, _ in FLIGHT_FIELDS)
INTEGER_COLUMNS = tuple(column for column, _, dtype in FLIGHT_FIELDS if dtype == "int")
STRING_COLUMNS = tuple(
    column for column, _, dtype in FLIGHT_FIELDS if dtype == "string"
)
FLIGHT_DDL = ", ".join(f"{column} {dtype}" for column, _, dtype in FLIGHT_FIELDS)

# Placeholder for missing values in the source files.
MISSING_TOKEN = "NA"

LABEL = "arr_delay"
# A flight is late if it is delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

DELAY_CAUSE_COLUMNS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)
# Columns populated only after landing. They are unavailable at takeoff, so training on them causes target leakage.
LEAKAGE_COLUMNS = (
    "arr_time",
    "actual_elapsed_time",
    "air_time",
    "taxi_in",
    "diverted",
    *DELAY_CAUSE_COLUMNS,
)

DATE_PART_COLUMNS = ("flight_year", "flight_month", "day_of_month")
HHMM_COLUMNS = ("dep_time", "crs_dep_time", "crs_arr_time")
CATEGORICAL_FEATURES = ("unique_carrier", "tail_num", "origin", "dest")
NUMERIC_FEATURES = (
    "day_of_week",
    "flight_num",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    "taxi_out",
)
# The numeric predictors that carry nearly all of the signal.
CORE_FEATURES = ("dep_delay", "taxi_out", "distance", "crs_elapsed_time")

_TAKEOFF_DDL = (
    "takeoff_id bigint, off_at timestamp_ntz, sent_at timestamp_ntz, day_of_week int, "
    "unique_carrier string, flight_num int, tail_num string, origin string, dest string, "
    "crs_elapsed_time int, dep_delay int, distance int, taxi_out int"
)
TABLE_SCHEMAS = {
    "flights": f"flight_id bigint, {FLIGHT_DDL}",
    "flight_lines": "line_id bigint, file_path string, line_text string",
    "flight_revisions": (
        "revision_id bigint, flight_id bigint, filed_at timestamp_ntz, change_type string, "
        f"{FLIGHT_DDL}, filing_note string"
    ),
    "takeoffs": _TAKEOFF_DDL,
    "takeoff_deliveries": f"delivery_id bigint, received_at timestamp_ntz, {_TAKEOFF_DDL}",
    "landings": (
        "landing_id bigint, takeoff_id bigint, on_at timestamp_ntz, sent_at timestamp_ntz, "
        "arr_delay double, diverted int"
    ),
    "weather_reports": (
        "report_id bigint, iata string, observed_at timestamp_ntz, temp_c double, wind_kt double, "
        "visibility_mi double, precip_mm double, remarks string"
    ),
    "planes": (
        "tail_num string, owner_type string, manufacturer string, issue_date string, "
        "model_name string, engine_type string, build_year string"
    ),
    "airports": (
        "iata string, airport_name string, city string, state_code string, "
        "latitude double, longitude double, utc_offset int"
    ),
    "carriers": "carrier_code string, carrier_name string",
}
WEATHER_COLUMNS = ("temp_c", "wind_kt", "visibility_mi", "precip_mm")
