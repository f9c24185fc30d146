"""What the queries of :mod:`skylag.plans.preparation` return, in DuckDB SQL."""

from skylag.plans.sql_fragments import (
    FLOWN_FLIGHTS,
    FOLD,
    CATEGORY_INDICES,
    PREPARED_FLIGHTS,
    format_each,
    hour,
    minute,
    padded,
    union_all,
    vocabulary,
    vocabulary_joins,
)
from skylag.schema import HHMM_COLUMNS, CORE_FEATURES, NUMERIC_FEATURES, WEATHER_COLUMNS

_TIMESTAMPS = tuple(f"{column}_timestamp" for column in HHMM_COLUMNS)
_INTEGERS = (
    "flight_num",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    "arr_delay",
    "taxi_out",
)
_FILLED_INTEGERS = format_each(
    _INTEGERS, "coalesce({0}, CAST(trunc(avg({0}) OVER ()) AS INTEGER)) AS {0}"
)
_FILLED_TIMESTAMPS = format_each(
    _TIMESTAMPS, "coalesce({0}, CAST(avg(CAST({0} AS DOUBLE)) OVER () AS FLOAT)) AS {0}"
)

DROP_LEAKAGE_AND_CANCELLED = f"""
SELECT flight_id, flight_year, flight_month, day_of_month, day_of_week, dep_time, crs_dep_time, crs_arr_time,
       unique_carrier, flight_num, tail_num, crs_elapsed_time, arr_delay, dep_delay, origin, dest, distance,
       taxi_out, cancelled
FROM {FLOWN_FLIGHTS}
"""

PREPARE_FLIGHTS = f"SELECT * FROM {PREPARED_FLIGHTS}"

PARSE_CLOCK_PARTS = union_all(
    HHMM_COLUMNS,
    lambda column: f"""
SELECT flight_id, '{column}' AS clock_name, {padded(column)} AS padded,
       {hour(column)} AS clock_hour, {minute(column)} AS clock_minute
FROM flights""",
)

COLUMN_MEANS = f"""
WITH prepared AS {PREPARED_FLIGHTS},
means AS ({union_all((*_TIMESTAMPS, *_INTEGERS), '''
    SELECT '{0}' AS column_name, count({0}) AS n_values, count(*) - count({0}) AS n_missing,
           avg(CAST({0} AS DOUBLE)) AS mean_value
    FROM prepared''')})
SELECT *, CASE WHEN column_name LIKE '%timestamp' THEN CAST(CAST(mean_value AS FLOAT) AS DOUBLE)
               ELSE trunc(mean_value) END AS fill_value
FROM means
"""

IMPUTE_MEAN = f"""
SELECT flight_id, {_FILLED_INTEGERS},
       {format_each(_INTEGERS, "CAST({0} IS NULL AND count({0}) OVER () > 0 AS INTEGER)", " + ")} AS n_filled
FROM {FLOWN_FLIGHTS}
"""

IMPUTE_WEATHER_READINGS = f"""
WITH reports AS (
    SELECT DISTINCT report_id, {format_each(WEATHER_COLUMNS, "CASE WHEN isfinite({0}) THEN {0} END AS {0}")}
    FROM weather_reports)
SELECT report_id, {format_each(WEATHER_COLUMNS, "coalesce({0}, avg({0}) OVER ()) AS {0}")},
       {format_each(WEATHER_COLUMNS, "CAST({0} IS NULL AND count({0}) OVER () > 0 AS INTEGER)", " + ")} AS n_filled
FROM reports
"""

BUILD_TRAINING_TABLE = f"""
WITH filled AS (SELECT * REPLACE ({_FILLED_INTEGERS}, {_FILLED_TIMESTAMPS}) FROM {PREPARED_FLIGHTS}),
vocabulary AS {vocabulary(FLOWN_FLIGHTS)}
SELECT flight_id, arr_delay, day_of_week, {format_each(_TIMESTAMPS, "{}")}, flight_num, crs_elapsed_time, dep_delay,
       distance, {CATEGORY_INDICES}, taxi_out
FROM filled r
{vocabulary_joins()}
WHERE day_of_week IS NOT NULL
"""

ASSEMBLE_FEATURES = f"""
SELECT flight_id, CAST([{format_each(NUMERIC_FEATURES, "{}")}] AS DOUBLE[]) AS features, arr_delay
FROM {FLOWN_FLIGHTS}
WHERE {format_each(NUMERIC_FEATURES, "{} IS NOT NULL", " AND ")}
"""

STANDARDIZE_FEATURES = f"""
SELECT flight_id, CASE WHEN {FOLD} = 0 THEN 'test' ELSE 'train' END AS side,
       {format_each(CORE_FEATURES, "if({0} IS NULL OR sd_{0} > 0, ({0} - mean_{0}) / sd_{0}, 0) AS {0}_z")}
FROM {FLOWN_FLIGHTS},
     (SELECT {format_each(CORE_FEATURES, "avg({0}) AS mean_{0}, stddev_samp({0}) AS sd_{0}")} FROM {FLOWN_FLIGHTS} WHERE {FOLD} <> 0)
"""
