"""What the queries of :mod:`skylag.plans.features` return, in DuckDB SQL."""

from skylag.plans.sql_fragments import (
    FLIGHT_DATE,
    FLOWN_FLIGHTS,
    ascii_upper,
    format_each,
    hour,
    local_time,
)
from skylag.schema import WEATHER_COLUMNS

_FLIGHTS_WITH_SCHEDULE = f"(SELECT *, {FLIGHT_DATE} AS flight_date, {local_time('crs_dep_time')} AS due FROM flights)"
_FLOWN_WITH_SCHEDULE = f"(SELECT * FROM {_FLIGHTS_WITH_SCHEDULE} WHERE cancelled <> 1)"
_PREVIOUS_LEGS = f"""(
    SELECT f.flight_id, f.dep_delay, p.flight_id AS prev_flight_id, p.arr_delay AS prev_arr_delay,
           CAST(date_diff('minute', p.due, f.due) AS INTEGER) AS gap_minutes,
           CASE WHEN p.flight_id IS NOT NULL THEN coalesce(p.dest = f.origin, false) END AS connects
    FROM {_FLOWN_WITH_SCHEDULE} f
    LEFT JOIN (SELECT * FROM {_FLOWN_WITH_SCHEDULE} WHERE regexp_matches(tail_num, '^N[0-9]')) p
           ON p.tail_num = f.tail_num AND p.flight_date = f.flight_date AND p.due < f.due
    QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY p.due DESC, p.flight_id DESC) = 1)"""


def _clock_to_minutes(time_col: str) -> str:
    hhmm = f"CAST(CASE WHEN regexp_full_match({time_col}, '[0-9]{{1,4}}') THEN {time_col} END AS INTEGER)"
    return f"({hhmm} // 100 * 60 + {hhmm} % 100)"


CALENDAR_FEATURES = f"""
SELECT flight_id, flight_date, CAST(dayofyear(flight_date) AS INTEGER) AS day_of_year,
       isodow(flight_date) >= 6 AS is_weekend,
       {hour("crs_dep_time")} AS dep_hour, {hour("crs_arr_time")} AS arr_hour, origin || '-' || dest AS route,
       CASE WHEN distance > 0 AND crs_elapsed_time > 0
           THEN 60 * distance::DOUBLE / crs_elapsed_time END AS planned_mph, arr_delay
FROM {_FLOWN_WITH_SCHEDULE}
"""

SCHEDULE_IN_UTC = f"""
WITH zones AS (SELECT iata, utc_offset FROM airports WHERE utc_offset BETWEEN -1440 AND 1440),
departures AS (
    SELECT flight_id, flight_date, d.utc_offset AS dest_offset, {_clock_to_minutes("crs_arr_time")} % 1440 AS arrival_minute,
           flight_date + to_minutes({_clock_to_minutes("crs_dep_time")} - o.utc_offset) AS dep_utc
    FROM {_FLIGHTS_WITH_SCHEDULE} LEFT JOIN zones o ON o.iata = origin LEFT JOIN zones d ON d.iata = dest),
same_day AS (
    SELECT *, date_trunc('day', dep_utc + to_minutes(dest_offset))
           + to_minutes(arrival_minute - dest_offset) AS candidate
    FROM departures)
SELECT flight_id, dep_utc, CASE WHEN candidate >= dep_utc THEN candidate ELSE candidate + INTERVAL 1 DAY END AS arr_utc,
       CAST(date_diff('minute', dep_utc, arr_utc) AS INTEGER) AS block_minutes,
       CAST(arr_utc + to_minutes(dest_offset) AS DATE) > flight_date AS is_overnight
FROM same_day
"""

ENRICH_WITH_LOOKUPS = f"""
WITH places AS (
    SELECT {ascii_upper("trim(iata, ' ')")} AS code, state_code,
           CASE WHEN isfinite(latitude) THEN radians(latitude) END AS lat,
           CASE WHEN isfinite(longitude) THEN radians(longitude) END AS lon
    FROM airports QUALIFY row_number() OVER (PARTITION BY code ORDER BY iata) = 1),
names AS (
    SELECT {ascii_upper("trim(carrier_code, ' ')")} AS code, carrier_name
    FROM carriers QUALIFY row_number() OVER (PARTITION BY code ORDER BY carrier_code) = 1)
SELECT flight_id, carrier_name, a.state_code AS origin_state, b.state_code AS dest_state,
       3958.8 * atan2(
           sqrt(pow(cos(b.lat) * sin(b.lon - a.lon), 2)
               + pow(cos(a.lat) * sin(b.lat) - sin(a.lat) * cos(b.lat) * cos(b.lon - a.lon), 2)),
           sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(b.lon - a.lon)) AS great_circle_miles
FROM {FLOWN_FLIGHTS}
LEFT JOIN names ON names.code = {ascii_upper("trim(unique_carrier, ' ')")}
LEFT JOIN places a ON a.code = {ascii_upper("trim(origin, ' ')")}
LEFT JOIN places b ON b.code = {ascii_upper("trim(dest, ' ')")}
"""

PLANE_AGE_FEATURES = f"""
WITH registrations AS (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
           AND issue_date NOT LIKE '%0000'
                   THEN CAST(try_strptime(issue_date, '%m/%d/%Y') AS DATE) END AS registered_on,
           CAST(CASE WHEN regexp_full_match(build_year, '[0-9]{{4}}') THEN build_year END AS INTEGER) AS built
    FROM planes)
SELECT flight_id, registered_on, manufacturer, engine_type,
       CASE WHEN built BETWEEN 1900 AND flight_year THEN flight_year - built END AS plane_age
FROM {_FLOWN_WITH_SCHEDULE} f LEFT JOIN registrations r ON r.tail_num = f.tail_num AND registered_on <= flight_date
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY {format_each(("registered_on", "build_year", "manufacturer", "engine_type"), "{} DESC NULLS LAST")}) = 1
"""

WEATHER_AT_DEPARTURE = f"""
SELECT flight_id, report_id, CAST((epoch_us(due) - epoch_us(observed_at)) // 1000000 AS INTEGER) AS age_seconds,
       {format_each(WEATHER_COLUMNS, "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}")}
FROM {_FLOWN_WITH_SCHEDULE} LEFT JOIN weather_reports ON iata = origin AND observed_at BETWEEN due - INTERVAL 180 MINUTE AND due
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY observed_at DESC, report_id DESC) = 1
"""

PREVIOUS_LEG_FEATURES = f"SELECT * EXCLUDE (dep_delay) FROM {_PREVIOUS_LEGS}"

ORIGIN_CONGESTION = f"""
SELECT flight_id,
       CASE WHEN origin IS NOT NULL AND due IS NOT NULL THEN count(*) OVER (
           PARTITION BY origin ORDER BY due
               RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING) - 1
       END AS n_nearby,
       CASE WHEN origin IS NOT NULL AND due IS NOT NULL
           THEN count(due) OVER (PARTITION BY origin, flight_date) - 1 END AS n_same_day
FROM {_FLIGHTS_WITH_SCHEDULE}
"""

TRAILING_ROUTE_DELAY = f"""
WITH delays AS (SELECT *, CASE WHEN origin IS NOT NULL AND flight_date IS NOT NULL THEN arr_delay END AS delay
    FROM {_FLOWN_WITH_SCHEDULE})
SELECT flight_id, count(delay) FILTER (dest IS NOT NULL) OVER on_route AS route_n,
       avg(delay) FILTER (dest IS NOT NULL) OVER on_route AS route_mean,
       count(delay) OVER at_origin AS origin_n, avg(delay) OVER at_origin AS origin_mean
FROM delays
WINDOW on_route AS (PARTITION BY origin, dest ORDER BY flight_date
    RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       at_origin AS (PARTITION BY origin ORDER BY flight_date
           RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

DELAY_PROPAGATION_CHAINS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT flight_id, prev_flight_id, prev_arr_delay FROM {_PREVIOUS_LEGS}
    WHERE dep_delay >= 15 AND prev_arr_delay >= 15 AND connects),
chains AS (
    SELECT flight_id, prev_flight_id AS root_flight_id, prev_arr_delay AS root_arr_delay, 1 AS depth
    FROM links WHERE prev_flight_id NOT IN (SELECT flight_id FROM links)
    UNION ALL
    SELECT links.flight_id, root_flight_id, root_arr_delay, depth + 1
    FROM chains JOIN links ON links.prev_flight_id = chains.flight_id)
SELECT * FROM chains
"""
