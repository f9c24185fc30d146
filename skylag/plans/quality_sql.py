"""What the queries of :mod:`skylag.plans.quality` return, in DuckDB SQL."""

from skylag.plans.sql_fragments import (
    CONTENT_LINES,
    DATA_FILES,
    EXPECTED_HEADER_NAMES,
    FLIGHT_DATE,
    FLOWN_FLIGHTS,
    HAS_INVALID_INTEGER,
    HEADERS,
    format_each,
    union_all,
)
from skylag.schema import HHMM_COLUMNS, CORE_FEATURES, FLIGHT_COLUMNS

_LABELS = f"""(
    SELECT 'flights' AS source_table, flight_id AS row_id, CAST(arr_delay AS DOUBLE) AS label, diverted FROM {FLOWN_FLIGHTS}
    UNION ALL
    SELECT DISTINCT 'landings', landing_id, arr_delay, diverted FROM landings)"""

UNLABELLED_ROWS = f"""
SELECT source_table, row_id, CASE WHEN label IS NULL THEN 'null' ELSE 'nan' END AS reason, diverted
FROM {_LABELS}
WHERE label IS NULL OR isnan(label)
"""

CHECK_TRAINING_DATA = f"""
WITH counts AS (
    SELECT s.source_table, side, count(row_id) AS n_rows,
           count(row_id) FILTER (label IS NULL) AS n_null_label, count(row_id) FILTER (isnan(label)) AS n_nan_label
    FROM (VALUES ('flights', 'train'), ('flights', 'test'), ('landings', 'train'),
        ('landings', 'test')) s(source_table, side)
    LEFT JOIN {_LABELS} l ON l.source_table = s.source_table AND (row_id % 5 = 0) = (side = 'test')
    GROUP BY ALL)
SELECT *, CASE WHEN n_rows = 0 THEN 'empty' WHEN n_null_label + n_nan_label > 0 THEN 'missing_labels'
       ELSE 'ok' END AS verdict
FROM counts
"""

CHECK_FILE_HEADERS = f"""
WITH files AS (
    SELECT file_path, names,
           (SELECT count(*) FROM {CONTENT_LINES} l WHERE l.file_path = f.file_path AND place > 1) AS n_records,
           CAST(len(list_filter({EXPECTED_HEADER_NAMES},
               lambda name: NOT coalesce(list_contains(names, name), false))) AS INTEGER) AS n_missing,
           CAST(coalesce(len(list_filter(names, lambda name: NOT list_contains({EXPECTED_HEADER_NAMES}, name))),
               0) AS INTEGER) AS n_unknown
    FROM {DATA_FILES} f LEFT JOIN {HEADERS} USING (file_path))
SELECT file_path, n_records, n_missing, n_unknown,
       CASE WHEN names IS NULL THEN 'empty' WHEN n_missing = 29 THEN 'unrecognised' WHEN n_missing > 0
           THEN 'missing_columns'
            WHEN len(names) > 29 THEN 'extra_columns' WHEN names <> {EXPECTED_HEADER_NAMES} THEN 'reordered'
                ELSE 'ok' END AS verdict
FROM files
"""

MALFORMED_LINE_REPORT = f"""
WITH records AS (
    SELECT file_path, line_id,
           CASE WHEN len(cells) < 29 THEN 'short' WHEN len(cells) > 29 THEN 'long'
                WHEN {HAS_INVALID_INTEGER} THEN 'bad_integer' ELSE 'clean' END AS kind
    FROM {CONTENT_LINES} WHERE place > 1)
SELECT file_path, count(kind) AS n_records,
       {format_each(("short", "long", "bad_integer", "clean"), "count(*) FILTER (kind = '{0}') AS n_{0}")},
       min(line_id) FILTER (kind <> 'clean') AS first_bad_line_id
FROM {DATA_FILES} LEFT JOIN records USING (file_path)
GROUP BY file_path
"""

UNREADABLE_CLOCK_ROWS = f"""
WITH clocks AS ({union_all(HHMM_COLUMNS, "SELECT *, '{0}' AS clock_name, {0} AS raw_clock FROM " + FLOWN_FLIGHTS)})
SELECT flight_id, clock_name,
       CASE WHEN raw_clock IS NULL THEN 'null_clock'
            WHEN NOT regexp_full_match(raw_clock, '[0-9]{{1,9}}') THEN 'bad_clock'
            WHEN flight_year IS NULL OR flight_month IS NULL OR day_of_month IS NULL THEN 'null_date'
            WHEN {FLIGHT_DATE} IS NULL THEN 'bad_date' END AS reason,
       raw_clock
FROM clocks
WHERE reason IS NOT NULL
"""

FLIGHT_RULE_VIOLATIONS = f"""
SELECT flight_id, 'date' AS rule_name FROM flights WHERE {FLIGHT_DATE} IS NULL
UNION ALL SELECT flight_id, 'weekday' FROM flights WHERE day_of_week <> isodow({FLIGHT_DATE})
UNION ALL SELECT flight_id, 'same_airport' FROM flights WHERE origin = dest
UNION ALL SELECT flight_id, 'not_positive' FROM flights WHERE distance <= 0 OR crs_elapsed_time <= 0 OR air_time <= 0
UNION ALL SELECT flight_id, 'elapsed' FROM flights WHERE actual_elapsed_time <> taxi_out::BIGINT + air_time + taxi_in
UNION ALL SELECT flight_id, 'delay' FROM flights
          WHERE arr_delay::BIGINT - dep_delay <> actual_elapsed_time::BIGINT - crs_elapsed_time
UNION ALL SELECT flight_id, 'causes' FROM flights
          WHERE arr_delay >= 15
            AND arr_delay <> carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay
UNION ALL SELECT flight_id, 'flag' FROM flights WHERE cancelled NOT IN (0, 1) OR diverted NOT IN (0, 1)
"""

_FLIGHT_KEY = (
    "flight_year",
    "flight_month",
    "day_of_month",
    "unique_carrier",
    "flight_num",
    "origin",
)
DUPLICATE_FLIGHT_RECORDS = f"""
SELECT {format_each(_FLIGHT_KEY, "{}")}, count(*) AS n_records,
       count(DISTINCT row({format_each(FLIGHT_COLUMNS, "{}")})) AS n_versions,
       min(flight_id) AS first_flight_id, max(flight_id) AS last_flight_id
FROM flights
WHERE {format_each(_FLIGHT_KEY, "{} IS NOT NULL", " AND ")}
GROUP BY ALL
HAVING count(*) > 1
"""

_CODE_LOOKUPS = {
    "origin": "iata FROM airports",
    "dest": "iata FROM airports",
    "unique_carrier": "carrier_code FROM carriers",
    "tail_num": "tail_num FROM planes",
}
UNKNOWN_LOOKUP_CODES = union_all(
    _CODE_LOOKUPS,
    lambda column: f"""
SELECT '{column}' AS column_name, {column} AS code, count(*) AS n_flights
FROM flights WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_CODE_LOOKUPS[column]}) GROUP BY {column}""",
)

MISSING_VALUES_BY_MONTH = union_all(
    FLIGHT_COLUMNS[2:],
    """
SELECT flight_year, flight_month, '{0}' AS column_name, count(*) AS n_rows,
       count(*) FILTER ({0} IS NULL OR CAST({0} AS VARCHAR) = 'NA') AS n_missing, n_missing / n_rows AS missing_share
FROM flights GROUP BY flight_year, flight_month""",
)

DELAY_OUTLIERS = f"""
WITH quartiles AS (
    SELECT origin, quantile_cont(arr_delay::DOUBLE, 0.25) AS q1, quantile_cont(arr_delay::DOUBLE, 0.75) AS q3
    FROM {FLOWN_FLIGHTS} GROUP BY origin HAVING count(arr_delay) >= 20)
SELECT flight_id, origin, arr_delay, q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
FROM {FLOWN_FLIGHTS} JOIN quartiles USING (origin)
WHERE arr_delay < lower_fence OR arr_delay > upper_fence
"""

FEATURE_DRIFT = union_all(
    CORE_FEATURES,
    f"""(
WITH history AS (SELECT {{0}} AS x FROM {FLOWN_FLIGHTS}),
live AS (SELECT {{0}} AS x FROM (SELECT DISTINCT * FROM takeoffs)),
ranked AS (SELECT x, count(*) OVER (ORDER BY x) AS upto, count(*) OVER () AS n FROM history WHERE x IS NOT NULL),
cuts AS (SELECT DISTINCT min(x) AS cut FROM ranked, range(1, 10) t(k) WHERE upto * 10 >= k * n GROUP BY k),
bins AS (SELECT bin FROM range(-1, 10) t(bin) WHERE bin <= (SELECT count(*) FROM cuts)),
binned AS (
    SELECT is_live, CASE WHEN x IS NULL THEN -1 ELSE (SELECT count(*) FROM cuts WHERE cut < x) END AS bin
    FROM (SELECT x, false AS is_live FROM history UNION ALL SELECT x, true FROM live)),
counts AS (
    SELECT count(*) FILTER (NOT is_live) AS before, count(*) FILTER (is_live) AS after
    FROM bins LEFT JOIN binned USING (bin) GROUP BY bin),
shares AS (
    SELECT *, (before + 0.5) / sum(before + 0.5) OVER () AS p, (after + 0.5) / sum(after + 0.5) OVER () AS q
    FROM counts)
SELECT '{{0}}' AS feature, CAST(count(*) AS INTEGER) AS n_bins, CAST(sum(before) AS BIGINT) AS n_history,
       CAST(sum(after) AS BIGINT) AS n_live, sum((q - p) * ln(q / p)) AS psi
FROM shares)""",
)
