"""What the jobs behind :mod:`skylag.plans.runs` finally store, where DuckDB SQL can say it."""

from skylag.plans.sql_fragments import (
    COMPLETE_FLIGHTS,
    PREDICTION,
    format_each,
    least_squares_weights,
    union_all,
)
from skylag.schema import CORE_FEATURES, FLIGHT_COLUMNS

_TAKEOFFS = "(SELECT DISTINCT * FROM takeoffs)"
_COMPLETE_TAKEOFFS = f"(SELECT * FROM {_TAKEOFFS} WHERE {format_each(CORE_FEATURES, '{} IS NOT NULL', ' AND ')})"
_LANDING_REPORTS = "(SELECT DISTINCT * FROM landings WHERE isfinite(arr_delay))"

MERGE_FLIGHT_REVISIONS = f"""
WITH winners AS (
    SELECT * FROM flight_revisions
    WHERE flight_id IS NOT NULL AND filed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY filed_at DESC, revision_id DESC) = 1)
SELECT flight_id, {format_each(FLIGHT_COLUMNS, "{}")}, revision_id FROM winners WHERE change_type = 'upsert'
UNION ALL
SELECT *, NULL FROM flights WHERE flight_id NOT IN (SELECT flight_id FROM winners)
"""

STREAM_SCORE_TAKEOFFS = f"""
SELECT takeoff_id, off_at, {format_each(CORE_FEATURES, "CAST({0} IS NULL AS INTEGER)", " + ")} AS n_filled,
       intercept + {format_each(CORE_FEATURES, "w_{0} * coalesce({0}, mean_{0})", " + ")} AS prediction
FROM {_TAKEOFFS}, {least_squares_weights(COMPLETE_FLIGHTS)},
(SELECT {format_each(CORE_FEATURES, "avg({0}) AS mean_{0}")} FROM {COMPLETE_FLIGHTS})
"""

STREAM_ORIGIN_DELAY_WINDOWS = f"""
SELECT origin, time_bucket(INTERVAL 30 MINUTE, off_at) - to_minutes(earlier) AS window_start, count(*) AS n_takeoffs,
       avg(dep_delay) AS mean_dep_delay, max(dep_delay) AS max_dep_delay, avg(taxi_out) AS mean_taxi_out
FROM {_TAKEOFFS}, (VALUES (0), (30)) t(earlier)
WHERE origin IS NOT NULL AND sent_at <= off_at + INTERVAL 6 HOUR
GROUP BY ALL
"""

STREAM_PREDICTION_ERROR = f"""
WITH scored AS (SELECT *, {PREDICTION} AS prediction FROM {_COMPLETE_TAKEOFFS}, {least_squares_weights(COMPLETE_FLIGHTS)}
    WHERE off_at IS NOT NULL),
outcomes AS (
    SELECT off_at, unique_carrier, arr_delay, prediction - arr_delay AS miss
    FROM scored s LEFT JOIN {_LANDING_REPORTS} r
        ON r.takeoff_id = s.takeoff_id AND on_at BETWEEN off_at AND off_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY s.takeoff_id ORDER BY r.sent_at DESC, landing_id DESC) = 1)
SELECT CAST(off_at AS DATE) AS off_date, unique_carrier, count(*) AS n_scored, count(arr_delay) AS n_matched,
       sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM outcomes
GROUP BY ALL
"""

STREAM_REFIT_MODEL = f"""
WITH examples AS MATERIALIZED (SELECT * FROM {_COMPLETE_TAKEOFFS} JOIN {_LANDING_REPORTS} USING (takeoff_id)),
fit AS MATERIALIZED {least_squares_weights("examples")}
SELECT *, (SELECT count(*) FROM examples) AS n_examples
FROM (SELECT 'intercept' AS term, intercept AS coefficient FROM fit
      UNION ALL {union_all(CORE_FEATURES, "SELECT '{0}', w_{0} FROM fit")})
"""

POINT_IN_TIME_TRAINING_TABLE = f"""
WITH labels AS (
    SELECT takeoff_id, arr_delay FROM {_LANDING_REPORTS}
    QUALIFY row_number() OVER (PARTITION BY takeoff_id ORDER BY sent_at DESC, landing_id DESC) = 1
), winners AS (
    SELECT own.takeoff_id, own.off_at, report.on_at, report.arr_delay
    FROM {_TAKEOFFS} own
    JOIN {_TAKEOFFS} other ON other.dest = own.dest AND other.takeoff_id <> own.takeoff_id
    JOIN {_LANDING_REPORTS} report ON report.takeoff_id = other.takeoff_id
    WHERE other.sent_at < own.off_at AND report.sent_at < own.off_at
    QUALIFY row_number() OVER (
        PARTITION BY own.takeoff_id, other.takeoff_id ORDER BY report.sent_at DESC, landing_id DESC) = 1
), features AS (
    SELECT takeoff_id, count(*) AS n_landed, avg(arr_delay) AS dest_mean_delay FROM winners
    WHERE on_at BETWEEN off_at - INTERVAL 180 MINUTE AND off_at GROUP BY takeoff_id)
SELECT takeoff.*, arr_delay, coalesce(n_landed, 0) AS dest_n_landed, dest_mean_delay
FROM {_TAKEOFFS} takeoff LEFT JOIN labels USING (takeoff_id) LEFT JOIN features USING (takeoff_id)
"""
