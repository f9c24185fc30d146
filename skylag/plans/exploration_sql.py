"""What the exact queries of :mod:`skylag.plans.exploration` return, in DuckDB SQL."""

from itertools import combinations

from skylag.plans.sql_fragments import FLOWN_FLIGHTS, format_each, hour, union_all
from skylag.schema import (
    CATEGORICAL_FEATURES,
    DELAY_CAUSE_COLUMNS,
    INTEGER_COLUMNS,
    NUMERIC_FEATURES,
    STRING_COLUMNS,
)

_LABELLED_FLIGHTS = f"(SELECT * FROM {FLOWN_FLIGHTS} WHERE arr_delay IS NOT NULL)"
_CORRELATION = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

NUMERIC_COLUMN_PROFILE = union_all(
    INTEGER_COLUMNS,
    """
SELECT '{0}' AS column_name, count({0}) AS n_values, count(*) - count({0}) AS n_null, count(DISTINCT {0}) AS n_distinct,
       min({0}) AS min_value, max({0}) AS max_value, avg({0}) AS mean_value, stddev_samp({0}) AS sd,
       quantile_cont({0}::DOUBLE, 0.25) AS p25, quantile_cont({0}::DOUBLE, 0.5) AS p50,
       quantile_cont({0}::DOUBLE, 0.75) AS p75
FROM flights""",
)

TEXT_COLUMN_PROFILE = union_all(
    STRING_COLUMNS,
    """(
WITH top AS (SELECT {0} AS value, count(*) AS n FROM flights
    WHERE {0} IS NOT NULL GROUP BY ALL ORDER BY n DESC, value LIMIT 1)
SELECT '{0}' AS column_name, count({0}) AS n_values, count(*) - count({0}) AS n_null,
       count(*) FILTER ({0} = 'NA') AS n_na,
       count(DISTINCT {0}) AS n_distinct, min(length({0}))::INTEGER AS min_length,
       max(length({0}))::INTEGER AS max_length,
       (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
FROM flights)""",
)

ARRIVAL_DELAY_HISTOGRAM = f"""
SELECT *, n_flights / sum(n_flights) OVER () AS share,
       sum(n_flights) OVER (ORDER BY bin_start) / sum(n_flights) OVER () AS cumulative_share
FROM (SELECT CAST(floor(arr_delay / 15) AS BIGINT) * 15 AS bin_start, count(*) AS n_flights
    FROM {_LABELLED_FLIGHTS} GROUP BY ALL)
"""

CORRELATION_MATRIX = "\nUNION ALL\n".join(
    f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, {_CORRELATION} AS r
FROM (SELECT {a} AS x, {b} AS y FROM {FLOWN_FLIGHTS}) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a, b in combinations(sorted(("arr_delay", *NUMERIC_FEATURES)), 2)
)

RANK_CORRELATION_WITH_DELAY = union_all(
    NUMERIC_FEATURES,
    f"""
SELECT '{{0}}' AS feature, count(*) AS n, {_CORRELATION} AS rho
FROM (SELECT (rank() OVER (ORDER BY {{0}}) + count(*) OVER (ORDER BY {{0}})) / 2 AS x,
             (rank() OVER (ORDER BY arr_delay) + count(*) OVER (ORDER BY arr_delay)) / 2 AS y
      FROM {_LABELLED_FLIGHTS} WHERE {{0}} IS NOT NULL)""",
)

CATEGORY_ANOVA = union_all(
    (*CATEGORICAL_FEATURES, "day_of_week", "flight_month"),
    f"""
SELECT '{{0}}' AS feature, n, n_groups, b / nullif(b + w, 0) AS eta_squared,
       (b / nullif(n_groups - 1, 0)) / nullif(w / nullif(n - n_groups, 0), 0) AS f_score
FROM (SELECT count(*) AS n, count(DISTINCT value) AS n_groups,
             sum(pow(group_mean - mean, 2)) AS b, sum(pow(arr_delay - group_mean, 2)) AS w
      FROM (SELECT {{0}} AS value, arr_delay, avg(arr_delay) OVER (PARTITION BY {{0}}) AS group_mean,
          avg(arr_delay) OVER () AS mean
            FROM {_LABELLED_FLIGHTS} WHERE {{0}} IS NOT NULL))""",
)

DELAY_BY_WEEKDAY_AND_HOUR = f"""
SELECT day_of_week, {hour("crs_dep_time")} AS dep_hour, count(*) AS n_flights, avg(arr_delay) AS mean_arr_delay,
       count(*) FILTER (arr_delay >= 15) / count(*) AS late_share
FROM {_LABELLED_FLIGHTS}
GROUP BY 1, 2
"""

PUNCTUALITY_ROLLUP = """
SELECT CAST(3 - grouping(unique_carrier) - grouping(flight_year) - grouping(flight_month) AS INTEGER) AS detail,
       unique_carrier, flight_year, flight_month, count(*) AS n_flights,
       count(*) FILTER (cancelled = 1) AS n_cancelled, count(*) FILTER (diverted = 1) AS n_diverted,
       count(arr_delay) FILTER (cancelled <> 1) AS n_labelled,
       count(*) FILTER (cancelled <> 1 AND arr_delay >= 15) AS n_late,
       avg(arr_delay) FILTER (cancelled <> 1) AS mean_arr_delay
FROM flights
GROUP BY ROLLUP (unique_carrier, flight_year, flight_month)
"""

DELAY_CAUSES_BY_CARRIER = f"""
WITH late AS (SELECT * FROM {FLOWN_FLIGHTS} WHERE arr_delay >= 15 AND {format_each(DELAY_CAUSE_COLUMNS, "{} IS NOT NULL", " AND ")}),
causes AS ({union_all(DELAY_CAUSE_COLUMNS, "SELECT unique_carrier, '{0}' AS cause, {0} AS delay FROM late")})
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY unique_carrier), 0) AS share
FROM (SELECT unique_carrier, cause, count(*) FILTER (delay > 0) AS n_flights, CAST(sum(delay) AS BIGINT) AS minutes
      FROM causes GROUP BY ALL)
"""

WORST_ROUTES_BY_CARRIER = f"""
WITH routes AS (
    SELECT unique_carrier, origin, dest, count(*) AS n_flights, avg(arr_delay) AS mean_arr_delay
    FROM {_LABELLED_FLIGHTS}
    WHERE unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 10)
SELECT unique_carrier,
       CAST(row_number() OVER (PARTITION BY unique_carrier
           ORDER BY mean_arr_delay DESC, origin, dest) AS INTEGER) AS place,
       origin, dest, n_flights, mean_arr_delay
FROM routes
QUALIFY place <= 5
"""
