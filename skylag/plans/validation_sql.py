"""What the queries of :mod:`skylag.plans.validation` return, where DuckDB SQL can say it."""

from skylag.plans.regression_sql import SCORED_TEST_ROWS
from skylag.plans.sql_fragments import (
    COMPLETE_FLIGHTS,
    PREDICTION,
    least_squares_weights,
    union_all,
)

CROSS_VALIDATE_LINEAR_MODEL = union_all(
    "01234",
    lambda fold: f"""
SELECT {fold} AS fold, (SELECT count(*) FROM {COMPLETE_FLIGHTS} WHERE fold <> {fold}) AS n_train, count(*) AS n_test,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, 1 - avg(miss * miss) / nullif(var_pop(arr_delay), 0) AS r2
FROM (SELECT arr_delay, {PREDICTION} - arr_delay AS miss
      FROM {COMPLETE_FLIGHTS}, {least_squares_weights(f"(SELECT * FROM {COMPLETE_FLIGHTS} WHERE fold <> {fold})")}
      WHERE fold = {fold})""",
)

RESIDUALS_BY_SEGMENT = f"""
WITH scored AS MATERIALIZED (SELECT *, prediction - arr_delay AS miss FROM {SCORED_TEST_ROWS})
""" + union_all(
    ("unique_carrier", "origin", "dest", "day_of_week"),
    """
SELECT '{0}' AS dimension, CAST({0} AS VARCHAR) AS segment, count(*) AS n,
       avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM scored GROUP BY {0}""",
)

PREDICTION_INTERVALS = f"""
WITH scored AS MATERIALIZED (
    SELECT *, {PREDICTION} AS prediction
    FROM {COMPLETE_FLIGHTS}, {least_squares_weights(f"(SELECT * FROM {COMPLETE_FLIGHTS} WHERE fold > 1)")}),
calibration AS (
    SELECT abs(prediction - arr_delay) AS margin FROM scored WHERE fold = 1
    QUALIFY row_number() OVER (ORDER BY margin) = (9 * (count(*) OVER () + 1) + 9) // 10)
SELECT flight_id, arr_delay, prediction, prediction - margin AS lower_bound, prediction + margin AS upper_bound
FROM scored LEFT JOIN calibration ON true
WHERE fold = 0
"""
