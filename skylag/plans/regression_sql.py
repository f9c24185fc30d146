"""What the queries of :mod:`skylag.plans.regression` return, where DuckDB SQL can say it."""

from skylag.plans.sql_fragments import (
    COMPLETE_FLIGHTS,
    FLOWN_FLIGHTS,
    FOLD,
    PREDICTION,
    least_squares_weights,
    union_all,
)
from skylag.schema import CORE_FEATURES

TRAINING_ROWS = f"(SELECT * FROM {COMPLETE_FLIGHTS} WHERE fold <> 0)"
SCORED_TEST_ROWS = f"""(
    SELECT *, {PREDICTION} AS prediction FROM {COMPLETE_FLIGHTS}, {least_squares_weights(TRAINING_ROWS)} WHERE fold = 0)"""

FIT_LINEAR_REGRESSION = f"""
WITH fit AS MATERIALIZED {least_squares_weights(TRAINING_ROWS)}
SELECT *, (SELECT count(*) FROM {TRAINING_ROWS}) AS n_train
FROM (SELECT 'intercept' AS term, intercept AS coefficient FROM fit
      UNION ALL {union_all(CORE_FEATURES, "SELECT '{0}', w_{0} FROM fit")})
"""

PREDICT_ARRIVAL_DELAY = (
    f"SELECT flight_id, arr_delay, prediction FROM {SCORED_TEST_ROWS}"
)

_BASELINES = {
    "on_time": "0",
    "dep_delay": "dep_delay",
    "train_mean": "(SELECT avg(arr_delay) FROM used WHERE fold <> 0)",
}
REGRESSION_METRICS = f"""
WITH used AS (SELECT *, {FOLD} AS fold FROM {FLOWN_FLIGHTS} WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL)
""" + union_all(
    _BASELINES,
    lambda name: f"""
SELECT '{name}' AS predictor, count(*) AS n, sqrt(avg(pow(guess - arr_delay, 2))) AS rmse,
       avg(pow(guess - arr_delay, 2)) AS mse,
       avg(abs(guess - arr_delay)) AS mae, 1 - mse / nullif(var_pop(arr_delay), 0) AS r2,
       avg(pow(guess - test_mean, 2)) AS explained_variance
FROM (SELECT arr_delay, CAST({_BASELINES[name]} AS DOUBLE) AS guess, avg(arr_delay) OVER () AS test_mean FROM used
    WHERE fold = 0)""",
)

PER_CARRIER_MODELS = f"""
WITH used AS (
    SELECT unique_carrier, dep_delay AS x, taxi_out AS z, arr_delay AS y, {FOLD} = 0 AS is_test FROM {FLOWN_FLIGHTS}
    WHERE unique_carrier IS NOT NULL AND x IS NOT NULL AND z IS NOT NULL AND y IS NOT NULL),
fits AS (
    SELECT unique_carrier, count(*) AS n_train, var_pop(x) * var_pop(z) - pow(covar_pop(x, z), 2) AS determinant,
           CASE WHEN determinant > 1e-12 * var_pop(x) * var_pop(z) THEN 1 / determinant END AS inverse,
           (covar_pop(x, y) * var_pop(z) - covar_pop(z, y) * covar_pop(x, z)) * inverse AS w_dep_delay,
           (covar_pop(z, y) * var_pop(x) - covar_pop(x, y) * covar_pop(x, z)) * inverse AS w_taxi_out,
           avg(y) - w_dep_delay * avg(x) - w_taxi_out * avg(z) AS intercept
    FROM used WHERE NOT is_test GROUP BY unique_carrier HAVING count(*) >= 30)
SELECT fits.unique_carrier, n_train, count(y) AS n_test, intercept, w_dep_delay, w_taxi_out,
       sqrt(avg(pow(intercept + w_dep_delay * x + w_taxi_out * z - y, 2))) AS test_rmse
FROM fits LEFT JOIN used ON used.unique_carrier = fits.unique_carrier AND is_test
GROUP BY ALL
"""
