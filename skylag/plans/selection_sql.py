"""What the queries of :mod:`skylag.plans.selection` return, where DuckDB SQL can say it."""

from skylag.plans.preparation_sql import BUILD_TRAINING_TABLE
from skylag.plans.sql_fragments import union_all
from skylag.schema import CATEGORICAL_FEATURES, HHMM_COLUMNS

_FEATURE_SLOTS = (
    "day_of_week",
    *HHMM_COLUMNS,
    "flight_num",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    *CATEGORICAL_FEATURES,
    "taxi_out",
)


def _correlation_sql(feature: str) -> str:
    column = feature + (
        "_timestamp"
        if feature in HHMM_COLUMNS
        else "_index" if feature in CATEGORICAL_FEATURES else ""
    )
    return f"""
    SELECT {_FEATURE_SLOTS.index(feature)} AS slot, '{feature}' AS feature, count(*) AS n,
           CASE WHEN n >= 3 AND min({column}) < max({column}) AND min(arr_delay) < max(arr_delay)
                THEN corr({column}, arr_delay) END AS r
    FROM training"""


FEATURE_F_SCORES = f"""
WITH training AS MATERIALIZED ({BUILD_TRAINING_TABLE})
SELECT *, r * r / nullif(1 - r * r, 0) * (n - 2) AS f_score
FROM ({union_all(_FEATURE_SLOTS, _correlation_sql)})
"""
