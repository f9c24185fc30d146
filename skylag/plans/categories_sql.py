"""What the queries of :mod:`skylag.plans.categories` return, in DuckDB SQL."""

from skylag.plans.sql_fragments import (
    FLOWN_FLIGHTS,
    FOLD,
    CATEGORY_INDICES,
    format_each,
    vocabulary,
    vocabulary_joins,
)
from skylag.schema import CATEGORICAL_FEATURES

CATEGORY_FREQUENCIES = f"SELECT * FROM {vocabulary(FLOWN_FLIGHTS)}"

INDEX_CATEGORIES = f"""
WITH vocabulary AS {vocabulary(FLOWN_FLIGHTS)}
SELECT flight_id, {CATEGORY_INDICES}
FROM {FLOWN_FLIGHTS} r
{vocabulary_joins()}
"""

SKIP_INVALID_CATEGORIES = f"""
WITH vocabulary AS {vocabulary(FLOWN_FLIGHTS)}
SELECT takeoff_id, {CATEGORY_INDICES}
FROM (SELECT DISTINCT * FROM takeoffs) r
{vocabulary_joins()}
"""

ONE_HOT_ENCODE = f"""
WITH vocabulary AS (
    SELECT *, CAST(row_number() OVER (ORDER BY list_position({list(CATEGORICAL_FEATURES)}, column_name),
           category_index) - 1 AS INTEGER) AS slot
    FROM {vocabulary(f"(SELECT * FROM {FLOWN_FLIGHTS} WHERE {FOLD} <> 0)")})
SELECT flight_id, CAST((SELECT count(*) FROM vocabulary) AS INTEGER) AS vector_size,
       list_filter([{format_each(CATEGORICAL_FEATURES, "{}_entry.slot")}], lambda slot: slot IS NOT NULL) AS active_positions
FROM {FLOWN_FLIGHTS} r
{vocabulary_joins("LEFT JOIN")}
"""

TARGET_ENCODE_OUT_OF_FOLD = f"""
WITH used AS (SELECT *, {FOLD} AS fold FROM {FLOWN_FLIGHTS} WHERE arr_delay IS NOT NULL),
with_prior AS (SELECT *, (SELECT avg(o.arr_delay) FROM used o WHERE o.fold <> r.fold) AS prior_mean FROM used r)
SELECT flight_id, fold, {format_each(CATEGORICAL_FEATURES, '''
    ((SELECT coalesce(sum(o.arr_delay), 0) FROM used o WHERE o.fold <> r.fold AND o.{0} = r.{0}) + 20 * prior_mean)
    / ((SELECT count(*) FROM used o WHERE o.fold <> r.fold AND o.{0} = r.{0}) + 20) AS {0}_enc''')}
FROM with_prior r
"""
