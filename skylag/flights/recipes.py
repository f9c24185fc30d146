"""Regression recipes for predicting arrival delay."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.flights.preparation import prepare, timestamp_name
from skylag.models.recipe import Recipe
from skylag.schema import (
    CATEGORICAL_FEATURES,
    HHMM_COLUMNS,
    CORE_FEATURES,
    LABEL,
    MISSING_TOKEN,
)

TIMESTAMP_COLUMNS = tuple(map(timestamp_name, HHMM_COLUMNS))
# The 13 candidate features, in feature vector order.
CANDIDATE_FEATURES = (
    "day_of_week",
    *TIMESTAMP_COLUMNS,
    "flight_num",
    "crs_elapsed_time",
    "dep_delay",
    "distance",
    *CATEGORICAL_FEATURES,
    "taxi_out",
)

# Baseline recipe for the output of `prepare`. It also imputes missing labels and fits preprocessing
# on all rows before the train/test split, so its test error is somewhat optimistic.
CLASSIC_RECIPE = Recipe(
    label=LABEL,
    features=CANDIDATE_FEATURES,
    filled=(
        *TIMESTAMP_COLUMNS,
        "flight_num",
        "crs_elapsed_time",
        "dep_delay",
        "distance",
        LABEL,
        "taxi_out",
    ),
    categorical=CATEGORICAL_FEATURES,
    required=("day_of_week",),
    keep_types=True,
    invalid_categories="skip",
    learn_from_test_rows=True,
    report_names=dict(zip(TIMESTAMP_COLUMNS, HHMM_COLUMNS)),
)

# Leak-free recipe for the output of `prepare_leak_free`. It fits on the training split only
# and drops no labelled rows.
LEAK_FREE_RECIPE = replace(
    CLASSIC_RECIPE,
    filled=tuple(
        feature for feature in CANDIDATE_FEATURES if feature not in CATEGORICAL_FEATURES
    ),
    required=(),
    keep_types=False,
    invalid_categories="keep",
    learn_from_test_rows=False,
)

# Recipe for deployment. It omits timestamps, which would force extrapolation on later flights, and scores every row.
DEPLOYED_RECIPE = Recipe(
    label=LABEL,
    features=(*CORE_FEATURES, "unique_carrier", "origin"),
    filled=CORE_FEATURES,
    categorical=("unique_carrier", "origin"),
    significance=None,
)

# Recipe for live messages. Scoring requires no lookups.
LIVE_RECIPE = Recipe(
    label=LABEL, features=CORE_FEATURES, filled=CORE_FEATURES, significance=None
)


def prepare_leak_free(flights: DataFrame) -> DataFrame:
    """Prepare flights with exact timestamps and convert ``NA`` to null in the categorical features.

    If the label column is present, unlabelled rows are dropped.
    """
    prepared = prepare(flights, exact=True)
    labelled = prepared.dropna(subset=LABEL) if LABEL in prepared.columns else prepared
    return labelled.withColumns(
        {
            column: F.nullif(column, F.lit(MISSING_TOKEN))
            for column in CATEGORICAL_FEATURES
        }
    )
