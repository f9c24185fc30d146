"""Train and persist models, and use them to score new flights."""

from pyspark.sql import DataFrame, SparkSession

from skylag.flights.preparation import select_takeoff_features
from skylag.flights.recipes import DEPLOYED_RECIPE, LIVE_RECIPE
from skylag.functions.values import all_not_null
from skylag.models.recipe import RegressionModel
from skylag.schema import DATE_PART_COLUMNS, LABEL
from skylag.sources.csv_folder import read_flights
from skylag.sources.partitions import UnpartitionedTable

# Columns that identify a flight in the predictions.
FLIGHT_INFO_COLUMNS = (
    *DATE_PART_COLUMNS,
    "unique_carrier",
    "flight_num",
    "origin",
    "dest",
)


def save_file_model(history: DataFrame, model_folder: str) -> None:
    """Fit the batch scoring model on all labelled flights and save its means, vocabularies and coefficients."""
    DEPLOYED_RECIPE.fit(
        select_takeoff_features(history).dropna(subset=LABEL)
    ).model.save(history.sparkSession, model_folder)


def save_live_model(history: DataFrame, model_folder: str) -> None:
    """Fit the live scoring model on flights with no null label or features, and save it."""
    complete_df = select_takeoff_features(history).where(
        all_not_null(LABEL, *LIVE_RECIPE.features)
    )
    LIVE_RECIPE.fit(complete_df).model.save(history.sparkSession, model_folder)


def score_folder(
    spark: SparkSession, model_folder: str, folder: str, output: str
) -> DataFrame:
    """Score every operated flight in a folder of CSV files, using only the saved model.

    Flights with missing or unseen values are still scored. The predictions overwrite the table in ``output``
    and are returned as read back from it.
    """
    flights = select_takeoff_features(read_flights(spark, folder)).drop(LABEL)
    scored_df = RegressionModel.load(spark, model_folder).predict(flights)
    predictions_table = UnpartitionedTable(spark, output)
    predictions_table.replace(scored_df.select(*FLIGHT_INFO_COLUMNS, "prediction"))
    return predictions_table.read()
