"""Shared input datasets and helpers for the named queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from skylag.flights.preparation import filter_flown
from skylag.functions.values import all_not_null
from skylag.models.linear import LinearModel, fit_least_squares
from skylag.operators.moments import Moments, compute_moments
from skylag.operators.sampling import is_held_out
from skylag.schema import CORE_FEATURES, LABEL
from skylag.sources.tables import read_table

CORE_COLUMNS = (*CORE_FEATURES, LABEL)


def read_flown_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights that were not cancelled."""
    return filter_flown(read_table(spark, data_dir, "flights"))


def read_complete_flights(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Read the flown flights with no nulls in the label or the given features."""
    return read_flown_flights(spark, data_dir).where(all_not_null(LABEL, *features))


def is_test_flight() -> Column:
    """Return the test set predicate. Holding out every fifth ``flight_id`` gives the same split on any cluster."""
    return is_held_out("flight_id")


def split_by_holdout(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    return flights.where(~is_test_flight()), flights.where(is_test_flight())


def compute_core_moments(flights: DataFrame) -> Moments:
    return compute_moments(flights, CORE_COLUMNS)


def fit_core_model(moments: Moments) -> LinearModel:
    """Fit a least-squares regression of the label on the four core features."""
    return fit_least_squares(moments, LABEL, CORE_FEATURES)
