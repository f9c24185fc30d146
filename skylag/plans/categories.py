"""Queries that encode the categorical features: carrier, aircraft, origin and destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.operators.encoding import one_hot_encode_columns, target_encode
from skylag.operators.sampling import assign_fold
from skylag.operators.vocabulary import Vocabulary, index_name
from skylag.plans.inputs import read_flown_flights, is_test_flight
from skylag.schema import CATEGORICAL_FEATURES, LABEL
from skylag.sources.tables import read_table


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and index of every value of each categorical feature."""
    vocabulary = Vocabulary.fit(
        read_flown_flights(spark, data_dir), CATEGORICAL_FEATURES
    )
    return vocabulary.to_table().withColumn(
        "category_index", F.col("category_index").cast("int")
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency-ordered category indices for flown flights with no null categorical features."""
    flights = read_flown_flights(spark, data_dir).select(
        "flight_id", *CATEGORICAL_FEATURES
    )
    return _select_category_indices(
        Vocabulary.fit(flights, CATEGORICAL_FEATURES).encode(flights), "flight_id"
    )


def skip_invalid_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode live take-offs with the historical vocabulary, dropping rows with null or unseen categories."""
    takeoffs = (
        read_table(spark, data_dir, "takeoffs")
        .select("takeoff_id", *CATEGORICAL_FEATURES)
        .distinct()
    )
    return _select_category_indices(
        Vocabulary.fit(
            read_flown_flights(spark, data_dir), CATEGORICAL_FEATURES
        ).encode(takeoffs),
        "takeoff_id",
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flown flight's categories as a sparse vector, using the training set's vocabulary."""
    flights = read_flown_flights(spark, data_dir).select(
        "flight_id", *CATEGORICAL_FEATURES
    )
    encoded_df = one_hot_encode_columns(
        flights, Vocabulary.fit(flights.where(~is_test_flight()), CATEGORICAL_FEATURES)
    )
    return encoded_df.select(
        "flight_id",
        F.col("vector_size").cast("int"),
        F.col("active_positions").cast("array<int>"),
    )


def target_encode_out_of_fold(
    spark: SparkSession, data_dir: str, smoothing: float = 20
) -> DataFrame:
    """Target-encode each labelled flight's categories as smoothed out-of-fold mean delays."""
    flights = read_flown_flights(spark, data_dir).dropna(subset=LABEL)
    flights_with_fold = flights.select(
        "flight_id",
        assign_fold("flight_id").alias("fold"),
        LABEL,
        *CATEGORICAL_FEATURES
    )
    return target_encode(
        flights_with_fold, LABEL, CATEGORICAL_FEATURES, "fold", smoothing
    ).drop(LABEL, *CATEGORICAL_FEATURES)


def _select_category_indices(encoded_df: DataFrame, key: str) -> DataFrame:
    return encoded_df.select(
        key, *(F.col(index_name(column)).cast("int") for column in CATEGORICAL_FEATURES)
    )
