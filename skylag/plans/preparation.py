"""Queries that transform raw flight records into model input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.flights.checks import unpivot_clocks
from skylag.flights.preparation import flight_date, prepare, select_takeoff_features
from skylag.flights.recipes import CLASSIC_RECIPE
from skylag.functions.clocks import (
    clock_hour,
    clock_minute,
    zero_pad_clock,
    to_wrapped_minutes,
)
from skylag.functions.dates import to_epoch_seconds
from skylag.operators.imputation import MeanImputer
from skylag.operators.sampling import random_split, split_name, stratified_sample
from skylag.operators.scaling import assemble_feature_array, standardize
from skylag.operators.vocabulary import index_name
from skylag.plans.inputs import read_flown_flights, is_test_flight
from skylag.schema import (
    CATEGORICAL_FEATURES,
    CORE_FEATURES,
    LABEL,
    LATE_THRESHOLD_MINUTES,
    NUMERIC_FEATURES,
    WEATHER_COLUMNS,
)
from skylag.sources.tables import read_table, create_small_df


def drop_leakage_and_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out cancelled flights and drop the leakage columns, which are unknown at takeoff."""
    return select_takeoff_features(read_table(spark, data_dir, "flights"))


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the takeoff features and convert dates and HHMM times to epoch seconds."""
    return prepare(read_table(spark, data_dir, "flights"))


def parse_clock_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each flight's three HHMM times into a zero-padded string, an hour and a minute."""
    raw_clock = F.col("raw_clock")
    return unpivot_clocks(read_table(spark, data_dir, "flights"), "flight_id").select(
        "flight_id",
        "clock_name",
        zero_pad_clock(raw_clock).alias("padded"),
        clock_hour(raw_clock).alias("clock_hour"),
        clock_minute(raw_clock).alias("clock_minute"),
    )


def clock_to_epoch(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Convert each flight's HHMM times to exact epoch seconds, interpreting them as local time in ``zone``."""
    date = flight_date()
    epoch_columns = (
        to_epoch_seconds(date, to_wrapped_minutes(F.col(f"{event}_time")), zone).alias(
            f"{event}_epoch"
        )
        for event in ("dep", "crs_dep", "crs_arr")
    )
    epochs_df = read_table(spark, data_dir, "flights").select(
        "flight_id", *epoch_columns
    )
    return epochs_df.withColumn("dep_epoch_float", F.col("dep_epoch").cast("float"))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and fill value of each of the nine columns imputed before training."""
    imputer = MeanImputer.fit(
        prepare_flights(spark, data_dir), CLASSIC_RECIPE.filled, keep_types=True
    )
    rows = [
        (column, stats.n_values, stats.n_missing, stats.mean, stats.fill)
        for column, stats in imputer.means.items()
    ]
    return create_small_df(
        spark,
        rows,
        "column_name string, n_values bigint, n_missing bigint, mean_value double, fill_value double",
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in the integer columns of flown flights with the truncated column mean."""
    columns = (
        "flight_num",
        "crs_elapsed_time",
        "dep_delay",
        "distance",
        LABEL,
        "taxi_out",
    )
    flights = read_flown_flights(spark, data_dir).select("flight_id", *columns)
    return MeanImputer.fit(flights, columns, keep_types=True).transform(
        flights, count_as="n_filled"
    )


def impute_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate weather reports and impute null, NaN and infinite readings with the column mean."""
    reports = read_table(spark, data_dir, "weather_reports").select(
        "report_id", *WEATHER_COLUMNS
    )
    reports = reports.dropDuplicates(["report_id"])
    return MeanImputer.fit(reports, WEATHER_COLUMNS).transform(
        reports, count_as="n_filled"
    )


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the imputed label and the 13 numeric candidate features."""
    flights = prepare_flights(spark, data_dir)
    encoded_df = (
        CLASSIC_RECIPE.fit_encoder(flights)
        .transform(flights)
        .select("flight_id", LABEL, *CLASSIC_RECIPE.slots)
    )
    return encoded_df.withColumns(
        {
            column: F.col(column).cast("int")
            for column in map(index_name, CATEGORICAL_FEATURES)
        }
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric feature array and label of each flight with no missing features."""
    return assemble_feature_array(
        read_flown_flights(spark, data_dir), NUMERIC_FEATURES
    ).select("flight_id", "features", LABEL)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the core features of both splits using the training mean and standard deviation."""
    flights = read_flown_flights(spark, data_dir).withColumn(
        "side", split_name(is_test_flight())
    )
    scaled_df = standardize(flights, flights.where(~is_test_flight()), CORE_FEATURES)
    return scaled_df.select(
        "flight_id", "side", *(f"{feature}_z" for feature in CORE_FEATURES)
    )


def split_train_test(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Randomly assign each flown flight to the train or test split, independently of partitioning."""
    split_df = random_split(
        read_flown_flights(spark, data_dir), test_share, seed, keys=["flight_id"]
    )
    return split_df.select("flight_id", split_name(F.col("is_test")).alias("side"))


def stratified_flight_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Sample one in ``one_in`` flights for development, stratified by carrier and arrival outcome."""
    delay = F.col(LABEL)
    outcome = (
        F.when(delay.isNull(), "unlabelled")
        .when(delay >= LATE_THRESHOLD_MINUTES, "late")
        .otherwise("punctual")
    )
    flights = read_flown_flights(spark, data_dir).select(
        "flight_id", "unique_carrier", outcome.alias("outcome")
    )
    return stratified_sample(
        flights, ["unique_carrier", "outcome"], "flight_id", one_in, seed
    )
