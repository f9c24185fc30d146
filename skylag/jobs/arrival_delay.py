"""Arrival-delay job: select features from raw flights, fit a linear model and evaluate it on a test set."""

from pyspark.sql import Column, DataFrame, SparkSession

from skylag.flights.pipeline import build_delay_pipeline
from skylag.flights.preparation import prepare
from skylag.flights.recipes import CLASSIC_RECIPE, TIMESTAMP_COLUMNS
from skylag.jobs.history import read_history
from skylag.models.export import as_pipeline_model
from skylag.models.recipe import Training, TrainingDataError
from skylag.operators.sampling import is_held_out, random_split
from skylag.sources.csv_folder import read_flights
from skylag.sources.filesystem import join_path
from skylag.sources.location import build_folder_uri
from skylag.sources.partitions import UnpartitionedTable
from skylag.sources.versions import VersionedFolder

TEST_FRACTION = 0.2
SEED = 42


def train_from_folder(
    spark: SparkSession,
    kind: str,
    folder: str,
    server: str | None = None,
    leak_free: bool = False,
    seed: int = SEED,
) -> Training:
    """Train on a local or HDFS folder of CSV files, holding out a random 20% of the rows.

    The files are parsed once: the narrow prepared DataFrame is cached while the recipe reads it,
    and any lost partition is recomputed from the source files with the same train/test split.
    """
    flights = random_split(
        read_flights(spark, build_folder_uri(kind, folder, server)), TEST_FRACTION, seed
    )
    pipeline_model = build_delay_pipeline(
        leak_free, testCol="is_test", cacheRows=True
    ).fit(flights)
    return pipeline_model.stages[-1].summary.checked(needs_test_rows=leak_free)


def train_from_table(
    spark: SparkSession,
    table: str,
    leak_free: bool = False,
    split_key: str = "flight_id",
) -> Training:
    """Train on a stored flight table, holding out the rows whose ``split_key`` is divisible by five.

    Falls back to a random split if the table lacks that column, as tables loaded from files do.
    """
    flights = read_history(spark, table)
    if split_key in flights.columns:
        flights = flights.withColumn("is_test", is_held_out(split_key))
    else:
        flights = random_split(flights, TEST_FRACTION, SEED)
    return (
        build_delay_pipeline(leak_free, testCol="is_test")
        .fit(flights)
        .stages[-1]
        .summary.checked()
    )


def export_model(flights: DataFrame, is_test: Column, output: str) -> str:
    """Fit the classic recipe, publish it as an MLlib model that scores prepared flights, and return its path."""
    prepared = prepare(flights)
    versions = VersionedFolder(flights.sparkSession, output)
    model = CLASSIC_RECIPE.fit(prepared, is_test).checked(needs_test_rows=False).model
    versions.publish({}, as_pipeline_model(model, prepared.schema).save)
    return versions.current().path


def require_valid_clocks(training: Training) -> Training:
    """Raise if any timestamps were imputed. Uses the imputer's statistics to avoid another pass over the data."""
    means = training.model.encoder.imputer.means
    missing_counts = {
        column: means[column].n_missing
        for column in TIMESTAMP_COLUMNS
        if means[column].n_missing
    }
    if missing_counts:
        raise TrainingDataError(
            f"Flown flights have unreadable dates or clocks: {missing_counts}"
        )
    return training


def write_report(spark: SparkSession, training: Training, output: str) -> DataFrame:
    """Write the single-row report to the ``report`` table under ``output`` and return the stored table."""
    report_table = UnpartitionedTable(spark, join_path(output, "report"))
    report_table.replace(training.report(spark))
    return report_table.read()
