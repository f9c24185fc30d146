"""Reading the flight history from any supported storage location."""

from pyspark.sql import DataFrame, SparkSession

from skylag.jobs import ingest, revisions
from skylag.sources.filesystem import FileSystem
from skylag.sources.tables import is_path, load_table
from skylag.streaming import file_ingest
from skylag.streaming.runner import get_output_table_path


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read flights from a catalog table, a Parquet path, or the output folder of a job that writes flights."""
    if is_path(location):
        if ingest.is_ingested(spark, location):
            return ingest.read_loaded_flights(spark, location)
        if revisions.get_flight_table(spark, location).exists():
            return revisions.current_flights(spark, location)
        if FileSystem(spark, location).exists(get_output_table_path(location)):
            return file_ingest.read_ingested_flights(spark, location)
    return load_table(spark, location)
