"""Helpers for reading stored tables and building small result DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skylag.schema import TABLE_SCHEMAS
from skylag.sources.filesystem import join_path, without_wildcards


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. Known tables use their predefined schema to avoid a schema inference job."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(without_wildcards(get_table_path(data_dir, name)))


def is_path(name_or_path: str) -> bool:
    """Return whether the string is a path. Catalog table names never contain a slash."""
    return "/" in name_or_path


def load_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Load a table from a Parquet path or from the session catalog."""
    if is_path(name_or_path):
        return spark.read.parquet(without_wildcards(name_or_path))
    return spark.read.table(name_or_path)


def union_sources(sources: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates and recording each row's source in ``source_col``."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()),
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows. Using Arrow avoids starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=schema.names), schema
    )
