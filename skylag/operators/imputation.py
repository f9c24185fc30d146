"""Mean imputation for numeric columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructType

from skylag.functions.values import quoted


@dataclass(frozen=True)
class ColumnMean:
    n_values: int
    n_missing: int
    mean: float | None
    fill: float | None


@dataclass(frozen=True)
class MeanImputer:
    """Replaces null, NaN and infinite values with the column mean, or null if there were no valid values to fit on.

    With ``keep_types`` each column keeps its type, so the fill value is the mean truncated toward
    zero for integers and the nearest 32-bit float for floats. Otherwise columns are cast to double.
    """

    means: dict[str, ColumnMean]
    keep_types: bool

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], keep_types: bool = False
    ) -> "MeanImputer":
        """Compute all column means in a single pass."""
        if not columns:
            return cls({}, keep_types)
        data_types = {column: df.schema[column].dataType for column in columns}
        valid_values = df.selectExpr(
            *(f"{_valid_value_sql(c, data_types[c])} AS {quoted(c)}" for c in columns)
        )
        aggregates = (
            f"struct(count({quoted(c)}), avg(double({quoted(c)})))" for c in columns
        )
        n_rows, *column_stats = valid_values.selectExpr("count(*)", *aggregates).first()
        means = {
            column: ColumnMean(
                n,
                n_rows - n,
                mean,
                _cast_mean(mean, data_types[column]) if keep_types else mean,
            )
            for column, (n, mean) in zip(columns, column_stats)
        }
        return cls(means, keep_types)

    @property
    def n_rows(self) -> int:
        """The number of rows the imputer was fitted on."""
        return max(
            (stats.n_values + stats.n_missing for stats in self.means.values()),
            default=0,
        )

    def transform(self, df: DataFrame, count_as: str | None = None) -> DataFrame:
        """Impute the fitted columns. ``count_as`` names an optional new column counting the imputed values per row."""
        if count_as:
            imputable_columns = (
                column for column, stats in self.means.items() if stats.fill is not None
            )
            missing_flags = (
                f"int({_valid_value_sql(column, df.schema[column].dataType)} IS NULL)"
                for column in imputable_columns
            )
            df = df.withColumn(count_as, F.expr(" + ".join(["0", *missing_flags])))
        imputed_columns = {
            column: F.expr(sql) for column, sql in self.fills_sql(df.schema).items()
        }
        return df.withColumns(imputed_columns) if imputed_columns else df

    def fills_sql(self, schema: StructType) -> dict[str, str]:
        """Return the SQL expression that imputes each fitted column, given the input schema."""
        expressions = {}
        for column, stats in self.means.items():
            data_type = schema[column].dataType
            target_type = data_type.simpleString() if self.keep_types else "double"
            fill_sql = "null" if stats.fill is None else f"{stats.fill!r}D"
            expressions[column] = (
                f"coalesce(cast({_valid_value_sql(column, data_type)} AS {target_type}), cast({fill_sql} AS {target_type}))"
            )
        return expressions

    def to_json(self) -> dict:
        return asdict(self)

    @classmethod
    def from_json(cls, data: dict) -> "MeanImputer":
        return cls(
            {column: ColumnMean(**stats) for column, stats in data["means"].items()},
            data["keep_types"],
        )


def _valid_value_sql(column: str, data_type: DataType) -> str:
    name = quoted(column)
    if isinstance(data_type, FloatType | DoubleType):
        return f"CASE WHEN abs({name}) < double('inf') THEN {name} END"
    return name


def _cast_mean(mean: float | None, data_type: DataType) -> float | None:
    if mean is None:
        return None
    if isinstance(data_type, IntegralType):
        return float(int(mean))
    return float(np.float32(mean)) if isinstance(data_type, FloatType) else mean
