"""Checkpointed DataFrames with row counts and size statistics.

Spark's size estimates for aggregates are unreliable. These helpers compute a DataFrame once,
checkpointing and measuring it in the same job, so that downstream steps can choose an
execution strategy from observed sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from skylag import settings
from skylag.functions.values import quoted
from skylag.sources.scratch import checkpoint_to_scratch

_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count and approximate in-memory size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def where(self, condition: Column) -> "Measured":
        """Filter the rows, keeping the existing size statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def select(self, *expressions: str) -> "Measured":
        """Select SQL expressions. Size statistics are not updated, so the rows must not get much larger."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= settings.broadcast_bytes(self.rows.sparkSession)

    @property
    def fits_one_task(self) -> bool:
        return self.n_rows <= settings.get_rows_per_task(self.rows.sparkSession)


def checkpoint_and_measure(table: DataFrame | Measured) -> Measured:
    """Checkpoint and measure a DataFrame. An already measured table is returned unchanged."""
    if isinstance(table, Measured):
        return table
    checkpointed, (size,) = _checkpoint_with_sizes(table, [F.lit(True)])
    return Measured(checkpointed, *size)


def checkpoint_and_measure_by_value(
    df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, Measured]:
    """Checkpoint a DataFrame and, in the same job, measure the subset for each given value of ``column``."""
    conditions = [F.col(column) == value for value in values]
    checkpointed, sizes = _checkpoint_with_sizes(df, conditions)
    return {
        value: Measured(checkpointed.where(condition), *size)
        for value, condition, size in zip(values, conditions, sizes)
    }


def _checkpoint_with_sizes(
    df: DataFrame, conditions: Sequence[Column]
) -> tuple[DataFrame, list[tuple[int, int]]]:
    field_bytes = (
        _estimate_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    row_bytes = F.expr(" + ".join([f"{_BYTES_PER_ROW}L", *field_bytes]))
    metrics = []
    for i, condition in enumerate(conditions):
        metrics += [
            F.count_if(condition).alias(f"rows_{i}"),
            F.sum(F.when(condition, row_bytes)).alias(f"bytes_{i}"),
        ]
    observation = Observation()
    checkpointed = checkpoint_to_scratch(df.observe(observation, *metrics))
    observed = observation.get
    return checkpointed, [
        (observed[f"rows_{i}"], observed[f"bytes_{i}"] or 0)
        for i in range(len(conditions))
    ]


def _estimate_bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_bytes = (
            _estimate_bytes_sql(f"{value_sql}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join([str(_BYTES_PER_FIELD), *field_bytes])
    if isinstance(data_type, StringType):
        return f"{_BYTES_PER_FIELD} + coalesce(octet_length({value_sql}), 0)"
    if data_type.typeName() in ("array", "map", "binary"):
        return f"{_BYTES_PER_FIELD} + octet_length(to_json(struct({value_sql})))"
    return str(_BYTES_PER_FIELD)
