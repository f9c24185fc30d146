"""Frequency-ordered index encoding for categorical columns.

Vocabularies are stored as DataFrames and applied with joins rather than held in memory,
because the cardinality of aircraft, unlike that of airports, grows with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.values import quoted
from skylag.operators.counting import value_counts, with_running_totals
from skylag.operators.joins import lookup_join
from skylag.operators.measured import Measured, checkpoint_and_measure_by_value
from skylag.sources.filesystem import without_wildcards

InvalidPolicy = Literal["skip", "keep", "null"]

_VOCABULARY_DDL = (
    "column_name string, category string, n_rows bigint, category_index bigint"
)


def index_name(column: str) -> str:
    return f"{column}_index"


@dataclass(frozen=True)
class Vocabulary:
    """Zero-based indices of each column's non-null values, by descending count with ties broken by code point."""

    parts: dict[str, Measured]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build the vocabulary, counting the values of all columns in a single pass."""
        if not columns:
            return cls({})
        string_df = df.select(*(F.col(column).cast("string") for column in columns))
        counts_df = (
            value_counts(string_df, columns)
            .withColumnRenamed("value", "category")
            .dropna(subset="category")
        )
        return cls(
            {
                column: _assign_category_indices(counts)
                for column, counts in checkpoint_and_measure_by_value(
                    counts_df, "column_name", columns
                ).items()
            }
        )

    def size(self, column: str) -> int:
        return self.parts[column].n_rows

    def to_table(self) -> DataFrame:
        """Return ``column_name``, ``category``, ``n_rows`` and ``category_index`` for every category."""
        return reduce(
            DataFrame.union, (column_vocab.rows for column_vocab in self.parts.values())
        )

    def encode(self, df: DataFrame, invalid: InvalidPolicy = "skip") -> DataFrame:
        """Add a ``<column>_index`` column for each column in the vocabulary.

        ``invalid`` controls how null or unseen values are handled: ``skip`` drops the row, ``keep``
        uses the vocabulary size as the index, and ``null`` leaves the index null.
        """
        if invalid not in ("skip", "keep", "null"):
            raise ValueError(f"Unknown policy for invalid categories: {invalid!r}")
        # Join small vocabularies first so that hot key detection for a large one runs before any shuffle.
        for column, column_vocab in sorted(
            self.parts.items(), key=lambda item: item[1].n_bytes
        ):
            index_col = index_name(column)
            lookup = column_vocab.select(
                "category AS _key", f"category_index AS {quoted(index_col)}"
            )
            keyed_df = df.withColumn("_key", F.col(column).cast("string"))
            how = "inner" if invalid == "skip" else "left"
            df = lookup_join(keyed_df, lookup, ["_key"], how).drop("_key")
            if invalid == "keep":
                df = df.withColumn(
                    index_col, F.coalesce(index_col, F.lit(column_vocab.n_rows))
                )
        return df

    def description(self) -> dict:
        """Return the metadata required by :meth:`load`: each column's vocabulary size in rows and bytes."""
        return {
            column: [column_vocab.n_rows, column_vocab.n_bytes]
            for column, column_vocab in self.parts.items()
        }

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet to a new directory."""
        if self.parts:
            self.to_table().hint("rebalance").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "Vocabulary":
        if not metadata:
            return cls({})
        vocab_df = spark.read.schema(_VOCABULARY_DDL).parquet(without_wildcards(path))
        return cls(
            {
                c: Measured(vocab_df.where(F.col("column_name") == c), *size)
                for c, size in metadata.items()
            }
        )


def _assign_category_indices(counts: Measured) -> Measured:
    ranked_df = with_running_totals(
        counts, ["column_name"], [F.desc("n_rows"), "category"], F.lit(1)
    )
    return replace(
        counts,
        rows=ranked_df.select(
            *counts.rows.columns, F.col("n_before").alias("category_index")
        ),
    )
