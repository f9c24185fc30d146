"""Key salting to mitigate data skew in joins and windows that cannot pre-aggregate."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag import settings
from skylag.sources.tables import create_small_df

SALT_COLUMN = "_slice"

# Any group outside the 10,000 largest holds less than 0.01% of the rows.
_MAX_HOT_GROUPS = 10_000
_SAMPLED_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class HotGroups:
    """Groups that are too large for a single task, with the number of salt buckets each needs.

    Groups are identified by key hash, so the list is small enough to broadcast regardless
    of key length, and rows with null keys are salted like any other group.
    """

    key_types: dict[str, str]
    slices: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotGroups":
        """Detect hot groups from a sample. Estimation error affects performance, not correctness."""
        rows_per_task = settings.get_rows_per_task(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_task)
        hot_groups_df = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("group"))
            .count()
            .where(F.col("count") > rows_per_task * fraction)
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_GROUPS)
        )
        salt_counts = [
            (key_hash, math.ceil(count / fraction / rows_per_task))
            for key_hash, count in hot_groups_df.collect()
        ]
        salt_counts_df = (
            create_small_df(
                df.sparkSession, salt_counts, "_group bigint, _n_slices int"
            )
            if salt_counts
            else None
        )
        return cls(
            {key: df.schema[key].dataType.simpleString() for key in keys},
            salt_counts_df,
        )

    def __bool__(self) -> bool:
        return self.slices is not None

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that spreads each hot group across its salt buckets.

        The salt is a hash of the row's values and its partition ID, which also spreads exact duplicates.
        Neither depends on row order, so a retried task assigns the same salts.
        """
        if not self:
            return df.withColumn(SALT_COLUMN, F.lit(0))
        salt = F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.col("_n_slices"))
        return (
            self._with_slice_count(df, "left")
            .withColumn(SALT_COLUMN, F.coalesce(salt, F.lit(0)))
            .drop("_n_slices")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per salt bucket of its group."""
        if not self:
            return df.withColumn(SALT_COLUMN, F.lit(0))
        all_salts = F.expr("explode(sequence(0, coalesce(_n_slices, 1) - 1))")
        return (
            self._with_slice_count(df, "left")
            .withColumn(SALT_COLUMN, all_salts)
            .drop("_n_slices")
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return (
            self._with_slice_count(df, "inner").drop("_n_slices")
            if self
            else df.limit(0)
        )

    def _with_slice_count(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(
            *(F.col(key).cast(dtype) for key, dtype in self.key_types.items())
        )
        return df.join(F.broadcast(self.slices), key_hash == F.col("_group"), how).drop(
            "_group"
        )
