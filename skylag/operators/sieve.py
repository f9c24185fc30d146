"""Bloom filter for pre-filtering a large table, so that only candidate rows are shuffled."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import settings
from skylag.sources.scratch import checkpoint_to_scratch

_WORD_BITS = 64
_BYTES_PER_WORD = 64


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns for use with a :class:`Sieve`. Keys must have the same data types to hash equally."""
    return F.xxhash64(*keys)


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter of hashed keys, stored as a table of 64-bit words that is always small enough to broadcast.

    It has no false negatives, and its false positive rate grows with the number of keys. Use it only to
    select candidates for an exact step, so that a saturated filter affects performance but never correctness.
    """

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, table: DataFrame, hashed_key: Column) -> "Sieve":
        n_words = max(
            1, settings.broadcast_bytes(table.sparkSession) // _BYTES_PER_WORD
        )
        words = table.groupBy(F.pmod(hashed_key, F.lit(n_words)).alias("_word")).agg(
            F.bit_or(_bloom_bit_mask(hashed_key)).alias("_set")
        )
        return cls(checkpoint_to_scratch(words), n_words)

    def mark(self, df: DataFrame, hashed_key: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is true if the filter might contain the row's key, without a shuffle."""
        joined = df.join(
            F.broadcast(self.words),
            F.pmod(hashed_key, F.lit(self.n_words)) == F.col("_word"),
            "left",
        )
        might_contain = (
            F.col("_set")
            .bitwiseAND(_bloom_bit_mask(hashed_key))
            .eqNullSafe(_bloom_bit_mask(hashed_key))
        )
        return joined.withColumn(output_col, might_contain).drop("_word", "_set")


def _bloom_bit_mask(hashed_key: Column) -> Column:
    """Return a 64-bit mask that sets two bit positions taken from the high bits of the hash."""
    positions = (
        F.shiftrightunsigned(hashed_key, shift).cast("long") % _WORD_BITS
        for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return first_bit.bitwiseOR(second_bit)
