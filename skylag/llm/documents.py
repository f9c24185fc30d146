"""Shared helpers for document tables with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure

# Space, tab, line feed, vertical tab, form feed and carriage return: the same separators as ``bytes.split``.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing nulls with an empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, for operators whose results reference rows by that key.

    Among rows that share a key, the one with the greatest ``content`` is kept. Only the keys are
    shuffled to detect duplicates, and only the duplicate rows are shuffled to resolve them.
    """
    valid_df = df.where(F.col(key).isNotNull())
    duplicate_keys = checkpoint_and_measure(
        valid_df.groupBy(key).count().where("count > 1").select(F.col(key).alias("key"))
    )
    if not duplicate_keys.n_rows:
        return valid_df
    nested_df = valid_df.select(
        F.col(key).alias("key"),
        F.col(content).alias("content"),
        F.struct("*").alias("row"),
    )
    sort_key = F.struct("content", F.to_json("row"))
    deduped_df = (
        lookup_join(nested_df, duplicate_keys, ["key"], "left_semi")
        .groupBy("key")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        lookup_join(nested_df, duplicate_keys, ["key"], "left_anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, preserving all columns."""
    nested_df = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(
        nested_df, rejected.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row.*")
