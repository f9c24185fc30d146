"""Exact deduplication by deterministic block encoding, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique integer id
(the ``name`` column). Adjacent ids are then paired and encoded in the same way until each document is
reduced to a single id. Equality is always decided by comparing values, so hash collisions cannot merge
different texts, and a task never compares more than one block of text at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.documents import (
    WHITESPACE_PATTERN,
    deduplicate_by_key,
    text_or_empty,
    exclude_documents,
)
from skylag.operators.joins import lookup_join
from skylag.operators.measured import checkpoint_and_measure
from skylag.sources.scratch import checkpoint_to_scratch

# Bit layout of a value id, from high to low: level, sort bucket, rank within the bucket.
_RANK_BITS = 32
_BUCKET_BITS = 25
_N_BUCKETS = 1 << (_BUCKET_BITS - 1)

# Hot values (those repeated in a sample of the documents) are assigned ids up front, in a reserved bucket.
_SAMPLE_INTERVAL = 64
_MAX_HOT_VALUES = 4096


def normalised_text() -> Column:
    """Return the text used for comparison, with whitespace removed and null treated as empty."""
    return F.regexp_replace(text_or_empty(), WHITESPACE_PATTERN, "")


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 1024, with_digest: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``identity`` for every document.

    Texts are duplicates if they are identical after removing whitespace; a null text equals an empty one.
    In each duplicate group the text with the most characters is kept, with ties broken by smallest ``doc_id``.
    Rows with a null id are ignored, rows are deduplicated by id (see :func:`deduplicate_by_key`), other
    columns are not read, and empty input gives an empty result. Texts may be of any length.

    ``with_digest`` adds ``text_sha256``, the hex digest of the text with whitespace removed. It is computed
    while the text is split into blocks and is not used to detect duplicates.
    """
    content_ids = assign_content_ids(
        deduplicate_by_key(docs.select("doc_id", "text")), block_bytes, with_digest
    )
    digest_cols = [F.lower(F.hex("digest")).alias("text_sha256")] if with_digest else []
    canonical_id = F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"]
    groups = content_ids.groupBy("identity").agg(
        canonical_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return lookup_join(
        content_ids, groups.where("group_size > 1"), ["identity"]
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "identity",
        *digest_cols,
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Return one row, with all columns, for each document kept by :func:`find_exact_duplicates`."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, find_exact_duplicates(docs, block_bytes).where("NOT kept")
    )


def assign_content_ids(
    docs: DataFrame, block_bytes: int = 1024, with_digest: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_chars`` and an integer ``identity`` that is unique to each distinct normalised text.

    Document ids must be unique. ``with_digest`` adds the SHA-256 of the normalised text as the binary ``digest``.
    """
    levels = [_assign_value_ids(_split_into_blocks(docs, block_bytes, with_digest), 0)]
    max_blocks = levels[0].agg(F.max("n_parts")).first()[0] or 1
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        levels.append(
            _assign_value_ids(
                _pair_adjacent_blocks(levels[-1].where("n_parts > 1")), level
            )
        )
    all_levels = levels[0]
    for level_df in levels[1:]:
        all_levels = all_levels.union(level_df)
    return (
        all_levels.where("n_parts = 1")
        .drop("n_parts", "position")
        .withColumnRenamed("name", "identity")
    )


def _split_into_blocks(
    docs: DataFrame, block_bytes: int, with_digest: bool
) -> DataFrame:
    """Return one row per block, with its document's metadata. An empty text produces one empty block."""
    content = F.col("content")
    n_parts = F.greatest(F.ceil(F.length(content) / block_bytes), F.lit(1)).cast("int")
    texts = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("n_chars"),
        normalised_text().cast("binary").alias("content"),
    )
    if with_digest:
        texts = texts.withColumn("digest", F.unhex(F.sha2(content, 256)))
    return texts.select(
        "*", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("position")
    ).select(
        *texts.drop("content").columns,
        n_parts.alias("n_parts"),
        "position",
        content.substr(F.col("position") * block_bytes + 1, F.lit(block_bytes)).alias(
            "value"
        ),
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Return one row per pair of adjacent blocks. An unpaired last block is padded with -1, which is never an id."""
    sides = [
        F.max(F.when(F.col("position") % 2 == side, F.col("name")).otherwise(-1))
        for side in (0, 1)
    ]
    return block_ids.groupBy(
        *block_ids.drop("n_parts", "position", "name").columns,
        F.shiftright(F.col("n_parts") + 1, 1).alias("n_parts"),
        F.shiftright("position", 1).alias("position"),
    ).agg(F.struct(sides[0].alias("left"), sides[1].alias("right")).alias("value"))


def _assign_value_ids(blocks: DataFrame, level: int) -> DataFrame:
    """Replace ``value`` with its integer id (``name``) in a single shuffle, salting hot values to avoid skew."""
    is_hot = F.col("common_rank").isNotNull()
    bucketed = blocks.join(
        F.broadcast(_find_hot_values(blocks)), "value", "left"
    ).withColumns(
        {
            "bucket": F.pmod(
                F.when(is_hot, F.xxhash64("doc_id", "position")).otherwise(
                    F.xxhash64("value")
                ),
                F.lit(_N_BUCKETS),
            ),
            "value": F.when(~is_hot, F.col("value")),
        }
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    id_within_level = F.coalesce(
        F.col("common_rank") + (_N_BUCKETS << _RANK_BITS),
        F.shiftleft("bucket", _RANK_BITS) + rank,
    )
    value_id = id_within_level + (level << (_BUCKET_BITS + _RANK_BITS))
    return checkpoint_to_scratch(
        bucketed.select(*blocks.drop("value").columns, value_id.alias("name"))
    )


def _find_hot_values(blocks: DataFrame) -> DataFrame:
    """Return the most frequent values in a sample, up to a limit. Missing one can cause skew, but not wrong results."""
    sampled = blocks.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_INTERVAL)) == 0)
    repeated = sampled.groupBy("value").count().where("count > 1")
    hot_values = repeated.orderBy(F.desc("count"), "value").limit(_MAX_HOT_VALUES)
    return checkpoint_and_measure(
        hot_values.select("value", F.monotonically_increasing_id().alias("common_rank"))
    ).rows
