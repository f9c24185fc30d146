"""Pack tokenised documents into fixed-capacity training sequences with little padding."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import map_batches, runs, rebatch_by_group
from skylag.llm.differencing import assign_windows_by_capacity
from skylag.llm.documents import text_or_empty
from skylag.llm.tokenizer import ID_BYTES, token_ids
from skylag.sources.scratch import checkpoint_to_scratch

_TAIL_GRAINS = 8
_SEQUENCE_BITS = 24
# Up to this many rows per id, hashing on the id distributes pieces without significant skew.
_MAX_ROWS_PER_ID = 64


class PieceStats(NamedTuple):
    """An upper bound on the piece count, and the maximum row count per ``doc_id`` (nulls count as one id)."""

    n_pieces: int
    n_namesakes: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Split documents with :func:`tokenise_into_pieces` and pack the pieces with :func:`pack_pieces`."""
    pieces = tokenise_into_pieces(docs, tokenizer_path, capacity, end_id)
    return pack_pieces(pieces, compute_piece_stats(docs, capacity), capacity)


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise documents into pieces with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``; ``ids`` stores them as little-endian
    32-bit integers. A document that fits in one sequence is not split. A longer one is split at every multiple
    of ``capacity``, and its tail is split again at the last multiple of an eighth of ``capacity``, which gives
    the packer small pieces to balance the large ones.

    Null or empty text encodes to just ``end_id``. Each row is treated as a separate document, even if its id
    is null or duplicated. Other columns are ignored, and empty input produces no pieces.
    """
    ids = F.concat(
        token_ids(docs.sparkSession, tokenizer_path),
        F.lit(end_id.to_bytes(ID_BYTES, "little")),
    )
    n_tokens = F.col("doc_tokens")
    encoded = docs.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", (F.length("ids") / ID_BYTES).cast("long")
    )
    tail_step = max(capacity // _TAIL_GRAINS, 1)
    tail_split = F.when(
        n_tokens > capacity, n_tokens - n_tokens % capacity % tail_step
    ).otherwise(n_tokens)
    boundaries = F.array_union(
        F.sequence(F.lit(0).cast("long"), n_tokens - 1, F.lit(capacity)),
        F.array(tail_split, n_tokens),
    )
    exploded = encoded.withColumn("cuts", boundaries).select(
        "*",
        F.posexplode_outer(F.slice("cuts", 2, F.size("cuts"))).alias("piece", "end"),
    )
    start = F.col("cuts")[F.col("piece")]
    length = F.col("end") - start
    piece_ids = F.col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return exploded.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        piece_ids.alias("ids"),
    )


def compute_piece_stats(docs: DataFrame, capacity: int = 1024) -> PieceStats:
    """Compute :class:`PieceStats` from byte lengths. No tokenising is needed, since a token is at least one byte."""
    n_pieces = F.sum(
        F.ceil((F.octet_length(text_or_empty()) + 1) / capacity) + 1
    ).alias("n_pieces")
    counts_per_id = docs.groupBy("doc_id").agg(n_pieces, F.count("*").alias("n_rows"))
    return PieceStats(
        *(
            value or 0
            for value in counts_per_id.agg(F.sum("n_pieces"), F.max("n_rows")).first()
        )
    )


def pack_pieces(
    pieces: DataFrame,
    stats: PieceStats,
    capacity: int = 1024,
    pieces_per_group: int = 4096,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and a ``length`` of at most ``capacity``.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, and each group is packed by multiway
    differencing, breaking ties by the pieces' column values. This avoids skew from a large source or a long
    document and makes the result independent of the input partitioning. The exception is when too many rows
    share an id: the pieces are then checkpointed and hashed by row position instead. Offsets are contiguous;
    sequence ids are not.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64("doc_id", "start", "length")
    if stats.n_namesakes > _MAX_ROWS_PER_ID:
        pieces = checkpoint_to_scratch(pieces)
        piece_hash = F.xxhash64(F.monotonically_increasing_id())
    group_id = F.pmod(
        piece_hash, F.lit(max(math.ceil(stats.n_pieces / pieces_per_group), 1))
    )
    keyed = pieces.select(
        group_id.alias("group"),
        F.col("length").cast("long"),
        F.struct("*").alias("piece"),
    )
    partitioned = keyed.repartition("group").sortWithinPartitions("group", "piece")
    schema = f"piece struct<{pieces.schema.toDDL().replace(' NOT NULL', '')}>, sequence_id bigint, offset bigint"
    return map_batches(partitioned, partial(_pack_groups, capacity), schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the concatenated ``ids`` and the source ``doc_ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _pack_groups(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "group"):
        for start, n_rows in zip(*runs(batch["group"].to_numpy())):
            group = batch.slice(start, n_rows)
            lengths = group["length"].to_numpy()
            window_ids = _assign_windows(lengths, capacity)
            order = np.argsort(window_ids, kind="stable")
            prefix_sums = np.cumsum(lengths[order]) - lengths[order]
            window_starts, piece_counts = runs(window_ids[order])
            offsets = np.empty_like(prefix_sums)
            offsets[order] = prefix_sums - prefix_sums[window_starts].repeat(
                piece_counts
            )
            sequence_ids = (group["group"][0].as_py() << _SEQUENCE_BITS) + window_ids
            yield pa.record_batch(
                {
                    "piece": group["piece"],
                    "sequence_id": sequence_ids,
                    "offset": offsets,
                }
            )


def _assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each full-capacity piece its own window and balance the rest across additional windows."""
    is_full = lengths == capacity
    window_ids = np.cumsum(is_full) - 1
    window_ids[~is_full] = is_full.sum() + assign_windows_by_capacity(
        lengths[~is_full], capacity
    )
    return window_ids
