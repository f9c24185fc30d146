"""Mine hard negatives for contrastive training using exact search over integer-quantised vectors.

A hard negative has a different label from its anchor and scores nearly as high as one of the anchor's positives,
but not so high that it is likely to be a mislabelled positive.

Anchors and candidates are partitioned into blocks. Each pair of blocks forms a cell, which one task multiplies tile by
tile using Strassen's algorithm. Tasks emit only the scores retained in their top-k heaps, which are then merged into
a global top-k. The first pass finds the top positives for each anchor; the second finds the top negatives within
each positive's score window.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.batches import map_batches, ranges, slice_by_weight
from skylag.llm.documents import deduplicate_by_key
from skylag.llm.strassen import strassen_matmul
from skylag.sources.scratch import checkpoint_to_scratch

# By Cauchy-Schwarz, vectors with a squared norm below this limit also have inner products below it.
_SCORE_LIMIT = 1 << 62
_NO_SCORE = np.iinfo(np.int64).min
_MAX_TASKS = 100_000
_TILE_ROWS = 256
_TILE_VALUES = 1 << 21
# Fixed per-row overhead, measured in vector components.
_ROW_OVERHEAD_VALUES = 8


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: float = 256.0,
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with their ``rank`` and both scores.

    ``vectors`` must have ``vec_id``, ``embedding`` and an integer ``label``. Each component x is quantised to
    floor(scale * x). Rows are ranked by descending inner product with the anchor, with ties broken by smaller id.
    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive is paired with
    the top ``n_negatives`` rows that have a different label and a score within ``window_percent`` (inclusive) of
    the positive's score, ranked from 1. ``block_values`` is the approximate number of components per block and
    does not affect the result.

    A row is excluded if its id, label or vector is null, if any component is null or non-finite, or if the vector
    is so large that a score could overflow 64 bits. Shorter vectors, including empty ones, are zero-padded. Identical
    vectors remain separate rows, but rows are deduplicated by id (see :func:`deduplicate_by_key`). Other
    columns are read only by ``is_anchor``, and empty input gives an empty result.
    """
    rows = checkpoint_to_scratch(_quantise_vectors(vectors, is_anchor, scale))
    row_size = F.size("vector") + _ROW_OVERHEAD_VALUES
    total_size, anchor_size = rows.agg(
        F.sum(row_size), F.sum(F.when(F.col("is_anchor"), row_size))
    ).first()
    n_anchor_blocks = max(math.ceil((anchor_size or 0) / block_values), 1)
    min_blocks = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / n_anchor_blocks
    )
    n_blocks = max(math.ceil((total_size or 0) / block_values), min_blocks)
    search = partial(
        _find_top_k,
        _partition_into_blocks(rows.drop("is_anchor"), n_blocks),
        n_blocks,
        n_anchor_blocks,
    )

    anchors = rows.where("is_anchor").drop("is_anchor")
    unbounded_window = _make_score_window(
        F.col("id"), F.lit(_NO_SCORE + 1), F.lit(-_NO_SCORE - 1)
    )
    positives = checkpoint_to_scratch(
        search(
            anchors.withColumn("windows", F.array(unbounded_window)), True, n_positives
        )
    )

    low, high = (
        F.col("score").cast("decimal(20, 0)") * percent / 100
        for percent in window_percent
    )
    windows = F.collect_list(
        _make_score_window(F.col("found_id"), F.ceil(low), F.floor(high))
    ).alias("windows")
    with_windows = anchors.join(
        positives.groupBy(F.col("anchor_id").alias("id")).agg(windows), "id"
    )
    negatives = search(with_windows, False, n_negatives).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "found_id AS negative_id",
        "score AS negative_score",
    )
    positive_scores = positives.selectExpr(
        "anchor_id", "found_id AS positive_id", "score AS positive_score"
    )
    return negatives.join(positive_scores, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


class TopKHeaps:
    """Bounded heaps that each retain their top scores regardless of insertion order, breaking ties by smaller id."""

    def __init__(self, n_heaps: int, size: int):
        self._size = size
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_heaps)]
        self._lowest = np.full(n_heaps, _NO_SCORE + 1)

    def offer(
        self, scores: np.ndarray, is_allowed: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update each heap from its row of scores, skipping those below a full heap's minimum. ``ids`` must ascend."""
        scores, heap_indices = np.where(is_allowed, scores, _NO_SCORE), np.arange(
            len(scores)
        )
        for _ in range(self._size):
            has_candidate = scores.max(axis=1) >= self._lowest[heap_indices]
            scores = scores[has_candidate]
            heap_indices = heap_indices[has_candidate]
            best = (np.arange(len(heap_indices)), scores.argmax(axis=1))
            for heap_idx, score, candidate_id in zip(
                heap_indices.tolist(), scores[best].tolist(), ids[best[1]].tolist()
            ):
                self._push(heap_idx, (score, -candidate_id))
            scores[best] = _NO_SCORE

    def entries(self) -> np.ndarray:
        """Return all retained entries as a 3 x n array of heap indices, ids and scores."""
        entries = [
            (heap_idx, -negated_id, score)
            for heap_idx, heap in enumerate(self._heaps)
            for score, negated_id in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T

    def _push(self, heap_idx: int, entry: tuple[int, int]) -> None:
        heap = self._heaps[heap_idx]
        (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(heap, entry)
        if len(heap) == self._size:
            self._lowest[heap_idx] = heap[0][0]


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    rows = vectors.select(
        "vec_id", "embedding", "label", is_anchor.eqNullSafe(True).alias("is_anchor")
    )
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    # This comparison also rejects vectors with a null, NaN or infinite component.
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < _SCORE_LIMIT
    )
    return (
        deduplicate_by_key(rows, "vec_id", "embedding")
        .where(F.col("label").isNotNull() & is_valid)
        .select(
            F.col("vec_id").cast("long").alias("id"),
            F.col("label").cast("long"),
            F.transform(scaled, lambda value: F.floor(value)).alias("vector"),
            "is_anchor",
        )
    )


def _make_score_window(window_id: Column, low: Column, high: Column) -> Column:
    low, high = (
        F.least(F.greatest(bound, F.lit(_NO_SCORE + 1)), F.lit(-_NO_SCORE - 1))
        for bound in (low, high)
    )
    return F.struct(
        window_id.alias("name"),
        low.cast("long").alias("low"),
        high.cast("long").alias("high"),
    )


def _partition_into_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition rows into blocks by id. Ids are unique, so skewed labels or vectors do not skew the blocks."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    return rows.groupBy(block).agg(
        F.collect_list(F.struct(*rows.columns)).alias("rows")
    )


def _find_top_k(
    candidates: DataFrame,
    n_blocks: int,
    n_anchor_blocks: int,
    anchors: DataFrame,
    same_label: bool,
    size: int,
) -> DataFrame:
    """Return ``found_id``, ``score`` and ``rank`` for the top ``size`` rows in each score window of each anchor."""
    first_cell = F.col("block") * n_blocks
    left = _partition_into_blocks(anchors, n_anchor_blocks).select(
        F.explode(F.sequence(first_cell, first_cell + n_blocks - 1)).alias("cell"),
        F.col("rows").alias("anchors"),
    )
    n_cells = n_blocks * n_anchor_blocks
    right = candidates.select(
        F.explode(F.sequence("block", F.lit(n_cells - 1), F.lit(n_blocks))).alias(
            "cell"
        ),
        F.col("rows").alias("candidates"),
    )
    # Cells are small but compute-heavy, so distribute them round-robin instead of coalescing by size.
    n_tasks = min(n_cells, _MAX_TASKS)
    partitioned = left.unionByName(right, True).repartitionById(
        n_tasks, (F.col("cell") % n_tasks).cast("int")
    )
    cells = partitioned.sortWithinPartitions("cell", F.col("anchors").isNull())
    schema = "anchor_id bigint, window_id bigint, found_id bigint, score bigint"
    local_top_k = map_batches(cells, partial(_search_cells, same_label, size), schema)
    rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
        F.desc("score"), "found_id"
    )
    return local_top_k.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= size
    )


def _search_cells(
    same_label: bool, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each cell, given as an anchors row followed by a candidates row. Empty blocks have no row."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["cell"], batch["anchors"], batch["candidates"])
    )
    for (cell, anchors, _), (next_cell, _, candidates) in pairwise(rows):
        if cell == next_cell:
            tiles = list(_tiles(candidates.values))
            yield from (
                _search_tiles(anchor_tile, tiles, same_label, size)
                for anchor_tile in _tiles(anchors.values)
            )


class _Tile:
    """A group of rows sorted by id, with their vectors stored as a zero-padded matrix."""

    def __init__(self, rows: pa.StructArray):
        self.rows = rows.take(pc.sort_indices(rows.field("id")))
        self.ids, self.labels = (
            self.rows.field("id").to_numpy(),
            self.rows.field("label").to_numpy(),
        )
        lengths = pc.list_value_length(self.rows.field("vector")).to_numpy()
        self.matrix = np.zeros((len(rows), lengths.max()), np.int64)
        self.matrix[ranges(np.zeros_like(lengths), lengths)] = (
            self.rows.field("vector").flatten().to_numpy()
        )


def _tiles(rows: pa.StructArray) -> Iterator[_Tile]:
    """Split rows into tiles of similar vector length, so that one long vector does not inflate the others' padding."""
    widths = 2 ** np.ceil(
        np.log2(np.maximum(pc.list_value_length(rows.field("vector")).to_numpy(), 1))
    )
    for width in np.unique(widths):
        same_width = rows.filter(widths == width)
        weight = max(int(width), _TILE_VALUES // _TILE_ROWS)
        yield from (
            _Tile(same_width[chunk])
            for chunk in slice_by_weight(np.full(len(same_width), weight), _TILE_VALUES)
        )


def _search_tiles(
    anchors: _Tile, tiles: list[_Tile], same_label: bool, size: int
) -> pa.RecordBatch:
    windows = anchors.rows.field("windows")
    anchor_idx = pc.list_parent_indices(windows).to_numpy()
    window_ids, low, high = (field.to_numpy() for field in windows.flatten().flatten())
    heaps = TopKHeaps(len(anchor_idx), size)
    for tile in tiles:
        width = min(anchors.matrix.shape[1], tile.matrix.shape[1])
        scores = strassen_matmul(anchors.matrix[:, :width], tile.matrix[:, :width].T)[
            anchor_idx
        ]
        is_eligible = ((anchors.labels[:, None] == tile.labels) == same_label) & (
            anchors.ids[:, None] != tile.ids
        )
        heaps.offer(
            scores,
            is_eligible[anchor_idx]
            & (scores >= low[:, None])
            & (scores <= high[:, None]),
            tile.ids,
        )
    heap_idx, found_ids, top_scores = heaps.entries()
    return pa.record_batch(
        {
            "anchor_id": anchors.ids[anchor_idx[heap_idx]],
            "window_id": window_ids[heap_idx],
            "found_id": found_ids,
            "score": top_scores,
        }
    )
